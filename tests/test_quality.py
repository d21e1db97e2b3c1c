import datetime as dt

from trendlake.plans.pipelines import Lake
from trendlake.plans.quality import duplicate_rows, load_valid_rows, rejection_reasons
from trendlake.sources.tables import RAW_STATISTICS_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in RAW_STATISTICS_COLUMNS[:-1]) + ", landed_at timestamp"
T = dt.datetime(2026, 1, 1)


def row(**values):
    base = {c: None for c in RAW_STATISTICS_COLUMNS}
    base.update(values)
    return tuple(base[c] for c in RAW_STATISTICS_COLUMNS)


def test_duplicates_are_exact_with_nulls_and_look_alikes(spark):
    rows = [
        row(video_id="v1", trending_date="2026-01-01", region="us", source_file="f", landed_at=T, description="abc"),
        row(video_id="v1", trending_date="2026-01-01", region="us", source_file="f", landed_at=T, description="abc"),
        # Same length, different text: not a copy.
        row(video_id="v1", trending_date="2026-01-01", region="us", source_file="f", landed_at=T, description="abd"),
        # Nulls count as equal.
        row(video_id=None, region="us", source_file="f", landed_at=T),
        row(video_id=None, region="us", source_file="f", landed_at=T),
        row(video_id=None, region="us", source_file="f", landed_at=T),
        row(video_id="v2", region="us", source_file="f", landed_at=T),
    ]
    got = sorted((tuple(r) for r in duplicate_rows(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == sorted([("v1", "2026-01-01", "us", "f", 2), (None, None, "us", "f", 3)], key=repr)


def test_rejection_reasons(spark):
    rows = [
        row(video_id=" ", trending_date="2026-02-30", region="us", source_file="f", landed_at=T),
        row(video_id="v", trending_date="2026-01-01", category_id=" 24 ", views="1,234", likes="-1", comments_disabled="yes", publish_time="2026-01-01", region="us", source_file="f", landed_at=T),
        row(video_id="v", trending_date="2026-01-01", category_id="", views="", publish_time="", comments_disabled="", region="us", source_file="f", landed_at=T),
        row(video_id="v", trending_date="2026-01-01", category_id="N/A", region="us", source_file="f", landed_at=T),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, SCHEMA).select(rejection_reasons()).collect()]
    assert got == [
        ["bad_trending_date", "missing_video_id"],
        ["bad_count", "bad_flag", "bad_publish_time"],
        ["bad_flag", "bad_publish_time"],
        ["bad_category_id"],
    ]


def test_valid_rows_are_loaded_and_the_others_quarantined(spark):
    lake = Lake.fresh(spark, "t_quarantine").create(spark)
    good = row(video_id="v1", trending_date="2026-01-01", views="7", region="us", source_file="f", landed_at=T)
    bad = row(video_id="v2", trending_date="2026-01-01", views="many", region="us", source_file="f", landed_at=T)
    load_valid_rows(spark, spark.createDataFrame([good, bad], SCHEMA), lake)
    assert [(r.video_id, r.views, r.reasons) for r in spark.table(lake.quarantine_table).collect()] == [("v2", "many", ["bad_count"])]
    assert [(r.video_id, r.views) for r in spark.table(lake.statistics_table).collect()] == [("v1", 7)]
