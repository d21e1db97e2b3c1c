"""Runs over arriving files and notifications, and deletions from stored tables."""

import datetime as dt
import glob
import itertools

import pytest
from pyspark.sql import functions as F
from trendlake.plans.arrivals import ArrivalJob
from trendlake.plans.pipelines import ANALYTICS_COLUMNS, Lake, run_analytics, run_categories, run_cleansing
from trendlake.plans.removals import purge_videos, removed_video_ids
from trendlake.sources import tables
from trendlake.sources.tables import CSV_COLUMNS, REFERENCE_PREFIX


def rows_of(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def files_below(lake):
    return {f for f in glob.glob(f"{lake.root.removeprefix('file:')}/**/*.parquet", recursive=True)}


def day(number):
    return dt.datetime(2026, 1, number, 12)


# Made-up statistics, documents and notifications for the tests.
def statistics(spark, *rows):
    """Rows (file, day landed, region, video id, category id, removed)."""
    table = spark.createDataFrame(rows, "source_file string, d int, region string, video_id string, category_id string, video_error_or_removed string")
    landed = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())) + F.col("d") * 86400)
    others = [F.lit(None).cast("string").alias(c) for c in CSV_COLUMNS if c not in table.columns]
    return table.select("*", landed.alias("landed_at"), *others)


def documents(spark, *docs):
    rows = [
        (f"{REFERENCE_PREFIX}{name}.json", "us", day(number), '{"items": [%s]}' % ", ".join(f'{{"id": "{i}", "snippet": {{"title": "{t}"}}}}' for i, t in titles.items()))
        for name, number, titles in docs
    ]
    return spark.createDataFrame(rows, "object_key string, region string, uploaded_at timestamp, body string")


def test_any_split_into_runs_gives_the_result_of_one(spark, data_root):
    folder = f"{data_root}/odd"
    raw = tables.trending_rows(spark, folder), tables.upload_notices(spark, folder), tables.category_docs(spark, folder)
    once = rows_of(ArrivalJob(spark, Lake.fresh(spark, "t_once").create(spark)).run(*raw), ANALYTICS_COLUMNS)
    assert once
    cuts = [dt.datetime(2025, m, d, tzinfo=dt.timezone.utc) for m, d in ((11, 20), (12, 24))] + [dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)]
    lake = Lake.fresh(spark, "t_split").create(spark)
    for cut in [*cuts, None]:
        last = ArrivalJob(spark, lake).run(*raw, until=cut)
    assert rows_of(last, ANALYTICS_COLUMNS) == once
    before = files_below(lake)
    assert rows_of(ArrivalJob(spark, lake).run(*raw), ANALYTICS_COLUMNS) == once
    assert files_below(lake) == before


def test_purging_rewrites_only_partitions_with_removed_videos(spark):
    rows = [
        ("a", 1, "us", "v1", "1", "False"),
        ("a", 1, "us", "v2", "1", None),
        ("a", 1, "us", " v1 ", "2", None),
        ("a", 1, "gb", "v2", "2", None),
        ("a", 1, "gb", None, "1", "true"),
        ("a", 1, "gb", "V1", "1", None),
        ("a", 1, "jp", "v1\t", "1", " TRUE"),
    ]
    raw = statistics(spark, *rows)
    lake = Lake.fresh(spark, "t_purge").create(spark)
    run_categories(spark, documents(spark, ("x", 1, {1: "One", 2: "Two"})), lake)
    run_cleansing(spark, raw, lake)
    run_analytics(spark, lake, unique=True)
    before = files_below(lake)
    assert purge_videos(spark, lake, removed_video_ids(raw)) == {lake.analytics_table: 2, lake.statistics_table: 1}
    for table in (lake.analytics_table, lake.statistics_table):
        assert sorted(map(str, (r.video_id for r in spark.table(table).collect()))) == ["None", "V1", "v2", "v2"]
    after = files_below(lake)
    kept = {f for f in before if "/region=gb/" in f}
    assert kept and kept <= after
    assert purge_videos(spark, lake, removed_video_ids(raw)) == {lake.analytics_table: 0, lake.statistics_table: 0}
    assert files_below(lake) == after
