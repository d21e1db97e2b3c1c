"""Streams over made-up landed files: restarts, rewrites and redeliveries."""

import os
import time

from pyspark.sql import functions as F
from trendlake.streaming.notices import start_notice_stream
from trendlake.streaming.statistics import RAW_ROWS_SCHEMA, raw_rows_stream, read_trend_counts, start_incremental_cleanse, start_trend_count_stream

# Made-up category documents for the test.
DOC_V1 = '{"kind": "list", "items": [{"id": "1", "snippet": {"channelId": "C", "title": "Film", "assignable": true}}]}'
DOC_V2 = '{"kind": "list", "items": [{"id": "1", "snippet": {"channelId": "C", "title": "Changed", "assignable": true}}]}'
DOC_BAD = '{"kind": "list", "items": [{"id": "2", "snip'


def put(path, text, stamp):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (stamp, stamp))


def _raw_rows(spark, rows):
    cols = [c.strip().split(" ")[0] for c in RAW_ROWS_SCHEMA.split(",")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RAW_ROWS_SCHEMA)


def test_trend_counts_follow_corrections(spark, scratch):
    import datetime as dt

    land, results, ck = f"{scratch}/land", f"{scratch}/counts", f"{scratch}/ck"
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 9)
    first = [
        dict(video_id="v1", trending_date="2026-01-01", region="us", category_id="10", views="100", source_file="a", landed_at=t1),
        dict(video_id="v2", trending_date="2026-01-01", region="us", category_id="10", views=None, source_file="a", landed_at=t1),
    ]
    _raw_rows(spark, first).write.mode("append").parquet(land)
    start_trend_count_stream(spark, land, results, ck)
    assert sorted(tuple(r) for r in read_trend_counts(spark, results).collect()) == [("us", 10, 2, 100)]
    # A correction re-landed later moves v1 to another category with new views.
    later = [dict(video_id="v1", trending_date="2026-01-01", region="us", category_id="24", views="150", source_file="b", landed_at=t2)]
    _raw_rows(spark, later).write.mode("append").parquet(land)
    start_trend_count_stream(spark, land, results, ck)
    start_trend_count_stream(spark, land, results, ck)
    got = sorted((tuple(r) for r in read_trend_counts(spark, results).collect()), key=repr)
    assert got == sorted([("us", 10, 1, None), ("us", 24, 1, 150)], key=repr)


def test_extreme_counts_do_not_stop_the_live_counts(spark, scratch):
    import datetime as dt

    land, results, ck = f"{scratch}/land", f"{scratch}/counts", f"{scratch}/ck"
    most = 2**63 - 1
    # v1 and v2 together exceed 64 bits until v1 is corrected.
    for day, (wave, total) in enumerate((({"v1": most, "v2": most}, None), ({"v1": 0}, most)), 1):
        common = dict(trending_date="2026-01-01", region="us", category_id="1", source_file="a", landed_at=dt.datetime(2026, 1, day))
        rows = [dict(video_id=video, views=str(views), **common) for video, views in wave.items()]
        _raw_rows(spark, rows).write.mode("append").parquet(land)
        start_trend_count_stream(spark, land, results, ck)
        assert [tuple(r) for r in read_trend_counts(spark, results).collect()] == [("us", 1, 2, total)]


def test_trend_counts_of_many_observations_are_kept_without_python_workers(spark, scratch, monkeypatch):
    from pyspark.sql import GroupedData

    def refuse(*_):
        raise AssertionError("one Python call for each observation")

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    land, results, ck = f"{scratch}/land", f"{scratch}/counts", f"{scratch}/ck"
    made = {"trending_date": "'2026-01-01'", "region": "'us'", "category_id": "'1'", "source_file": "'a'", "video_id": "concat('v', id)"}
    for day, views in ((1, 1), (2, 3)):
        # The second wave corrects every other observation.
        made |= {"views": f"'{views}'", "landed_at": f"timestamp'2026-01-0{day} 00:00:00'"}
        columns = [c.strip().split(" ") for c in RAW_ROWS_SCHEMA.split(",")]
        spark.range(0, 20_000, day).selectExpr(*[f"cast({made.get(c, 'null')} as {t}) as {c}" for c, t in columns]).write.mode("append").parquet(land)
        start_trend_count_stream(spark, land, results, ck)
    assert [tuple(r) for r in read_trend_counts(spark, results).collect()] == [("us", 1, 20_000, 40_000)]


def test_incremental_cleanse_takes_new_files_only(spark, scratch):
    import datetime as dt

    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    t = dt.datetime(2026, 1, 1)
    wave1 = [dict(video_id="v1", region="us", views=" 12 ", source_file="a", landed_at=t), dict(video_id="v9", region="de", source_file="a", landed_at=t)]
    _raw_rows(spark, wave1).write.mode("append").partitionBy("region").parquet(land)
    start_incremental_cleanse(spark, raw_rows_stream(spark, land, ("ca", "gb", "us")), out, ck)
    start_incremental_cleanse(spark, raw_rows_stream(spark, land, ("ca", "gb", "us")), out, ck)
    assert [(r.video_id, r.views) for r in spark.read.parquet(out).collect()] == [("v1", 12)]
    _raw_rows(spark, [dict(video_id="v2", region="gb", views="x", source_file="b", landed_at=t)]).write.mode("append").partitionBy("region").parquet(land)
    start_incremental_cleanse(spark, raw_rows_stream(spark, land, ("ca", "gb", "us")), out, ck)
    assert sorted((r.video_id, r.views, r.region) for r in spark.read.parquet(out).collect()) == [("v1", 12, "us"), ("v2", None, "gb")]


def test_notice_stream_drops_redeliveries(spark, scratch):
    import datetime as dt

    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    # Made-up notification payloads for the test.
    rec = '{"eventTime": "2026-01-01T00:00:00.000Z", "s3": {"bucket": {"name": "b"}, "object": {"key": "trending/a+b%3D1.csv", "sequencer": "S1"}}}'
    other = '{"eventTime": "2026-01-01T00:00:01.000Z", "s3": {"bucket": {"name": "b"}, "object": {"key": "trending/100%.json", "sequencer": "S2"}}}'
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, t, f'{{"Records": [{rec}, {other}]}}'), (2, t + dt.timedelta(seconds=5), f'{{"Records": [{rec}]}}'), (3, t, "{}")], "notice_id bigint, received_at timestamp, payload string")
    first.write.mode("append").parquet(land)
    start_notice_stream(spark, land, out, ck)
    spark.createDataFrame([(4, t + dt.timedelta(hours=1), f'{{"Records": [{rec}]}}')], "notice_id bigint, received_at timestamp, payload string").write.mode("append").parquet(land)
    start_notice_stream(spark, land, out, ck)
    got = sorted((r.notice_id, r.record_index, r.object_key, r.uri) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, "trending/a b=1.csv", "s3://b/trending/a b=1.csv"), (1, 1, "trending/100%.json", "s3://b/trending/100%.json")]
    assert spark.read.parquet(out).where(F.col("event_time").isNull()).count() == 0


def test_current_rows_stream_equals_batch(spark, data_root, scratch):
    from trendlake.operators.statistics import CURRENT_COLUMNS, current_rows
    from trendlake.plans.pipelines import Lake
    from trendlake.sources import tables
    from trendlake.streaming.statistics import start_current_rows_stream

    raw = tables.trending_rows(spark, f"{data_root}/odd")
    lake = Lake(root=f"{scratch}/lake", suffix="_stream_current").create(spark)
    table, path, land, ck = f"{lake.db('cleansed')}.current", lake.path("cleansed", "current"), f"{scratch}/land", f"{scratch}/ck"
    cuts = ["2025-12-15", "2026-02-15"]
    waves = [F.col("landed_at") < cuts[0], (F.col("landed_at") >= cuts[0]) & (F.col("landed_at") < cuts[1]), F.col("landed_at") >= cuts[1]]
    for wave in waves:
        raw.where(wave).write.mode("append").parquet(land)
        start_current_rows_stream(spark, land, table, path, ck)
    start_current_rows_stream(spark, land, table, path, ck)
    got = sorted((tuple(r) for r in spark.table(table).select(*CURRENT_COLUMNS).collect()), key=repr)
    want = sorted((tuple(r) for r in current_rows(raw).select(*CURRENT_COLUMNS).collect()), key=repr)
    assert got == want


def test_landed_files_reach_the_analytics_table(spark):
    import datetime as dt

    from trendlake.operators.categories import CATEGORY_COLUMNS
    from trendlake.plans.pipelines import Lake, run_analytics, run_incremental_cleansing
    from trendlake.sinks.catalog import register_table

    lake = Lake.fresh(spark, "t_landed").create(spark)
    spark.range(24, 25).select(*[F.col("id") if c == "id" else F.lit("x").alias(c) for c in CATEGORY_COLUMNS]).write.parquet(lake.path("cleansed", "categories"))
    register_table(spark, lake.categories_table, lake.path("cleansed", "categories"))
    land, seen = lake.path("raw", "landing"), []
    for video in ("v1", "v2"):
        new = dict(video_id=video, region="us", category_id="24", source_file=video, landed_at=dt.datetime(2026, 1, 1))
        _raw_rows(spark, [new]).write.mode("append").partitionBy("region").parquet(land)
        seen.append(video)
        for _ in range(2):
            run_incremental_cleansing(spark, raw_rows_stream(spark, land, ("ca", "gb", "us")), lake)
        assert sorted(r.video_id for r in run_analytics(spark, lake).collect()) == seen
