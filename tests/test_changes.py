"""The feed of daily changes: runs, replay and days that are done."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from trendlake.operators.statistics import CURRENT_COLUMNS, OBSERVATION_KEY, current_rows
from trendlake.plans.changes import FEED_COLUMNS, extend_feed
from trendlake.plans.pipelines import Lake
from trendlake.sources import tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_feed_in_runs_equals_one_run_and_replays_to_the_current_rows(spark, data_root):
    raw = tables.trending_rows(spark, f"{data_root}/sf0.001")
    once, split = (Lake.fresh(spark, "feed").create(spark) for _ in range(2))
    added = extend_feed(spark, raw, once)
    first = extend_feed(spark, raw, split, before=dt.date(2025, 12, 24))
    files = {p: p.stat().st_mtime_ns for p in Path(split.root.removeprefix("file:")).rglob("changed_on=*/*.parquet")}
    second = extend_feed(spark, raw, split)
    assert files and all(p.stat().st_mtime_ns == at for p, at in files.items())
    assert first and second and first + second == added
    assert extend_feed(spark, raw, split) == []
    feed = spark.table(split.changes_table).select(*FEED_COLUMNS)
    assert _rows(feed) == _rows(spark.table(once.changes_table).select(*FEED_COLUMNS))
    assert {r.change for r in feed.select("change").distinct().collect()} == {"insert", "update"}
    last = feed.groupBy(*OBSERVATION_KEY).agg(F.max_by(F.struct(*CURRENT_COLUMNS), "changed_on").alias("row")).select("row.*")
    assert _rows(last) == _rows(current_rows(raw).select(*CURRENT_COLUMNS))
