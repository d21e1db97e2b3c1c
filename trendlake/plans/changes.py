"""A feed of what each day's landings added to the statistics or corrected in them.

Consumers that keep a copy of the current rows apply the feed day by day, each
row in place of the one with its key, and need not read the whole table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.rules import utc_date
from trendlake.operators.statistics import CURRENT_COLUMNS, OBSERVATION_KEY, reduce_to_current, typed_observations
from trendlake.plans.pipelines import Lake
from trendlake.sinks.catalog import discover_partitions, register_table, table_exists
from trendlake.sinks.files import balanced_for_write, write_parquet
from trendlake.sources import tables

DAY = "changed_on"
FEED_COLUMNS = [DAY, "change", "previous_views", *CURRENT_COLUMNS]


def changes_by_day(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per observation and UTC day on which rows of it landed, as it stood after that day.

    ``change`` is ``insert`` on an observation's first day and ``update`` on
    later ones; ``previous_views`` are the views it had before. ``known`` holds
    the feed's rows of other days, of which only key, day and views are read.
    Rows landed later always win, so a day's own rows decide how it ends.
    """
    landed = typed_observations(raw).withColumn(DAY, utc_date("landed_at"))
    rows = reduce_to_current(landed, per=(DAY,)).withColumn("_new", F.lit(True))
    if known is not None:
        before = known.select(*OBSERVATION_KEY, DAY, "views").withColumn("_new", F.lit(False))
        rows = rows.unionByName(before, allowMissingColumns=True)
    history = Window.partitionBy(*OBSERVATION_KEY).orderBy(DAY)
    first = F.lag(DAY).over(history).isNull()
    rows = rows.withColumn("change", F.when(first, "insert").otherwise("update"))
    return rows.withColumn("previous_views", F.lag("views").over(history)).where("_new").select(*FEED_COLUMNS)


def extend_feed(spark: SparkSession, raw: DataFrame, lake: Lake, before: dt.date | None = None) -> list[dt.date]:
    """Add to the feed table every landing day that it lacks, and that is earlier than ``before`` if given.

    Only the rows of those days are typed and written, each day to a partition
    of its own; days in the feed keep their files. ``before`` keeps out a day
    that isn't over. A run that was cut short is completed by the next one.
    Returns the days added.
    """
    path = lake.path("cleansed", "statistics_changes")
    if not table_exists(spark, lake.changes_table):
        none = changes_by_day(raw.limit(0))
        write_parquet(none, path, mode="append", partition_by=[DAY])
        register_table(spark, lake.changes_table, path, schema=none.schema, partition_by=[DAY])
    feed = spark.table(lake.changes_table)
    landed = raw.withColumn("_day", utc_date("landed_at"))
    if before is not None:
        landed = landed.where(F.col("_day") < F.lit(before))
    # Days are few; rows never come to the driver.
    lacking = landed.select(F.col("_day").alias(DAY)).distinct().join(feed.select(DAY).distinct(), DAY, "left_anti")
    days = sorted(row[0] for row in lacking.collect())
    if days:
        new = changes_by_day(landed.where(F.col("_day").isin(days)), known=feed)
        write_parquet(balanced_for_write(new, [DAY]), path, mode="overwrite_partitions", partition_by=[DAY])
        discover_partitions(spark, lake.changes_table)
    return days


# The runs of daily_change_feed: the days before this one, then the rest.
FIRST_RUN_END = dt.date(2026, 2, 1)


def daily_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that each day's landings added or corrected, from a feed extended in two runs."""
    lake = Lake.fresh(spark, "changes").create(spark)
    raw = tables.trending_rows(spark, folder)
    extend_feed(spark, raw, lake, before=FIRST_RUN_END)
    extend_feed(spark, raw, lake)
    return spark.table(lake.changes_table).select(*FEED_COLUMNS)
