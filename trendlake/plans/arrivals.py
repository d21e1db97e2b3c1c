"""Keeping the published analytics table current as files and notifications arrive.

A run takes the statistics files and notifications that no earlier run took,
and records them before anything else. The rows it stores lie in partitions
named by the run, so a run that was cut short is repeated over the same
arrivals and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trendlake.operators.categories import CATEGORY_COLUMNS, unique_categories
from trendlake.operators.joins import has_at_most, join_equi
from trendlake.operators.statistics import CLEANSE_REGIONS, CLEANSED_SCHEMA, cleanse
from trendlake.plans.notices import convert_notified
from trendlake.plans.pipelines import ANALYTICS_COLUMNS, ANALYTICS_PARTITIONS, CATEGORY_BROADCAST_MAX_ROWS, Lake
from trendlake.sinks.catalog import discover_partitions, empty_partition, register_table, table_exists
from trendlake.sinks.files import balanced_for_write, write_parquet
from trendlake.sources import tables

RUN = "arrival_run"
_ARRIVALS = f"kind string, name string, {RUN} int"
_FINISHED = f"finished_at timestamp, {RUN} int"
_CATEGORIES = (
    "id bigint, kind string, etag string, snippet_channelid string, snippet_title string, snippet_assignable boolean"
)


class _RunTable:
    """A catalog table with the run as its last partition column, made empty at first use."""

    def __init__(self, spark: SparkSession, table: str, path: str, schema: str | StructType, partition_by: list[str] | None = None):
        self.spark, self.table, self.path, self.partition_by = spark, table, path, [*(partition_by or []), RUN]
        if not table_exists(spark, table):
            none = spark.createDataFrame([], schema)
            write_parquet(none, path, mode="append", partition_by=self.partition_by)
            register_table(spark, table, path, schema=none.schema, partition_by=self.partition_by)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of the partitions that they belong to."""
        write_parquet(balanced_for_write(rows, self.partition_by), self.path, mode="overwrite_partitions", partition_by=self.partition_by)
        discover_partitions(self.spark, self.table)


def file_arrivals(rows: DataFrame) -> DataFrame:
    """Statistics files (``name``) with the time at which the last of their rows landed."""
    return rows.groupBy(F.col("source_file").alias("name")).agg(F.max("landed_at").alias("arrived_at"))


class ArrivalJob:
    """Refreshes one lake from its raw zone; every instance over the same lake goes on from the same record."""

    def __init__(self, spark: SparkSession, lake: Lake, regions: tuple[str, ...] = CLEANSE_REGIONS):
        self.spark, self.lake, self.regions = spark, lake, regions
        run = StructField(RUN, IntegerType())
        self.arrivals = _RunTable(spark, lake.arrivals_table, lake.path("raw", "arrivals"), _ARRIVALS)
        self.finished = _RunTable(spark, lake.finished_runs_table, lake.path("raw", "finished_runs"), _FINISHED)
        self.statistics = _RunTable(
            spark,
            lake.statistics_table,
            lake.path("cleansed", "arrived_statistics"),
            StructType([*CLEANSED_SCHEMA.fields, run]),
            ["region"],
        )
        self.published = _RunTable(
            spark, lake.published_categories_table, lake.path("cleansed", "published_categories"), f"{_CATEGORIES}, {RUN} int"
        )
        columns = StructType([*CLEANSED_SCHEMA.fields, *self.published.rows().schema.fields])
        self.analytics = _RunTable(spark, lake.analytics_table, lake.path("analytics", "arrived_videos"), columns, ANALYTICS_PARTITIONS)

    def run(self, rows: DataFrame, notices: DataFrame, docs: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """Take what arrived since the last run, and before ``until`` if given; returns the analytics table.

        New files' rows are cleansed and added, documents named by new
        notifications converted, and the analytics table brought up to date:
        it gains the new rows, and all rows of a category that changed are
        joined again. An unfinished earlier run is completed first. With
        nothing new, nothing is written.
        """
        for unfinished in self.arrivals.rows().join(self.finished.rows(), RUN, "left_anti").select(RUN).distinct().orderBy(RUN).collect():
            self._process(unfinished[0], rows, notices, docs)
        files = file_arrivals(rows).select(F.lit("statistics").alias("kind"), "name", "arrived_at")
        messages = notices.select(F.lit("notice").alias("kind"), F.col("notice_id").cast("string").alias("name"), F.col("received_at").alias("arrived_at"))
        arrived = files.unionByName(messages)
        if until is not None:
            arrived = arrived.where(F.col("arrived_at") < F.lit(until))
        new = arrived.select("kind", "name").join(self.arrivals.rows(), ["kind", "name"], "left_anti")
        if not new.isEmpty():
            number = (self.arrivals.rows().agg(F.max(RUN)).first()[0] or 0) + 1
            self.arrivals.replace(new.distinct().withColumn(RUN, F.lit(number)))
            self._process(number, rows, notices, docs)
        return self.analytics.rows()

    def _process(self, number: int, rows: DataFrame, notices: DataFrame, docs: DataFrame) -> None:
        taken = self.arrivals.rows().where(F.col(RUN) == number)
        files = taken.where("kind = 'statistics'").select(F.col("name").alias("source_file"))
        typed = cleanse(rows.join(files, "source_file", "left_semi"), self.regions)
        self.statistics.replace(typed.withColumn(RUN, F.lit(number)))
        messages = taken.where("kind = 'notice'").select(F.col("name").cast("long").alias("notice_id"))
        convert_notified(self.spark, notices.join(messages, "notice_id", "left_semi"), docs, self.lake)
        self._publish(number)
        done = self.spark.createDataFrame([(number,)], f"{RUN} int").select(F.current_timestamp().alias("finished_at"), RUN)
        self.finished.replace(done)

    def _publish(self, number: int) -> None:
        """Join the run's rows, and those of changed categories, and put them in place of what was published."""
        now = unique_categories(self.spark.table(self.lake.categories_table)).select(*CATEGORY_COLUMNS)
        last = self.finished.rows().agg(F.max(RUN)).first()[0] or 0
        before = self.published.rows().where(F.col(RUN) == last).select(*CATEGORY_COLUMNS)
        self.published.replace(now.withColumn(RUN, F.lit(number)))
        changed = now.exceptAll(before).unionByName(before.exceptAll(now)).select(F.col("id").alias("_changed")).distinct()
        if has_at_most(changed, CATEGORY_BROADCAST_MAX_ROWS):
            changed = F.broadcast(changed)
        stats = self.statistics.rows()
        stats = stats.join(changed, stats.category_id == F.col("_changed"), "left")
        stats = stats.where((F.col(RUN) == number) | F.col("_changed").isNotNull()).drop("_changed")
        joined = join_equi(stats, now, ["category_id"], ["id"], broadcast_max_rows=CATEGORY_BROADCAST_MAX_ROWS)
        self.analytics.replace(joined.select(*ANALYTICS_COLUMNS, RUN))
        # No row replaces those of categories that are gone.
        gone = self.analytics.rows().join(now, F.col("category_id") == now.id, "left_anti")
        for place in gone.select(*self.analytics.partition_by).distinct().collect():
            empty_partition(self.spark, self.lake.analytics_table, place.asDict())


# The runs of refresh_on_arrival: what arrived before this time, then the rest.
FIRST_RUN_END = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def refresh_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics table after runs over early arrivals, later ones, and none.

    However arrivals are split into runs, the table equals that of one run
    over all of them.
    """
    job = ArrivalJob(spark, Lake.fresh(spark, "arrivals").create(spark))
    raw = tables.trending_rows(spark, folder), tables.upload_notices(spark, folder), tables.category_docs(spark, folder)
    job.run(*raw, until=FIRST_RUN_END)
    job.run(*raw)
    return job.run(*raw).select(*ANALYTICS_COLUMNS)
