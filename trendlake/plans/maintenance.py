"""Lake maintenance: landing, registration, partition discovery, rewrites and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.categories import unique_categories
from trendlake.operators.joins import join_equi
from trendlake.operators.statistics import (
    CLEANSED_COLUMNS,
    CURRENT_COLUMNS,
    cleanse,
    reduce_to_current,
    typed_observations,
)
from trendlake.plans.pipelines import (
    ANALYTICS_COLUMNS,
    ANALYTICS_PARTITIONS,
    CATEGORY_BROADCAST_MAX_ROWS,
    Lake,
    analytics_rows,
    run_categories,
    run_cleansing,
)
from trendlake.sinks.catalog import discover_partitions as recover_partitions
from trendlake.sinks.catalog import publish_table, register_table
from trendlake.sinks.files import DEFAULT_MAX_RECORDS_PER_FILE, balanced_for_write, write_compacted_parquet, write_parquet
from trendlake.sources import tables
from trendlake.sources.landing import CSV_READ_OPTIONS, RAW_TREE_SCHEMA, read_statistics_tree
from trendlake.sources.landing import land_by_region as land_rows
from trendlake.sources.tables import CSV_COLUMNS


def land_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the statistics rows as CSV files under region=<cc>/ folders."""
    lake = Lake.fresh(spark, "landing")
    return land_rows(tables.trending_rows(spark, folder), lake.path("raw", "statistics"))


def read_raw_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Land the statistics as a CSV tree and read the whole tree back as text."""
    lake = Lake.fresh(spark, "raw_read")
    root = lake.path("raw", "statistics")
    land_rows(tables.trending_rows(spark, folder), root)
    return read_statistics_tree(spark, root).select(*CSV_COLUMNS, "region")


def register_csv_tree(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Register a landed CSV tree as a table partitioned by region.

    Columns are declared as text in file order; the partitions present
    are registered right away.
    """
    return register_table(spark, table, root, source="csv", schema=RAW_TREE_SCHEMA, partition_by=["region"], **CSV_READ_OPTIONS)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """position, column_name, data_type and is_partition of a catalog table."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def register_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the landed statistics folder in a raw database and list its columns."""
    lake = Lake.fresh(spark, "raw_register").create(spark)
    root = lake.path("raw", "statistics")
    land_rows(tables.trending_rows(spark, folder), root)
    table = f"{lake.db('raw')}.statistics"
    register_csv_tree(spark, table, root)
    return table_columns(spark, table)


def discover_partitions(spark: SparkSession, folder: str, late_region: str = "us") -> DataFrame:
    """Register the raw table, land one more region folder, then discover it.

    The late folder becomes visible without re-creating the table. Returns
    the rows the table gives per region folder.
    """
    lake = Lake.fresh(spark, "raw_discover").create(spark)
    root = lake.path("raw", "statistics")
    raw = tables.trending_rows(spark, folder)
    land_rows(raw.where(F.col("region") != late_region), root)
    table = f"{lake.db('raw')}.statistics"
    register_csv_tree(spark, table, root)
    land_rows(raw.where(F.col("region") == late_region), root, mode="append")
    recover_partitions(spark, table)
    return spark.table(table).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def overwrite_region_partitions(spark: SparkSession, folder: str, region: str = "us") -> DataFrame:
    """Rebuild one region of the cleansed statistics, leaving the others' files as they are."""
    lake = Lake.fresh(spark, "overwrite").create(spark)
    raw = tables.trending_rows(spark, folder)
    run_cleansing(spark, raw, lake)
    return run_cleansing(spark, raw, lake, regions=(region,), mode="overwrite_partitions").select(*CLEANSED_COLUMNS)


def compact_table(spark: SparkSession, table: str, new_path: str, partition_by: list[str], max_records_per_file: int) -> DataFrame:
    """Rewrite a table into as few files per folder as the row cap allows.

    The compacted copy goes to a new folder and the catalog entry is then
    made anew for it. Readers never see a mix of old and new files, but for a
    moment they may find no table.
    """
    df = spark.table(table)
    write_compacted_parquet(df, new_path, partition_by, max_records_per_file=max_records_per_file)
    return register_table(spark, table, new_path, schema=df.schema, partition_by=partition_by)


def compact_cleansed_files(spark: SparkSession, folder: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Compact the stored cleansed statistics to as few files per region folder as the cap allows.

    Appends by the incremental job leave many small files per folder; the
    compacted copy replaces them through a switch of the catalog entry.
    """
    lake = Lake.fresh(spark, "compact").create(spark)
    run_cleansing(spark, tables.trending_rows(spark, folder), lake, max_records_per_file=max_records_per_file)
    out = compact_table(spark, lake.statistics_table, lake.path("cleansed", "statistics_compacted"), ["region"], max_records_per_file)
    return out.select(*CLEANSED_COLUMNS)


def analytics_add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append us rows carrying source_file to an analytics table of ca and gb rows.

    The catalog schema gains the column first; the older rows read null for it.
    """
    lake = Lake.fresh(spark, "add_columns").create(spark)
    raw = tables.trending_rows(spark, folder)
    cats = run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, raw, lake, regions=("ca", "gb"))
    first = analytics_rows(spark.table(lake.statistics_table), cats, unique=True)
    path = lake.path("analytics", "videos")
    publish_table(spark, first, lake.analytics_table, path, ANALYTICS_PARTITIONS, mode="overwrite")
    us = cleanse(raw, ("us",), extra=["source_file"])
    cats_one = unique_categories(spark.table(lake.categories_table))
    us_rows = join_equi(us, cats_one, ["category_id"], ["id"], broadcast_max_rows=CATEGORY_BROADCAST_MAX_ROWS).select(
        *ANALYTICS_COLUMNS, "source_file"
    )
    out = publish_table(spark, us_rows, lake.analytics_table, path, ANALYTICS_PARTITIONS, mode="append")
    return out.select(*ANALYTICS_COLUMNS, "source_file")


# Current-row table stored by region and trending month, so a merge rewrites
# only the months that new rows touch.
CURRENT_PARTITIONS = ["region", "trending_month"]
_HIDDEN = ["_raw_title", "_raw_thumbnail"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("trending_month", F.date_format("trending_date", "yyyy-MM"))


def create_current_table(spark: SparkSession, typed: DataFrame, table: str, path: str) -> DataFrame:
    """Store the current rows of already typed statistics rows."""
    current = _with_month(reduce_to_current(typed, keep_ordering=True))
    write_parquet(balanced_for_write(current, CURRENT_PARTITIONS), path, partition_by=CURRENT_PARTITIONS)
    return register_table(spark, table, path, schema=current.schema, partition_by=CURRENT_PARTITIONS)


def touched_rows(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Stored current rows in the (region, month) partitions the increment touches.

    The semi-join on the partition columns lets the planner prune the
    stored table's folders at run time, so untouched months are never read.
    """
    touched = _with_month(increment).select(*CURRENT_PARTITIONS).distinct()
    return stored.join(touched, CURRENT_PARTITIONS, "left_semi").drop("trending_month")


def merge_increment(spark: SparkSession, table: str, path: str, increment: DataFrame, staging: str) -> DataFrame:
    """Upsert typed rows into the stored current-row table by observation key.

    Only the (region, month) partitions that the increment touches are
    read, merged under the current-row rule and overwritten; the merged
    partitions are staged first so the overwrite never reads its own
    output. Merging the same increment again changes nothing.
    """
    existing = touched_rows(spark.table(table), increment)
    merged = reduce_to_current(existing.unionByName(increment.select(*existing.columns)), keep_ordering=True)
    staged = _with_month(merged)
    write_parquet(balanced_for_write(staged, CURRENT_PARTITIONS), staging, partition_by=CURRENT_PARTITIONS)
    write_parquet(spark.read.schema(staged.schema).parquet(staging), path, mode="overwrite_partitions", partition_by=CURRENT_PARTITIONS)
    recover_partitions(spark, table)
    return spark.table(table)


# Rows landed before this instant form the stored table; later rows are the increment.
INCREMENT_START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def merge_statistics_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows from rows landed before February 2026, then the rest merged in."""
    lake = Lake.fresh(spark, "merge").create(spark)
    typed = typed_observations(tables.trending_rows(spark, folder))
    start = F.lit(INCREMENT_START).cast("timestamp")
    table = f"{lake.db('cleansed')}.current_statistics"
    path = lake.path("cleansed", "current_statistics")
    create_current_table(spark, typed.where(F.col("landed_at") < start), table, path)
    increment = typed.where(F.col("landed_at") >= start)
    out = merge_increment(spark, table, path, increment, lake.path("cleansed", "_staging_1"))
    return out.select(*CURRENT_COLUMNS)

