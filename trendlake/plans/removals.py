"""Deleting rows by key from stored, partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.rules import bool_rule, trim_ws
from trendlake.plans.pipelines import (
    ANALYTICS_COLUMNS,
    ANALYTICS_PARTITIONS,
    Lake,
    run_analytics,
    run_categories,
    run_cleansing,
)
from trendlake.session import new_run_dir
from trendlake.sinks.catalog import empty_partition
from trendlake.sinks.files import balanced_for_write, write_parquet
from trendlake.sources import tables


def removed_video_ids(raw: DataFrame) -> DataFrame:
    """Trimmed ids (``video_id``) of the videos that any row flags as removed; blank ids name no video."""
    flagged = raw.where(bool_rule("video_error_or_removed")).select(trim_ws("video_id").alias("video_id"))
    return flagged.where(F.length("video_id") > 0).distinct()


def delete_rows(spark: SparkSession, table: str, path: str, partition_by: list[str], key: Column, keys: DataFrame) -> int:
    """Delete the rows of ``table`` whose ``key`` is in the only column of ``keys``.

    Only partitions that hold such rows are read in full and written anew;
    all others keep their files. What stays of them is staged first, so the
    table never reads its own output. Returns the number of partitions
    changed: none when the rows are gone already. Running it again after a
    failure completes the deletion.
    """
    name = keys.columns[0]
    stored = spark.table(table)
    keyed = stored.withColumn("_key", key)
    wanted = keys.select(F.col(name).alias("_key"))
    # Partition values are few; rows never come to the driver.
    touched = keyed.join(wanted, "_key", "left_semi").select(*partition_by).distinct().collect()
    if not touched:
        return 0
    places = spark.createDataFrame(touched, stored.select(*partition_by).schema)
    match = [keyed[c].eqNullSafe(places[c]) for c in partition_by]
    left = keyed.join(F.broadcast(places), match, "left_semi").join(wanted, "_key", "left_anti").select(*stored.columns)
    staging = f"{new_run_dir(spark, 'kept')}/rows"
    write_parquet(balanced_for_write(left, partition_by), staging, partition_by=partition_by)
    kept = spark.read.schema(stored.schema).parquet(staging)
    filled = {tuple(r) for r in kept.select(*partition_by).distinct().collect()}
    write_parquet(kept, path, mode="overwrite_partitions", partition_by=partition_by)
    for place in touched:
        if tuple(place) not in filled:
            empty_partition(spark, table, place.asDict())
    spark.catalog.refreshTable(table)
    return len(touched)


def purge_videos(spark: SparkSession, lake: Lake, removed: DataFrame) -> dict[str, int]:
    """Delete all rows of the ``removed`` videos from the cleansed and the analytics table.

    Stored ids are trimmed to compare; case matters; rows without an id stay.
    Returns the number of partitions changed per table.
    """
    places = {
        lake.analytics_table: (lake.path("analytics", "videos"), ANALYTICS_PARTITIONS),
        lake.statistics_table: (lake.path("cleansed", "statistics"), ["region"]),
    }
    return {t: delete_rows(spark, t, path, parts, trim_ws("video_id"), removed) for t, (path, parts) in places.items()}


def purge_removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics table without the videos that were removed at the source.

    Both stored tables lose all rows of such videos, those from before the
    removal and from other regions too.
    """
    lake = Lake.fresh(spark, "purge").create(spark)
    raw = tables.trending_rows(spark, folder)
    run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, raw, lake)
    run_analytics(spark, lake, unique=True)
    purge_videos(spark, lake, removed_video_ids(raw))
    return spark.table(lake.analytics_table).select(*ANALYTICS_COLUMNS)
