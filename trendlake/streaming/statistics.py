"""Streams over landed statistics: incremental cleansing and live trend counts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.statistics import CLEANSE_REGIONS, cleanse, reduce_to_current, typed_observations
from trendlake.sinks.files import write_parquet
from trendlake.sources.landing import CSV_READ_OPTIONS, RAW_TREE_SCHEMA
from trendlake.sources.tables import CSV_COLUMNS
from trendlake.streaming.runs import MAX_FILE_AGE, run_available

# Declared schema of landed statistics rows: 16 text columns, then the
# region, file name and landing time taken from the object.
RAW_ROWS_SCHEMA = ", ".join(f"{c} string" for c in [*CSV_COLUMNS, "region", "source_file"]) + ", landed_at timestamp"


def csv_tree_stream(spark: SparkSession, root: str, regions: tuple[str, ...] | None = None) -> DataFrame:
    """New CSV files of a landed tree, with region from the folder names.

    With ``regions`` only those folders are listed at all, through a path
    pattern; partition discovery still names the region column.
    """
    pattern = root if regions is None else f"{root.rstrip('/')}/region={{{','.join(regions)}}}/"
    reader = spark.readStream.schema(RAW_TREE_SCHEMA).options(**CSV_READ_OPTIONS).options(basePath=root, maxFileAge=MAX_FILE_AGE)
    return reader.csv(pattern)


def raw_rows_stream(spark: SparkSession, landing_root: str, regions: tuple[str, ...] | None = None) -> DataFrame:
    """New landed statistics rows stored as Parquet under ``landing_root``.

    With ``regions`` the landing folder is read as ``region=<cc>/``
    folders and only the named ones are listed.
    """
    reader = spark.readStream.schema(RAW_ROWS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if regions is None:
        return reader.parquet(landing_root)
    pattern = f"{landing_root.rstrip('/')}/region={{{','.join(regions)}}}/"
    return reader.option("basePath", landing_root).parquet(pattern)


def start_incremental_cleanse(
    spark: SparkSession, raw: DataFrame, output: str, checkpoint: str, regions: tuple[str, ...] = CLEANSE_REGIONS
) -> None:
    """Type and append the statistics rows of files landed since the last run, then stop.

    ``raw`` is a stream of landed rows, from ``csv_tree_stream`` or
    ``raw_rows_stream``. The checkpoint lists every file taken, so a file
    is never taken twice and a run with nothing new appends nothing.
    """
    run_available(cleanse(raw, regions), output, checkpoint, partition_by=["region"])


def start_trend_count_stream(spark: SparkSession, landing_root: str, results: str, checkpoint: str) -> None:
    """Keep each observation's current row in state and update the counts table.

    The state follows the batch current-row rule, so a re-landed or late row
    that wins its observation takes the place of the old one. Each micro-batch
    counts the current rows and writes the next version of the results table,
    ``v=<batch id>``; a replayed batch rewrites the same version from the same
    state, so counts are never lost or doubled.
    """
    current = reduce_to_current(typed_observations(raw_rows_stream(spark, landing_root)), text_columns=())

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = count_totals(batch).withColumn("v", F.lit(batch_id))
        write_parquet(counts, results, mode="overwrite_partitions", partition_by=["v"])

    query = (
        current.select("region", "category_id", "views")
        .writeStream.foreachBatch(publish)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def count_totals(current: DataFrame) -> DataFrame:
    """Current rows and their views per (region, category_id); views in 38 digits, so that no extreme count overflows."""
    return current.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.col("views").cast("decimal(19,0)")).cast("decimal(38,0)").alias("views"),
    )


def read_trend_counts(spark: SparkSession, results: str) -> DataFrame:
    """The latest version of the counts table: observations and summed views
    of the current rows per (region, category_id), null if the sum exceeds 64 bits."""
    schema = "region string, category_id bigint, observations bigint, views decimal(38,0), v bigint"
    try:
        stored = spark.read.schema(schema).parquet(results)
    except AnalysisException as err:
        # No batch has been committed yet: no counts.
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    latest = stored.where(F.col("v") == stored.select(F.max("v")).scalar())
    return latest.select("region", "category_id", "observations", F.col("views").try_cast("bigint").alias("views"))


def start_current_rows_stream(spark: SparkSession, landing_root: str, table: str, path: str, checkpoint: str) -> None:
    """Merge newly landed statistics into the stored current-row table, then stop.

    Each micro-batch is typed and merged by observation key into the
    (region, month) partitions it touches, as the batch merge job does;
    the table is created on the first batch. Merging the same rows twice
    changes nothing, so a replayed batch leaves the table as it was.
    """
    from trendlake.plans.maintenance import create_current_table, merge_increment

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        typed = typed_observations(batch)
        if not session.catalog.tableExists(table):
            create_current_table(session, typed, table, path)
        else:
            merge_increment(session, table, path, typed, f"{path}_staging/batch={batch_id}")

    query = (
        raw_rows_stream(spark, landing_root)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
