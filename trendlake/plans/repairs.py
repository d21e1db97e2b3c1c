"""Recovering statistics values from what other columns and rows show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.rules import int_rule, trim_ws
from trendlake.plans.pipelines import Lake
from trendlake.sinks.catalog import register_table
from trendlake.sinks.files import balanced_for_write, write_parquet
from trendlake.sources import tables

COUNTS = ["views", "likes", "dislikes", "comment_count"]
REPAIRED_COLUMNS = ["source_file", "landed_at", "region", "trending_date", "video_id", "category_id", *COUNTS, "repairs"]

# Digits in groups of three, such as 1,234,567.
GROUPED_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+$"
# Image addresses hold the video id as /vi/<id>/.
THUMBNAIL_ID = r"^[\s\S]*?/vi/([^/]*)/"


def _filled(text: Column) -> Column:
    trimmed = trim_ws(text)
    return F.when(F.length(trimmed) > 0, trimmed)


def grouped_integer(column: str) -> Column:
    """64-bit integer from digits with thousands separators, else null."""
    text = trim_ws(column)
    return F.when(text.rlike(GROUPED_PATTERN), F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))


def usual_categories(rows: DataFrame) -> DataFrame:
    """The category on most rows of each video (``_usual``), ties to the smaller id.

    Rows are counted per (video, category) first, so a video with very many
    rows is combined before the shuffle.
    """
    known = rows.where("video_id IS NOT NULL AND category_id IS NOT NULL")
    counts = known.groupBy("video_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("video_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "category_id")).alias("_most"))
    return most.select("video_id", F.col("_most.category_id").alias("_usual"))


def repaired_rows(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` in which a missing or unreadable value could be recovered.

    A blank video_id comes from the thumbnail address, a count from digits
    with thousands separators, a category_id from the video's other rows.
    ``repairs`` names the recovered columns; all other values follow the
    reading rules.
    """
    own, shown = _filled(F.col("video_id")), _filled(F.regexp_extract("thumbnail_link", THUMBNAIL_ID, 1))
    rows = raw.select(
        "source_file",
        "landed_at",
        "region",
        "trending_date",
        F.coalesce(own, shown).alias("video_id"),
        (own.isNull() & shown.isNotNull()).alias("_video_id"),
        int_rule("category_id").alias("category_id"),
        *[F.coalesce(int_rule(c), grouped_integer(c)).alias(c) for c in COUNTS],
        *[grouped_integer(c).isNotNull().alias(f"_{c}") for c in COUNTS],
    )
    # Only rows that lack a category meet the usual ones; no null key is shuffled.
    lacks = F.col("category_id").isNull() & F.col("video_id").isNotNull()
    found = rows.where(lacks).join(usual_categories(rows), "video_id", "left")
    found = found.withColumn("category_id", F.col("_usual")).withColumn("_category_id", F.col("_usual").isNotNull())
    whole = rows.where(~lacks).withColumn("_category_id", F.lit(False)).unionByName(found.drop("_usual"))
    repairs = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in sorted(["video_id", "category_id", *COUNTS])]))
    return whole.withColumn("repairs", repairs).where(F.size("repairs") > 0).select(*REPAIRED_COLUMNS)


def run_repairs(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Store the repaired rows as the table ``repaired_statistics`` by region, ready to be loaded."""
    rows, path = repaired_rows(raw), lake.path("cleansed", "repaired_statistics")
    write_parquet(balanced_for_write(rows, ["region"]), path, partition_by=["region"])
    return register_table(spark, f"{lake.db('cleansed')}.repaired_statistics", path, schema=rows.schema, partition_by=["region"])


def repair_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics rows with at least one recovered value."""
    lake = Lake.fresh(spark, "repairs").create(spark)
    return run_repairs(spark, tables.trending_rows(spark, folder), lake).select(*REPAIRED_COLUMNS)
