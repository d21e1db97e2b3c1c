"""Approximate dashboard figures computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.rules import int_rule, trim_ws
from trendlake.functions.tags import tag_list
from trendlake.operators.statistics import current_rows
from trendlake.sources import tables

# The distinct-count sketch has 2^14 buckets: under 1% standard error, and
# nearly exact counts while a group is small.
DISTINCT_LOG_BUCKETS = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos per region and category over every landed row.

    A HyperLogLog sketch per group is built map-side and merged, so the
    cost does not grow with the number of distinct videos.
    """
    raw = tables.trending_rows(spark, folder)
    vid = trim_ws("video_id")
    rows = raw.select("region", int_rule("category_id").alias("category_id"), vid.alias("video_id")).where(F.length("video_id") > 0)
    return rows.groupBy("region", "category_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", DISTINCT_LOG_BUCKETS)).cast("double").alias("approx_videos"))


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category."""
    cur = current_rows(tables.trending_rows(spark, folder), text_columns=()).where(F.col("views").isNotNull())
    agg = cur.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select("category_id", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_tags(tagged: DataFrame, support: float = 0.01) -> DataFrame:
    """Tags holding at least ``support`` of their region's tag occurrences.

    Occurrences are counted per (region, tag) with map-side combining, and
    the region totals come from those counts, one row per region, so one pass over the rows
    suffices and no region is gathered in one task.
    """
    counts = tagged.groupBy("region", "tag").agg(F.count(F.lit(1)).alias("approx_count"))
    totals = counts.groupBy(F.col("region").alias("_r")).agg(F.sum("approx_count").alias("_n"))
    joined = counts.join(F.broadcast(totals), counts["region"] == totals["_r"])
    return joined.where(F.col("approx_count") >= F.lit(support) * F.col("_n")).select("region", "tag", "approx_count")


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent tags per region among the current rows."""
    cur = current_rows(tables.trending_rows(spark, folder), text_columns=("tags",))
    return frequent_tags(cur.select("region", F.explode(tag_list("tags")).alias("tag")))
