"""Accounting for statistics rows from landing to publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.statistics import CLEANSE_REGIONS
from trendlake.plans.pipelines import Lake, run_analytics, run_categories, run_cleansing
from trendlake.sources import tables

ZONE_COUNTS = ["landed_rows", "cleansed_rows", "no_category_rows", "unmatched_rows", "published_rows", "extra_rows"]


def zone_counts(raw: DataFrame, statistics: DataFrame, cats: DataFrame, analytics: DataFrame) -> DataFrame:
    """Rows per region of ``raw`` in each zone's table.

    no_category_rows and unmatched_rows are cleansed rows that publishing
    leaves out, for want of a category id or of a category with that id.
    extra_rows are the published rows beyond one per cleansed row. Rows are
    counted per region and category before any join.
    """
    n = F.count(F.lit(1))
    landed = raw.groupBy("region").agg(n.alias("landed_rows"))
    known = cats.where("id IS NOT NULL").select(F.col("id").alias("category_id"), F.lit(True).alias("_known")).distinct()
    cleansed = statistics.groupBy("region", "category_id").agg(n.alias("n")).join(known, "category_id", "left")
    no_id = F.col("category_id").isNull()
    cleansed = cleansed.groupBy("region").agg(
        F.sum("n").alias("cleansed_rows"),
        F.sum(F.when(no_id, F.col("n"))).alias("no_category_rows"),
        F.sum(F.when(~no_id & F.col("_known").isNull(), F.col("n"))).alias("unmatched_rows"),
        F.sum(F.when(F.col("_known"), F.col("n"))).alias("_matched"),
    )
    published = analytics.groupBy("region").agg(n.alias("published_rows"))
    zones = landed.join(cleansed, "region", "left").join(published, "region", "left").na.fill(0)
    zones = zones.withColumn("extra_rows", F.col("published_rows") - F.col("_matched"))
    return zones.select("region", *ZONE_COUNTS)


def broken_laws(zones: DataFrame, regions: tuple[str, ...] = CLEANSE_REGIONS) -> DataFrame:
    """(region, law) for each region whose counts don't balance.

    Every landed row of the cleansed ``regions`` is cleansed, and every
    cleansed row is either published or left out for a counted reason; a
    join adds copies but never takes any away.
    """
    balance = F.col("no_category_rows") + F.col("unmatched_rows") + F.col("published_rows") - F.col("extra_rows")
    laws = F.array_compact(
        F.array(
            F.when(F.col("region").isin(*regions) & (F.col("cleansed_rows") != F.col("landed_rows")), F.lit("landed rows are cleansed")),
            F.when(F.col("cleansed_rows") != balance, F.lit("cleansed rows are published or accounted for")),
            F.when(F.col("extra_rows") < 0, F.lit("no matched row is missing from the published ones")),
        )
    )
    return zones.select("region", F.explode(laws).alias("law"))


def reconcile_lake(spark: SparkSession, raw: DataFrame, lake: Lake, regions: tuple[str, ...] = CLEANSE_REGIONS) -> DataFrame:
    """Counts per region over the lake's stored tables; an error names the regions that break a law."""
    stored = (spark.table(t) for t in (lake.statistics_table, lake.categories_table, lake.analytics_table))
    zones = zone_counts(raw, *stored)
    broken = broken_laws(zones, regions).collect()
    if broken:
        raise ValueError("counts don't balance: " + "; ".join(f"{r.region} breaks '{r.law}'" for r in broken))
    return zones


def reconcile_zones(spark: SparkSession, folder: str) -> DataFrame:
    """How many statistics rows of each region were cleansed, lost or multiplied on the way to publishing."""
    lake = Lake.fresh(spark, "zones").create(spark)
    raw = tables.trending_rows(spark, folder)
    run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, raw, lake)
    run_analytics(spark, lake)
    return reconcile_lake(spark, raw, lake)
