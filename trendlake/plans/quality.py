"""Data-quality jobs over the raw statistics rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.rules import (
    bool_rule,
    date_rule,
    has_encoding_damage,
    int_rule,
    is_blank,
    timestamp_rule,
    trim_ws,
    utc_date,
)
from trendlake.plans.pipelines import Lake, run_cleansing
from trendlake.sinks.catalog import register_table
from trendlake.sinks.files import write_parquet
from trendlake.sources import tables
from trendlake.sources.tables import RAW_STATISTICS_COLUMNS

_COUNTS = ["views", "likes", "dislikes", "comment_count"]
_LONG_TEXTS = ["title", "tags", "description"]
_FLAGS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & ~is_blank(c)


def rejection_reasons() -> Column:
    """Sorted distinct reason codes why a raw row is unfit to load; empty when fit.

    missing_video_id: trimmed video_id null or empty. bad_trending_date:
    not a valid day. bad_publish_time: not null but in neither layout.
    bad_category_id: filled but not an integer. bad_count: a count filled but
    not an integer, or negative. bad_flag: a flag not null but not a boolean.
    """
    vid = trim_ws("video_id")
    bad_count = F.lit(False)
    for c in _COUNTS:
        bad_count = bad_count | (_filled(c) & (int_rule(c).isNull() | (int_rule(c) < 0)))
    bad_flag = F.lit(False)
    for c in _FLAGS:
        bad_flag = bad_flag | (F.col(c).isNotNull() & bool_rule(c).isNull())
    checks = [
        ("bad_category_id", _filled("category_id") & int_rule("category_id").isNull()),
        ("bad_count", bad_count),
        ("bad_flag", bad_flag),
        ("bad_publish_time", F.col("publish_time").isNotNull() & timestamp_rule("publish_time").isNull()),
        ("bad_trending_date", date_rule("trending_date").isNull()),
        ("missing_video_id", vid.isNull() | (F.length(vid) == 0)),
    ]
    # Listed in ascending code order, so the array is already sorted.
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())


def quarantine_bad_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that fail validation, with reasons; the rest are cleansed and loaded."""
    lake = Lake.fresh(spark, "quarantine").create(spark)
    return load_valid_rows(spark, tables.trending_rows(spark, folder), lake).select(*RAW_STATISTICS_COLUMNS, "reasons")


def load_valid_rows(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Load the rows fit for it into the lake's cleansed statistics; return the quarantine table.

    The quarantine table holds the other rows, unchanged, with the reasons.
    """
    flagged = raw.select(*RAW_STATISTICS_COLUMNS, rejection_reasons().alias("reasons"))
    path = lake.path("raw", "quarantine")
    write_parquet(flagged.where(F.size("reasons") > 0), path)
    run_cleansing(spark, flagged.where(F.size("reasons") == 0), lake)
    return register_table(spark, lake.quarantine_table, path, schema=flagged.schema)


def duplicate_rows(raw: DataFrame, long_columns: tuple[str, ...] = tuple(_LONG_TEXTS)) -> DataFrame:
    """Groups of rows identical in every column (nulls equal), with their size.

    Long text is not shuffled for every row. A first pass groups rows by
    the short columns plus a 64-bit hash and the length of each long
    column, which finds every group of identical rows and perhaps a few
    look-alikes. Only the rows of those candidate groups are then grouped
    by their full values, which is exact. When the candidates are too
    many to broadcast, the rows are shuffled once, as a plain grouping
    would shuffle them.
    """
    cols = raw.columns
    short = [c for c in cols if c not in long_columns]
    digest = [x for c in long_columns for x in (F.xxhash64(F.col(c)).alias(f"_h_{c}"), F.length(c).alias(f"_l_{c}"))]
    # One struct key: struct equality treats null fields as equal, and a
    # single plain key keeps one hash partitioning from the join onwards.
    keyed = raw.select(*long_columns, F.struct(*[F.col(c) for c in short], *digest).alias("_sig"))
    candidates = keyed.groupBy("_sig").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_sig")
    suspects = keyed.join(candidates, "_sig", "left_semi")
    # Grouping by the signature as well lets this aggregation reuse the
    # join's partitioning when the candidates were too many to broadcast.
    agg = suspects.groupBy("_sig", *long_columns).agg(F.count(F.lit(1)).alias("copies"))
    return agg.where(F.col("copies") > 1).select(*[F.col(f"_sig.{c}").alias(c) for c in ("video_id", "trending_date", "region", "source_file")], "copies")


def duplicate_statistics_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that arrived more than once, identical in every column."""
    return duplicate_rows(tables.trending_rows(spark, folder).select(*RAW_STATISTICS_COLUMNS))


def encoding_damage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows per region whose text holds the replacement character."""
    raw = tables.trending_rows(spark, folder)
    damaged = has_encoding_damage("title", "channel_title", "tags", "description")
    agg = raw.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.count_if(damaged).alias("damaged_rows"))
    return agg.select("region", "rows", "damaged_rows", (F.col("damaged_rows") / F.col("rows")).alias("share"))


def late_arrivals(spark: SparkSession, folder: str, min_lag_days: int = 2) -> DataFrame:
    """Rows landed at least ``min_lag_days`` after their trending day, by region and delay."""
    raw = tables.trending_rows(spark, folder)
    lag = F.date_diff(utc_date("landed_at"), date_rule("trending_date")).cast("int")
    late = raw.select("region", lag.alias("lag_days"), "source_file").where(F.col("lag_days") >= min_lag_days)
    return late.groupBy("region", "lag_days").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))


def _invalid(c: str) -> Column:
    if c in ("category_id", *_COUNTS):
        return int_rule(c).isNull()
    if c in _FLAGS:
        return bool_rule(c).isNull()
    if c == "trending_date":
        return date_rule(c).isNull()
    if c == "publish_time":
        return timestamp_rule(c).isNull()
    return F.lit(False)


def statistics_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: rows, nulls, empties, invalid values and distinct values.

    Every column is turned into (column, value, empty, invalid) rows and
    counted per distinct value first, so a frequent value is combined
    map-side; a second aggregation folds the values into one row per
    column. Long texts are told apart by their SHA-256 digest, so they are
    not shuffled. Timestamps are compared by their exact microsecond value.
    """
    raw = tables.trending_rows(spark, folder)
    entries = []
    for c in RAW_STATISTICS_COLUMNS:
        dtype = raw.schema[c].dataType.simpleString()
        if dtype == "string":
            value = F.sha2(F.col(c), 256) if c in _LONG_TEXTS else F.col(c)
            empty = is_blank(c)
            invalid = F.col(c).isNotNull() & ~is_blank(c) & _invalid(c)
        else:
            value = F.unix_micros(F.col(c)).cast("string") if dtype.startswith("timestamp") else F.col(c).cast("string")
            empty = F.lit(False)
            invalid = F.lit(False)
        entries.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"), empty.alias("empty"), invalid.alias("invalid")))
    melted = raw.select(F.inline(F.array(*entries)))
    per_value = melted.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("empty").alias("empty"), F.first("invalid").alias("invalid")
    )
    folded = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("empties"),
        F.sum(F.when(F.col("invalid"), F.col("n")).otherwise(0)).alias("invalid"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets a row, also when the table has no rows at all.
    names = raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in RAW_STATISTICS_COLUMNS])).alias("column_name"))
    out = names.join(folded, "column_name", "left")
    return out.select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "nulls", "empties", "invalid", "distinct_values"]])
