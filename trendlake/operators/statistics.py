"""Typing raw statistics rows and choosing the current row of each observation.

An observation is one video on one region's trending list on one day. The
same observation can land several times: as exact repeated lines, and as
corrected rows re-landed days later. The current row is the one landed
last; rows landed at the same instant are ordered by typed views (nulls
lowest), then by title in code-point order, then by the remaining values so
that the choice never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.rules import bool_rule, date_rule, int_rule, timestamp_rule, trim_ws
from trendlake.operators.mapping import apply_mapping

# Columns of the cleansed statistics, which keep the names of the raw ones.
CLEANSED_SCHEMA = (
    StructType()
    .add("video_id", "string")
    .add("trending_date", "string")
    .add("title", "string")
    .add("channel_title", "string")
    .add("category_id", "long")
    .add("publish_time", "string")
    .add("tags", "string")
    .add("views", "long")
    .add("likes", "long")
    .add("dislikes", "long")
    .add("comment_count", "long")
    .add("thumbnail_link", "string")
    .add("comments_disabled", "boolean")
    .add("ratings_disabled", "boolean")
    .add("video_error_or_removed", "boolean")
    .add("description", "string")
    .add("region", "string")
)

CLEANSED_COLUMNS = CLEANSED_SCHEMA.names

# Regions the cleansing job reads by default.
CLEANSE_REGIONS = ("ca", "gb", "us")

OBSERVATION_KEY = ["video_id", "trending_date", "region"]

# Columns of the current-row table, in order.
CURRENT_COLUMNS = [
    "video_id",
    "trending_date",
    "region",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
    "source_file",
    "landed_at",
]

_COUNTS = ["views", "likes", "dislikes", "comment_count"]
_FLAGS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]


def cleanse(raw: DataFrame, regions: tuple[str, ...] | None = CLEANSE_REGIONS, extra: list[str] | None = None) -> DataFrame:
    """Typed statistics by the cleansing mapping, for the given regions.

    The region filter is on the partition column of a landed tree, so it
    prunes folders. ``extra`` columns are carried unchanged after the
    mapped ones.
    """
    if regions is not None:
        raw = raw.where(F.col("region").isin(list(regions)))
    mapped = [(f.name, f.name, f.dataType.simpleString()) for f in CLEANSED_SCHEMA]
    mapped += [(c, c, "string") for c in (extra or [])]
    return apply_mapping(raw, mapped)


def typed_observations(raw: DataFrame) -> DataFrame:
    """Raw rows typed for current-row selection, keyed rows only.

    Rows whose trimmed video_id is null or empty, or whose trending_date is
    not a valid day, are left out. ``_rank`` holds the ordering of rows
    within an observation.
    """
    vid = trim_ws("video_id")
    typed = raw.select(
        vid.alias("video_id"),
        date_rule("trending_date").alias("trending_date"),
        F.col("region"),
        trim_ws("title").alias("title"),
        trim_ws("channel_title").alias("channel_title"),
        int_rule("category_id").alias("category_id"),
        timestamp_rule("publish_time").alias("publish_time"),
        F.col("tags"),
        *[int_rule(c).alias(c) for c in _COUNTS],
        *[bool_rule(c).alias(c) for c in _FLAGS],
        F.col("description"),
        F.col("source_file"),
        F.col("landed_at"),
        F.col("title").alias("_raw_title"),
        F.col("thumbnail_link").alias("_raw_thumbnail"),
    ).where((F.length(F.col("video_id")) > 0) & F.col("trending_date").isNotNull())
    return typed


# Long free-text columns. They are carried through the current-row
# aggregation only when a job asks for them, since they dominate the bytes
# that the aggregation shuffles.
TEXT_COLUMNS = ("tags", "description")

# Short columns that break ties after landed_at, views and raw title.
TIE_BREAK_COLUMNS = [
    "channel_title",
    "category_id",
    "publish_time",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "source_file",
    "_raw_thumbnail",
    "title",
]


def _winner_struct(text_columns: tuple[str, ...]) -> F.Column:
    # Ordering of rows within one observation: landed_at, typed views
    # (nulls lowest), raw title, then the short columns, then any text
    # columns carried. The same short tie-break applies whichever text
    # columns ride along, so every job picks the same winner.
    return F.struct(
        F.col("landed_at").alias("_k1"),
        F.col("views").alias("_k2"),
        F.col("_raw_title").alias("_k3"),
        *[F.col(c) for c in TIE_BREAK_COLUMNS],
        *[F.col(c) for c in text_columns],
        F.col("views"),
        F.col("landed_at"),
    )


def current_rows(raw: DataFrame, text_columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """One current, typed row per (video_id, trending_date, region).

    A single aggregation keeps the winning row of each observation. The
    aggregate is combined map-side, so an observation landed many times
    is reduced before the shuffle and no group is gathered whole. Only the
    ``text_columns`` asked for are carried (and read from storage); the
    others are absent from the result.
    """
    return reduce_to_current(typed_observations(raw), text_columns=text_columns)


def reduce_to_current(
    typed: DataFrame, keep_ordering: bool = False, text_columns: tuple[str, ...] = TEXT_COLUMNS, per: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the winning row of each observation in already typed rows.

    With ``per``, one row is kept for each value of these columns too.

    With ``keep_ordering`` the raw title and thumbnail used to order tied
    rows are kept as ``_raw_title`` and ``_raw_thumbnail``, so a stored
    current-row table can later be merged with new rows exactly.
    """
    unknown = set(text_columns) - set(TEXT_COLUMNS)
    if unknown:
        raise ValueError(f"not text columns: {sorted(unknown)}")
    best = typed.groupBy(*OBSERVATION_KEY, *per).agg(F.max(_winner_struct(tuple(text_columns))).alias("_w"))
    hidden = [F.col("_w._k3").alias("_raw_title"), F.col("_w._raw_thumbnail").alias("_raw_thumbnail")]
    carried = [c for c in CURRENT_COLUMNS if c not in OBSERVATION_KEY and (c not in TEXT_COLUMNS or c in text_columns)]
    return best.select(
        *[F.col(c) for c in (*OBSERVATION_KEY, *per)],
        *[F.col(f"_w.{c}").alias(c) for c in carried],
        *(hidden if keep_ordering else []),
    )

