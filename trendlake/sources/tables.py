"""Names and layouts of the raw-zone tables, and a reader for them.

The raw zone is held as four Parquet tables in one folder:

* ``trending_rows``: one row per landed CSV data line, every value as text,
  plus ``region``, ``source_file`` and ``landed_at`` from the object path.
* ``category_docs``: one row per uploaded category JSON document version.
* ``upload_notices``: object-created notifications as delivered.
* ``raw_objects``: the listing of the raw zone's current objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRENDING_ROWS = "trending_rows"
CATEGORY_DOCS = "category_docs"
UPLOAD_NOTICES = "upload_notices"
RAW_OBJECTS = "raw_objects"

# The 16 columns of a statistics CSV file, in file order.
CSV_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

# Columns added from the object path and its arrival.
LANDING_COLUMNS = ["region", "source_file", "landed_at"]

RAW_STATISTICS_COLUMNS = CSV_COLUMNS + LANDING_COLUMNS

# Key prefixes of the raw zone.
STATISTICS_PREFIX = "trending/raw_statistics/"
REFERENCE_PREFIX = "trending/raw_statistics_reference_data/"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw-zone table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRENDING_ROWS)


def category_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_DOCS)


def upload_notices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPLOAD_NOTICES)


def raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_OBJECTS)
