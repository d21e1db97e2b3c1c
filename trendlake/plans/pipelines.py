"""The lake's three jobs and the dashboard report.

* categories job: JSON category documents to a flat, typed, catalogued table.
* cleansing job: raw statistics of chosen regions to typed Snappy Parquet,
  one folder per region.
* analytics job: cleansed statistics joined to the categories on
  ``category_id = id``, published by region and category.
* report job: trending metrics per region and category title.

Each job reads DataFrames or catalog tables, writes files under a path it
is given and registers the result, so the next job reads only stored
tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.categories import CATEGORY_COLUMNS, categories, unique_categories, unreadable_documents
from trendlake.functions.rules import int_rule
from trendlake.operators.joins import has_at_most, join_equi
from trendlake.operators.statistics import CLEANSE_REGIONS, CLEANSED_COLUMNS, CLEANSED_SCHEMA, cleanse
from trendlake.session import new_run_dir, run_id
from trendlake.sinks.catalog import ensure_database, publish_table, register_table
from trendlake.sinks.files import DEFAULT_MAX_RECORDS_PER_FILE, balanced_for_write, write_compacted_parquet, write_parquet
from trendlake.sources import tables
from trendlake.streaming.statistics import start_incremental_cleanse

ANALYTICS_COLUMNS = CLEANSED_COLUMNS + CATEGORY_COLUMNS
ANALYTICS_PARTITIONS = ["region", "category_id"]
REPORT_COLUMNS = ["region", "snippet_title", "rows", "videos", "views", "likes", "dislikes", "comment_count"]

# A category table larger than this is joined without a broadcast.
CATEGORY_BROADCAST_MAX_ROWS = 100_000


@dataclass(frozen=True)
class Lake:
    """Where one lake keeps its zones, and the catalog names it uses."""

    root: str
    suffix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Lake:
        """A new lake in its own folder under the shared folder."""
        root = new_run_dir(spark, job)
        return cls(root=root, suffix="_" + run_id(root))

    def db(self, zone: str) -> str:
        return f"{zone}{self.suffix}"

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def create(self, spark: SparkSession) -> Lake:
        for zone in ("raw", "cleansed", "analytics"):
            ensure_database(spark, self.db(zone), f"{self.root}/{zone}/_db")
        return self

    @property
    def raw_statistics_table(self) -> str:
        return f"{self.db('raw')}.statistics_rows"

    @property
    def quarantine_table(self) -> str:
        return f"{self.db('raw')}.quarantined_rows"

    @property
    def arrivals_table(self) -> str:
        return f"{self.db('raw')}.arrivals"

    @property
    def finished_runs_table(self) -> str:
        return f"{self.db('raw')}.finished_runs"

    @property
    def published_categories_table(self) -> str:
        return f"{self.db('cleansed')}.published_categories"

    @property
    def categories_table(self) -> str:
        return f"{self.db('cleansed')}.categories"

    @property
    def statistics_table(self) -> str:
        return f"{self.db('cleansed')}.statistics"

    @property
    def changes_table(self) -> str:
        return f"{self.db('cleansed')}.statistics_changes"

    @property
    def analytics_table(self) -> str:
        return f"{self.db('analytics')}.videos"

    @property
    def report_table(self) -> str:
        return f"{self.db('analytics')}.trend_report"


def land_raw_statistics(spark: SparkSession, rows: DataFrame, lake: Lake, mode: str = "overwrite_partitions") -> DataFrame:
    """Lay out landed statistics rows as a raw table partitioned by region.

    Values are kept exactly as text (Parquet keeps empty strings apart
    from nulls, which CSV cannot). Jobs that read the table with a region
    predicate then open only those region folders.
    """
    path = lake.path("raw", "statistics_rows")
    write_parquet(balanced_for_write(rows, ["region"]), path, mode=mode, partition_by=["region"])
    return register_table(spark, lake.raw_statistics_table, path, schema=rows.schema, partition_by=["region"])


def run_categories(spark: SparkSession, docs: DataFrame, lake: Lake) -> DataFrame:
    """Convert the current version of every document into the category table.

    Unreadable documents are listed with the reason in
    ``cleansed/unreadable_documents``. The table is replaced on every run. Its
    rows name their document and version, so that a later conversion of
    notified documents replaces rows instead of repeating them.
    """
    write_parquet(unreadable_documents(docs), lake.path("cleansed", "unreadable_documents"))
    cats = categories(docs, keep=["object_key", "uploaded_at"])
    write_compacted_parquet(cats, lake.path("cleansed", "categories"))
    return register_table(spark, lake.categories_table, lake.path("cleansed", "categories"), schema=cats.schema)


def run_cleansing(
    spark: SparkSession,
    raw: DataFrame,
    lake: Lake,
    regions: tuple[str, ...] | None = CLEANSE_REGIONS,
    mode: str = "overwrite_partitions",
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> DataFrame:
    """Type the chosen regions, or all if None, and write them by region, compacted.

    The default mode replaces only the regions in this run's data, so a
    rerun for one region leaves the other folders' files untouched.
    """
    typed = cleanse(raw, regions)
    path = lake.path("cleansed", "statistics")
    write_compacted_parquet(typed, path, ["region"], mode=mode, max_records_per_file=max_records_per_file)
    return register_table(spark, lake.statistics_table, path, schema=typed.schema, partition_by=["region"])


def run_incremental_cleansing(
    spark: SparkSession, raw: DataFrame, lake: Lake, regions: tuple[str, ...] = CLEANSE_REGIONS
) -> DataFrame:
    """Cleanse what landed since the last run and publish from all of it.

    ``raw`` is a stream of landed rows. The statistics table then reads the
    stream's own folder, where a log lists the files of finished batches, so
    ``run_analytics`` sees every landed file once. ``run_cleansing`` turns the
    table back to the batch job's folder.
    """
    path = lake.path("cleansed", "landed_statistics")
    start_incremental_cleanse(spark, raw, path, lake.path("cleansed", "_landed_statistics_checkpoint"), regions)
    # Folders come from the stream's log, so the catalog has no partitions to list.
    return register_table(spark, lake.statistics_table, path, schema=CLEANSED_SCHEMA)


def analytics_rows(stats: DataFrame, cats: DataFrame, unique: bool = False) -> DataFrame:
    """Statistics joined to categories on ``category_id = id`` (inner).

    Both key columns stay. With ``unique`` the categories are first cut to
    one row per id, so no statistics row is repeated.
    """
    if unique:
        cats = unique_categories(cats)
    joined = join_equi(
        stats.select(*CLEANSED_COLUMNS),
        cats.select(*CATEGORY_COLUMNS),
        ["category_id"],
        ["id"],
        broadcast_max_rows=CATEGORY_BROADCAST_MAX_ROWS,
    )
    return joined.select(*ANALYTICS_COLUMNS)


def run_analytics(spark: SparkSession, lake: Lake, unique: bool = False, mode: str = "overwrite") -> DataFrame:
    """Join the stored cleansed tables and publish the analytics table."""
    rows = analytics_rows(spark.table(lake.statistics_table), spark.table(lake.categories_table), unique)
    return publish_table(
        spark,
        balanced_for_write(rows, ANALYTICS_PARTITIONS),
        lake.analytics_table,
        lake.path("analytics", "videos"),
        ANALYTICS_PARTITIONS,
        mode=mode,
    )


def trend_metrics(analytics: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Trending metrics per group of the analytics rows.

    rows: row count; videos: distinct non-null video_id; views, likes,
    dislikes, comment_count: sums of non-null values, null if a sum
    exceeds 64 bits. Rows are snapshots
    per video, day and region, so the sums add snapshots.
    """
    dims = dims or ["region", "snippet_title"]
    return analytics.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_id").alias("videos"),
        F.try_sum("views").alias("views"),
        F.try_sum("likes").alias("likes"),
        F.try_sum("dislikes").alias("dislikes"),
        F.try_sum("comment_count").alias("comment_count"),
    )


def run_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write the dashboard table of metrics by region and category title."""
    report = trend_metrics(spark.table(lake.analytics_table))
    path = lake.path("analytics", "trend_report")
    write_parquet(report.hint("rebalance"), path)
    return register_table(spark, lake.report_table, path, schema=report.schema)


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


# Queries over the raw-zone folder.


def categories_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The category documents as one flat, typed, registered table."""
    lake = Lake.fresh(spark, "categories").create(spark)
    return _ordered(run_categories(spark, tables.category_docs(spark, folder), lake), CATEGORY_COLUMNS)


def statistics_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statistics of ca, gb and us, stored by region.

    The region filter reaches the scan, so other regions' rows are skipped.
    """
    lake = Lake.fresh(spark, "cleanse").create(spark)
    return _ordered(run_cleansing(spark, tables.trending_rows(spark, folder), lake), CLEANSED_COLUMNS)


def _published(spark: SparkSession, folder: str, unique: bool) -> DataFrame:
    lake = Lake.fresh(spark, "analytics").create(spark)
    run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, tables.trending_rows(spark, folder), lake)
    return _ordered(run_analytics(spark, lake, unique=unique), ANALYTICS_COLUMNS)


def analytics_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed statistics joined to every category row with their id."""
    return _published(spark, folder, unique=False)


def analytics_publish_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed statistics joined to one category row per id."""
    return _published(spark, folder, unique=True)


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard metrics by region and category title, from the analytics
    table with one category row per id, written as a report table."""
    return _ordered(refresh_lake(spark, Lake.fresh(spark, "report").create(spark), folder), REPORT_COLUMNS)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild categories, cleansed statistics, analytics and report.

    Every step overwrites what it owns, so running the refresh again over
    the same lake leaves each table with the same rows.
    """
    return _ordered(refresh_lake(spark, Lake.fresh(spark, "refresh").create(spark), folder), REPORT_COLUMNS)


def refresh_lake(spark: SparkSession, lake: Lake, folder: str) -> DataFrame:
    """Run the four jobs in order over ``lake`` and return the report table."""
    run_categories(spark, tables.category_docs(spark, folder), lake)
    run_cleansing(spark, tables.trending_rows(spark, folder), lake, mode="overwrite")
    run_analytics(spark, lake, unique=True)
    return run_report(spark, lake)


_CATEGORY_TITLES_SQL = (Path(__file__).with_name("category_titles.sql")).read_text()


def category_titles(spark: SparkSession, statistics: DataFrame, cats: DataFrame, region: str) -> DataFrame:
    """The project's SQL query: titles of one region's rows with category titles.

    ``statistics`` is raw text; its category_id is read by the integer rule
    first. Duplicate rows and duplicate category ids multiply, and null ids
    never match. The region is a bound parameter, not spliced into the text.
    """
    stats = statistics.select("title", int_rule("category_id").alias("category_id"), "region")
    cats = cats.select("id", "snippet_title")
    if has_at_most(cats, CATEGORY_BROADCAST_MAX_ROWS):
        cats = F.broadcast(cats)
    return spark.sql(_CATEGORY_TITLES_SQL, args={"region": region}, statistics=stats, categories=cats)


def us_category_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of us trending rows with their category titles."""
    cats = categories(tables.category_docs(spark, folder))
    return category_titles(spark, tables.trending_rows(spark, folder), cats, "us")
