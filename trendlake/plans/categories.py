"""Queries and jobs over the category reference documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.categories import (
    CATEGORY_COLUMNS,
    categories,
    category_elements,
    current_versions,
    document_report,
)
from trendlake.functions.rules import int_rule, utc_date
from trendlake.operators.joins import has_at_most
from trendlake.operators.statistics import OBSERVATION_KEY, current_rows
from trendlake.plans.pipelines import Lake
from trendlake.sinks.catalog import register_table
from trendlake.sinks.files import write_parquet
from trendlake.sources import tables
from trendlake.sources.tables import REFERENCE_PREFIX


# Titles over time are broadcast up to so many rows.
TITLE_BROADCAST_MAX_ROWS = 1_000_000


def json_objects(listing: DataFrame, prefix: str = REFERENCE_PREFIX, suffix: str = ".json") -> DataFrame:
    """Objects under ``prefix`` at any depth whose key ends exactly in ``suffix``.

    Case matters, so ``.JSON``, ``.json.bak`` and ``.json.gz`` are left out.
    """
    return listing.where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(suffix)).select(
        "object_key", "size_bytes"
    )


def select_json_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The category JSON objects of the raw-zone listing."""
    return json_objects(tables.raw_objects(spark, folder))


def validate_category_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded document version, with whether it can be converted."""
    return document_report(tables.category_docs(spark, folder))


def titles_by_region(docs: DataFrame) -> DataFrame:
    """Category title per (region, id) from the latest upload of that region listing the id.

    Ties on upload time go to the larger object key, and within one
    document the last element wins.
    """
    rows = category_elements(docs.where(F.col("region").isNotNull()), keep=["region", "object_key", "uploaded_at"])
    best = rows.where(F.col("id").isNotNull()).groupBy("region", "id").agg(
        F.max(F.struct("uploaded_at", "object_key", "_pos", "snippet_title", "snippet_assignable")).alias("_b")
    )
    return best.select(
        "region", "id", F.col("_b.snippet_title").alias("snippet_title"), F.col("_b.snippet_assignable").alias("snippet_assignable"), F.col("_b.object_key").alias("object_key")
    )


def categories_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Category titles per region from each region's latest listing."""
    return titles_by_region(tables.category_docs(spark, folder))


def titles_over_time(docs: DataFrame) -> DataFrame:
    """The title each region used for a category id from one day up to the next change.

    One row per (region, id) and UTC day with an upload that lists the id:
    valid_from is that day, valid_to the next such day (null for the last).
    The latest upload of the day counts; ties go to the larger object key,
    and within one document the last element wins.
    """
    rows = category_elements(docs.where(F.col("region").isNotNull()), keep=["region", "object_key", "uploaded_at"])
    daily = rows.where(F.col("id").isNotNull()).groupBy("region", "id", utc_date("uploaded_at").alias("valid_from")).agg(
        F.max(F.struct("uploaded_at", "object_key", "_pos", "snippet_title")).alias("_b")
    )
    following = F.lead("valid_from").over(Window.partitionBy("region", "id").orderBy("valid_from"))
    return daily.select("region", "id", "valid_from", following.alias("valid_to"), "_b.snippet_title", "_b.uploaded_at")


def titles_as_of(current: DataFrame, docs: DataFrame) -> DataFrame:
    """Each current row with the title its region used for its category on its trending day.

    A row meets at most one span of days, so none is repeated, and documents
    uploaded later never change the title of an earlier day.
    """
    spans = titles_over_time(docs).withColumnsRenamed({"region": "_region", "id": "_id"})
    if has_at_most(spans, TITLE_BROADCAST_MAX_ROWS):
        spans = F.broadcast(spans)
    day = F.col("trending_date")
    within = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    match = (F.col("region") == F.col("_region")) & (F.col("category_id") == F.col("_id")) & within
    return current.join(spans, match, "left").select(*OBSERVATION_KEY, "category_id", "snippet_title", "uploaded_at")


def category_titles_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Current statistics rows with the category title in use on their day."""
    current = current_rows(tables.trending_rows(spark, folder), text_columns=())
    return titles_as_of(current.select(*OBSERVATION_KEY, "category_id"), tables.category_docs(spark, folder))


UPSERT_COLUMNS = ["id", "snippet_title", "snippet_assignable", "snippet_channelid", "object_key", "uploaded_at"]


def _applied(docs: DataFrame) -> DataFrame:
    """Elements of readable versions with their place in upload order."""
    rows = category_elements(docs, keep=["object_key", "uploaded_at"]).where(F.col("id").isNotNull())
    return rows.select(
        "id",
        F.struct("uploaded_at", "object_key", "_pos").alias("_order"),
        "snippet_title",
        "snippet_assignable",
        "snippet_channelid",
        "object_key",
        "uploaded_at",
    )


def merge_categories(stored: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Merge document versions into a per-id category table.

    Versions apply in upload order (ties: larger object key later) and,
    within a document, in element order; the last element applied for an
    id wins. ``stored`` rows carry their own place in that order, so merging
    new uploads into a stored table equals converting everything at once.
    """
    incoming = _applied(docs)
    rows = incoming if stored is None else stored.unionByName(incoming)
    best = rows.groupBy("id").agg(F.max(F.struct("_order", *UPSERT_COLUMNS[1:])).alias("_b"))
    return best.select("id", F.col("_b._order").alias("_order"), *[F.col(f"_b.{c}").alias(c) for c in UPSERT_COLUMNS[1:]])


def upsert_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One category row per id, merged from uploads in upload order.

    The stored table is built from uploads up to the middle of the upload
    period, then the later uploads are merged into it by id. Each version
    of the stored table goes to a new folder and the catalog entry is
    switched to it, so readers never see a half-written table.
    """
    lake = Lake.fresh(spark, "upsert").create(spark)
    docs = tables.category_docs(spark, folder)
    middle = docs.select(F.timestamp_seconds((F.min(F.unix_seconds("uploaded_at")) + F.max(F.unix_seconds("uploaded_at"))) / 2)).scalar()
    table = f"{lake.db('cleansed')}.category_upserts"
    first = f"{lake.root}/cleansed/category_upserts/v1"
    write_parquet(merge_categories(None, docs.where(F.col("uploaded_at") <= middle)), first)
    stored = register_table(spark, table, first)
    second = f"{lake.root}/cleansed/category_upserts/v2"
    write_parquet(merge_categories(stored, docs.where(F.col("uploaded_at") > middle)), second)
    return register_table(spark, table, second).select(*UPSERT_COLUMNS)


def conflicting_titles(cats: DataFrame) -> DataFrame:
    """Ids with at least two distinct titles across documents."""
    agg = cats.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_set("snippet_title")).alias("titles"),
        F.count_distinct("object_key").alias("documents"),
    )
    return agg.where(F.size("titles") >= 2)


def conflicting_category_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids that carry different titles in different documents."""
    return conflicting_titles(categories(tables.category_docs(spark, folder), keep=["object_key"]))


def retype_category_table(spark: SparkSession, table: str, new_path: str) -> DataFrame:
    """Rewrite a category table whose id is text with a 64-bit integer id.

    The rows are rewritten to a new folder, so no file ever mixes both id
    types, and the catalog entry is replaced to point at it.
    """
    old = spark.table(table)
    retyped = old.select(*[int_rule("id").alias("id") if c == "id" else F.col(c) for c in old.columns])
    write_parquet(retyped, new_path)
    return register_table(spark, table, new_path)


def retype_category_id(spark: SparkSession, folder: str) -> DataFrame:
    """Store categories with a text id, then retype the id to bigint in place."""
    lake = Lake.fresh(spark, "retype").create(spark)
    docs = tables.category_docs(spark, folder)
    table = lake.categories_table
    text_path = lake.path("cleansed", "categories_text")
    # The id as it appears in the document: JSON numbers as decimal text,
    # strings unchanged.
    as_text = category_elements(current_versions(docs), typed_id=False)
    write_parquet(as_text.select(*CATEGORY_COLUMNS), text_path)
    register_table(spark, table, text_path)
    return retype_category_table(spark, table, lake.path("cleansed", "categories")).select(*CATEGORY_COLUMNS)



def title_history(docs: DataFrame) -> DataFrame:
    """Every title a region's documents gave each id, with when it was uploaded.

    One row per (region, id, snippet_title) over readable versions:
    first_uploaded_at and last_uploaded_at of the versions carrying it, and
    versions, how many distinct versions did.
    """
    rows = category_elements(docs.where(F.col("region").isNotNull()), keep=["region", "object_key", "uploaded_at"])
    rows = rows.where(F.col("id").isNotNull() & F.col("snippet_title").isNotNull())
    return rows.groupBy("region", "id", "snippet_title").agg(
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.count_distinct("object_key", "uploaded_at").alias("versions"),
    )


def category_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per region and category id over time, to audit title changes."""
    return title_history(tables.category_docs(spark, folder))
