"""Category reference documents: validation, versions and flat category rows.

A document is one JSON object whose ``items`` array lists categories:
``{kind, etag, items: [{kind, etag, id, snippet: {channelId, title,
assignable}}]}``. Each body is parsed whole, on the executors, into a
variant value, so one malformed document never stops the others and ids
written either as JSON strings or as JSON numbers are read the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.rules import int_rule
from trendlake.operators.nested import flatten_structs

# Columns of the flat category table, in order.
CATEGORY_COLUMNS = ["id", "kind", "etag", "snippet_channelid", "snippet_title", "snippet_assignable"]


def _item_id(element: Column) -> Column:
    return int_rule(F.try_variant_get(element, "$.id", "string"))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parse of each document body.

    ``is_json``: the body parses as one JSON value. ``has_items``: it is an
    object whose ``items`` is an array. ``readable`` is both. ``_items`` is
    the array of elements when readable.
    """
    doc = F.try_parse_json(F.col(body))
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    # The variant parser stops after the first value; wrapped in brackets,
    # a body that is exactly one value is an array of length one, while
    # trailing text makes it invalid.
    single = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    is_json = doc.isNotNull() & F.coalesce(single, F.lit(False))
    return (
        docs.withColumn("is_json", is_json)
        .withColumn("_items", F.when(F.col("is_json"), items))
        .withColumn("has_items", F.col("_items").isNotNull())
        .withColumn("readable", F.col("is_json") & F.col("has_items"))
    )


def document_report(docs: DataFrame) -> DataFrame:
    """One row per document version with what makes it convertible or not."""
    parsed = parse_documents(docs.dropDuplicates(["object_key", "uploaded_at"]))
    items = F.col("_items")
    return parsed.select(
        "object_key",
        "uploaded_at",
        "is_json",
        "has_items",
        F.when(F.col("has_items"), F.size(items)).cast("int").alias("item_count"),
        F.when(F.col("has_items"), F.size(F.filter(items, lambda e: _item_id(e).isNull()))).cast("int").alias("bad_ids"),
        "readable",
    )


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Documents that give no categories, with the reason."""
    parsed = parse_documents(docs)
    return parsed.where(~F.col("readable")).select(
        "object_key",
        "uploaded_at",
        F.when(~F.col("is_json"), F.lit("body is not valid JSON"))
        .otherwise(F.lit("items is missing or not an array"))
        .alias("reason"),
    )


def current_versions(docs: DataFrame) -> DataFrame:
    """The latest uploaded version of every object key.

    Versions with equal key and upload time are copies, so any one of them
    stands for the rest.
    """
    latest = docs.groupBy("object_key").agg(F.max(F.struct("uploaded_at", *[c for c in docs.columns if c not in ("object_key", "uploaded_at")])).alias("_v"))
    return latest.select("object_key", "_v.*")


def _element_struct(e: Column) -> Column:
    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(e, path, typ)

    return F.struct(
        get("$.id", "string").alias("id"),
        get("$.kind", "string").alias("kind"),
        get("$.etag", "string").alias("etag"),
        F.struct(
            get("$.snippet.channelId", "string").alias("channelId"),
            get("$.snippet.title", "string").alias("title"),
            get("$.snippet.assignable", "boolean").alias("assignable"),
        ).alias("snippet"),
    )


def category_elements(docs: DataFrame, keep: list[str] | None = None, typed_id: bool = True) -> DataFrame:
    """One flat row per ``items`` element of every readable document.

    ``keep`` columns of the document row (for example ``object_key``) are
    carried, and ``_pos`` is the element's index in its document. The id
    is read as an integer from a JSON number or from trimmed digit text,
    else null; text values are kept exactly. With ``typed_id`` off the id
    stays text as written: JSON numbers as their decimal text, strings
    unchanged.
    """
    keep = keep or []
    parsed = parse_documents(docs).where(F.col("readable"))
    exploded = parsed.select(*keep, F.posexplode("_items").alias("_pos", "_e"))
    nested = exploded.select(*keep, "_pos", _element_struct(F.col("_e")).alias("item"))
    flat = flatten_structs(nested.select(*keep, "_pos", "item.*"))
    return flat.withColumn("id", int_rule(F.col("id"))) if typed_id else flat


def categories(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The flat category table from the current version of every document."""
    rows = category_elements(current_versions(docs), keep=keep)
    return rows.select(*(keep or []), *CATEGORY_COLUMNS)


def unique_categories(cats: DataFrame) -> DataFrame:
    """One category row per non-null id.

    The kept row has the smallest snippet_title in code-point order (nulls
    last), then the smallest kind, etag, snippet_channelid and
    snippet_assignable (false before true, nulls last).
    """
    order = ["snippet_title", "kind", "etag", "snippet_channelid", "snippet_assignable"]
    # min over a struct puts nulls first; a leading "is null" flag per field
    # moves them last.
    key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c))])
    best = cats.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(key.alias("_k"), *[F.col(c) for c in order])).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in ["kind", "etag", "snippet_channelid", "snippet_title", "snippet_assignable"]])
