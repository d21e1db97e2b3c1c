"""A training corpus from raw documents, in four stages.

Toxic documents go first, so that near duplicates of them cannot stand for
their group; then one document of each near-duplicate group stays; then
documents that hold benchmark passages go; what is left is encoded to tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import queries, simhash

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score, learnt from all labels, is below the threshold."""
    labels = queries.read_table(spark, folder, "labels")
    scored = queries.toxicity_scores(docs, labels, output="_toxicity")
    return scored.where(scored["_toxicity"] < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, one without an id only if none has any."""
    rows = queries.numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = queries.similar_document_groups(rows.select(place.alias("_place"), "text"), "_place")
    return simhash.keep_one_per_group(rows, groups, "_row").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item by half or more."""
    rows = queries.numbered(docs)
    pairs = queries.contaminated_documents(rows, queries.read_table(spark, folder, "benchmark"), "_row")
    found = pairs.select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document with digests that prove the round trip."""
    return queries.token_digests(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = queries.stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
