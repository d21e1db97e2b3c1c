"""The operators of this subpackage applied to the tables of a folder.

Each query is a function of a session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (
    byte_bpe,
    collocations,
    decontamination,
    html_text,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
    warc,
)
from trendlake.llm import shards as shard_tree
from trendlake.operators.joins import has_at_most
from trendlake.session import new_run_dir

TOKENIZER_DIR = "TOKENIZER_DIR"

#: Sums per label are broadcast up to so many labels.
LABELS_BROADCAST = 100_000
#: Up to so many labelled ids are sent to the texts; with more of them, the texts are shuffled.
TAUGHT_BROADCAST = 5_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that it is made once."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of each document, their number, and digests of ids and decoded bytes."""
    encoded = byte_bpe.encode_texts(docs, rank_file, keep=["doc_id"])
    decoded = byte_bpe.decode_tokens(encoded, rank_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    digests = token_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return digests.drop("token_ids")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens per document, and whether they exceed a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, ``_row``, stored so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def similar_document_groups(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    prints = stored(simhash.add_fingerprints(docs, keep=[doc_id]), "fingerprints")
    return simhash.near_duplicate_groups(prints, doc_id)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their 64-bit fingerprint in hex and their near-duplicate group."""
    groups = similar_document_groups(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", digits)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, output: str = "score"
) -> DataFrame:
    """Scores by a lexicon learnt from all documents that ``labels`` names."""
    restorer = toxicity.Restorer(toxicity.letter_triples(docs))
    taught = labels.select("doc_id", F.col("toxic").alias("_toxic"))
    if has_at_most(taught, TAUGHT_BROADCAST):
        taught = F.broadcast(taught)
    lexicon = toxicity.fit_lexicon(docs.select("doc_id", "text").join(taught, "doc_id"), restorer, label="_toxic")
    return toxicity.add_toxicity(docs, restorer, lexicon, output=output, keep=keep)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of each document, and whether it reaches the threshold.

    Labels of a held-out quarter are not learnt from, so that they can judge the scores.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = toxicity_scores(docs, read_table(spark, folder, "labels").where(~held_out), keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least half."""
    return decontamination.contaminated_pairs(docs, benchmark, doc_id, store=lambda df: stored(df, "seeds"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, and how much of it."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors)


#: Hosts and paths that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule if any."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, URL_RULES, store=lambda df: stored(df, "url-models"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes, like ones and equal texts together."""
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
        F.log2(F.octet_length(text) + 16).alias("length"),
        (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).alias("script"),
    )

    def store(df: DataFrame) -> DataFrame:
        return stored(df, "shards")

    dealt = shard_tree.split_by_size(store(facts), shards, ["length", "script"], "size", ["content", "doc_id"], store)
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long").alias("slot"), none)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    host, _ = url_filter.host_and_path(F.col("url"))
    return html_text.extract_text(pages, host, store=lambda df: stored(df, "paths"), keep=["page_id", "url"])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back through their capture index."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    archive = new_run_dir(spark, "archive")

    def store(df: DataFrame) -> DataFrame:
        return stored(df, "captures")

    index = warc.write_index(warc.write_archives(pages, archive, store), archive, store)
    return warc.read_captures(pages, archive, index).drop("payload")


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code in hex, its error, its label's summed error, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors, store=lambda df: stored(df, "vector-parts"))
    coded = stored(vector_codes.encode_vectors(vectors, books, keep=["vec_id", "label"]), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    if has_at_most(errors, LABELS_BROADCAST):
        errors = F.broadcast(errors)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    docs = read_table(spark, folder, "documents").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = collocations.collocations(docs, store=lambda df: stored(df, "phrases"))
    return found.withColumnRenamed("group", "lang")
