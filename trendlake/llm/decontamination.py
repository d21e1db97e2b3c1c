"""Documents that hold benchmark passages, found by greedy string tiling.

Texts become sequences of words. Runs of a few words (seeds) are hashed by
running Karp-Rabin, and the seeds that documents share with benchmark items
are joined. Seeds that follow each other in both texts are one longer match;
the longest matches are marked first and never overlap, so a passage counts in
full even if its parts come in another order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow import map_batches

_GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: The filter of benchmark seeds has so many bits, 2 MB, whatever the benchmark's size.
_FILTER_BITS = 24


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _word_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the words between spaces in UTF-8 bytes that end in a space."""
    inside = text != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _powers(_BASE, len(text)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(text))[starts]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def seed_hashes(texts: pa.Array, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word position and hash of each seed of the texts, and the words of each text.

    Letter case and everything but letters, marks and digits are ignored.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    plain = pc.binary_join_element_wise(plain, "", " ")
    sizes = pc.binary_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(v.as_buffer().to_pybytes() for v in plain), dtype=np.uint8)
    parts, counted, at = [], np.zeros(len(data) + 1, dtype=np.int64), 0
    while at < len(data):  # at most so many bytes at a time, cut after a space
        end = min(len(data), at + _GROUP_BYTES)
        if end < len(data):
            spaces = np.flatnonzero(data[at:end] == 32)
            end = at + int(spaces[-1]) + 1 if len(spaces) else end + int(np.argmax(data[end:] == 32)) + 1
        parts.append(_word_hashes(data[at:end]))
        at = end
    words = np.concatenate([np.empty(0, np.uint64), *parts])
    ends = (data == 32) & np.concatenate([[False], data[:-1] != 32])[: len(data)]
    np.cumsum(ends, out=counted[1:])
    borders = counted[np.concatenate([[0], np.cumsum(sizes)])]
    row = np.repeat(np.arange(len(texts)), np.diff(borders))
    n = max(0, len(words) - seed_words + 1)
    seeds = np.zeros(n, dtype=np.uint64)
    for i in range(seed_words):
        seeds = seeds * np.uint64(_BASE | 2) + words[i : i + n]
    seeds ^= seeds >> np.uint64(29)
    seeds *= np.uint64(0x94D049BB133111EB)
    whole = np.flatnonzero(row[:n] == row[seed_words - 1 : seed_words - 1 + n])
    return row[whole], whole - borders[row[whole]], seeds[whole], np.diff(borders)


def _seeds(table: DataFrame, key: str, seed_words: int, known: object = None) -> DataFrame:
    """Rows (key, at, seed, n_words); only seeds that pass the filter ``known``, if given."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(np.frombuffer(known.value, dtype=np.uint8), bitorder="little")
        for batch in rows:
            row, at, seed, n_words = seed_hashes(batch.column(1), seed_words)
            if bits is not None:
                passed = np.flatnonzero(bits[seed >> np.uint64(64 - _FILTER_BITS)])
                row, at, seed = row[passed], at[passed], seed[passed]
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (at, seed.view(np.int64), n_words[row]))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "at", "seed", "n_words"])

    kind = table.schema[key].dataType.simpleString()
    source = table.select(F.col(key).alias("key"), "text")
    return map_batches(source, batches, f"key {kind}, at long, seed long, n_words long")


def common_runs(seeds: list[tuple[list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds that follow each other in both texts, as far as they go: (seeds, item position, text position).

    ``seeds`` gives each common seed's positions in the item and in the text.
    The item is walked once beside all runs that are open, so a seed that
    repeats in both texts never has its positions paired.
    """
    at = {i: places for item, text in seeds for places in (np.unique(text),) for i in item}
    none = np.empty(0, np.int64)
    open_shifts, open_since, runs = none, none, []
    for i in [*sorted(at), -1]:  # the last one closes what is open
        here = at[i] - i if i >= 0 else none
        place = np.searchsorted(here, open_shifts)
        goes_on = (place < len(here)) & (i - 1 in at)
        goes_on[goes_on] = here[place[goes_on]] == open_shifts[goes_on]
        new = np.ones(len(here), bool)
        new[place[goes_on]] = False
        ended = open_since[~goes_on]
        end = before if len(ended) else 0
        runs.append((end - ended, ended, ended + open_shifts[~goes_on]))
        open_shifts = np.concatenate([open_shifts[goes_on], here[new]])
        open_since = np.concatenate([open_since[goes_on], np.full(int(new.sum()), i)])
        before = i + 1
    return tuple(np.concatenate(column) for column in zip(*runs))


def tile(seeds: list[tuple[list[int], list[int]]], seed_words: int) -> tuple[int, int]:
    """Words of the item covered by greedy string tiling, and the number of tiles.

    The longest match is marked first, of equal ones that which comes first in
    the item and then in the text. What others have in common with it is cut
    off from them, and what is left of them must still hold a seed.
    """
    words, item, text = common_runs(seeds)
    words = words + seed_words - 1
    covered = tiles = 0
    while len(words):
        longest = np.flatnonzero(words == words.max())
        best = longest[np.lexsort((text[longest], item[longest]))[0]]
        marked, n = (item[best], text[best]), words[best]
        covered, tiles = covered + int(n), tiles + 1
        for side, start in enumerate(marked):
            place = (item, text)[side]
            left = np.clip(start - place, 0, words)
            skipped = np.clip(start + n - place, 0, words)
            words = np.concatenate([left, words - skipped])
            item, text = (np.concatenate([p, p + skipped]) for p in (item, text))
            whole = words >= seed_words
            words, item, text = words[whole], item[whole], text[whole]
    return covered, tiles


def _candidates(found: DataFrame, items: DataFrame, seed_words: int, min_coverage: float) -> DataFrame:
    """Distinct (doc_id, item_id) that may reach ``min_coverage``, none that does being left out.

    An item's seeds are ranked by how often documents hold them. The most
    frequent ones, as long as they cover too few of its words to reach
    ``min_coverage`` alone, cannot make a pair; it must share another seed. So
    a phrase common to many items and many documents does not pair them all.
    """
    held = found.groupBy("seed").agg(F.count("*").alias("n_held"))
    ranked = items.join(held, "seed", "left").withColumn("n_held", F.coalesce("n_held", F.lit(0)))
    word = F.explode(F.sequence(F.col("item_at"), F.col("item_at") + seed_words - 1)).alias("word")
    words = ranked.select("item_id", "n_words", "n_held", word)
    words = words.groupBy("item_id", "n_words", "word").agg(F.max("n_held").alias("most"))
    enough = F.greatest(F.lit(1), F.ceil(F.col("n_words") * min_coverage)).cast("int")
    highest = F.sort_array(F.collect_list("most"), asc=False)
    limits = words.groupBy("item_id", "n_words").agg(highest.alias("most"))
    limits = limits.select("item_id", F.get("most", enough - 1).alias("up_to"))
    telling = ranked.join(limits, "item_id").where("n_held BETWEEN 1 AND up_to").select("item_id", "seed").distinct()
    return found.select("doc_id", "seed").distinct().join(telling, "seed").select("doc_id", "item_id").distinct()


def contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    seed_words: int = 5,
    min_coverage: float = 0.5,
    store=lambda df: df,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``min_coverage``.

    Returns (doc_id, item_id, covered_words, item_words, coverage, tiles), with
    coverage as a share of the item's words. Only matches of ``seed_words`` or
    more words count, so a null, empty or shorter text matches nothing. Items
    with equal seeds are matched once and each has its pairs. Rows that share a
    document id are judged together; rows without a document or item id take no
    part. Both tables may be empty.

    A filter of fixed size holds the benchmark's seeds, so only seeds that may
    match leave the tasks that read texts. ``store`` may write these and read
    them back, so that documents are read once.
    """
    spark = docs.sparkSession
    items = _seeds(benchmark.dropna(subset=[item_id]), item_id, seed_words)
    alike = items.groupBy("key", "n_words").agg(
        F.sum(F.xxhash64("at", "seed").cast("decimal(38,0)")).alias("content"), F.count("*").alias("n")
    )
    same = ["content", "n", "n_words"]
    first = alike.groupBy(*same).agg(F.min("key").alias("_first"))
    members = store(alike.join(first, same).select("_first", F.col("key").alias("_member")))
    items = store(items.join(members.select(F.col("_first").alias("key")), "key", "left_semi"))

    place = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    bits = items.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - _FILTER_BITS}) & 7 AS int))")).alias("bits")
    )
    table = np.zeros(1 << (_FILTER_BITS - 3), dtype=np.uint8)
    for byte, value in bits.collect():  # two million rows of a byte each at most
        table[byte] = value
    known = spark.sparkContext.broadcast(table.tobytes())

    items = items.withColumnsRenamed({"key": "item_id", "at": "item_at"})
    found = _seeds(docs.dropna(subset=[doc_id]), doc_id, seed_words, known)
    found = store(found.select(F.col("key").alias("doc_id"), F.col("at").alias("text_at"), "seed"))
    candidates = _candidates(found, items, seed_words, min_coverage)
    # Each side keeps a seed's positions once, so repeated words never multiply.
    in_items = items.groupBy("item_id", "n_words", "seed").agg(F.collect_list("item_at").alias("item_at"))
    in_texts = found.groupBy("doc_id", "seed").agg(F.collect_list("text_at").alias("text_at"))
    shared = candidates.join(in_items, "item_id").join(in_texts, ["doc_id", "seed"])
    pairs = shared.groupBy("doc_id", "item_id", "n_words").agg(F.collect_list(F.struct("item_at", "text_at")).alias("seeds"))

    def tiled(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            shared = ([tuple(seed.values()) for seed in seeds] for seeds in batch.column(3).to_pylist())
            found = np.array([tile(seeds, seed_words) for seeds in shared], dtype=np.int64).reshape(-1, 2)
            columns = [*batch.columns[:3], pa.array(found[:, 0]), pa.array(found[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "item_words", "covered_words", "tiles"])

    kinds = [f"{n} {pairs.schema[n].dataType.simpleString()}" for n in ("doc_id", "item_id")]
    result = pairs.mapInArrow(tiled, f"{', '.join(kinds)}, item_words long, covered_words long, tiles long")
    coverage = F.col("covered_words") / F.col("item_words")
    found = result.withColumn("coverage", coverage).where(F.col("coverage") >= min_coverage)
    return found.join(members, F.col("item_id") == F.col("_first")).select(
        "doc_id", F.col("_member").alias("item_id"), "covered_words", "item_words", "coverage", "tiles"
    )
