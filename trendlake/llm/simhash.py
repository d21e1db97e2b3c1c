"""Near duplicates by SimHash fingerprints, matched through a Golay code.

A fingerprint has 64 bits. Two that differ in at most three bits differ in at
most one bit in one of their halves. Of each half, 23 bits are taken as a word
of the binary Golay code, which is perfect: every word lies within three bits
of exactly one codeword. If two words differ in one bit, the codeword nearest
to the one is within four bits of the other, so each word is filed under all
codewords that near (six at most), together with the half's other nine bits.
One more key, the 23 bits themselves, covers a difference among those nine.
The other half then differs in three bits at most, so one of its four bytes is
the same: each key comes with each of these bytes, which keeps buckets small.
Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from trendlake.llm.arrow import add_columns
from trendlake.llm.components import connected_components

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GENERATOR = 0b101011100011
MAX_DISTANCE = 3
_SEED = 42
_SMALL_BUCKET = 32


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a whole text; see ``add_fingerprints``."""
    words = text.encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), _SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.array([digest(b" ".join(s), _SEED) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    shingle_words: int = 3,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the 64-bit SimHash of each whole text as a signed integer.

    A-Z are lower-cased; words are what ASCII white space separates; shingles
    are runs of ``shingle_words`` words joined by a space, repeats included,
    or all words if there are fewer. A bit is set if it is set in over half
    of the shingles' XXH64 values. A null text or one without words has the
    fingerprint zero. A column already called ``output`` is replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        values = [fingerprint(t.as_py() or "", shingle_words) for t in texts]
        return [pa.array(np.array(values, dtype=np.uint64).view(np.int64))]

    return add_columns(docs, [text], [StructField(output, LongType())], compute, keep)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def near_codewords() -> np.ndarray:
    """Per syndrome, the error patterns of up to four bits; rows padded by the first."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    by_syndrome: list[list[int]] = [[] for _ in range(1 << 11)]
    for pattern, syndrome in zip(patterns.tolist(), _syndromes(patterns).tolist(), strict=True):
        by_syndrome[syndrome].append(pattern)
    most = max(map(len, by_syndrome))
    return np.array([p + p[:1] * (most - len(p)) for p in by_syndrome])


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: positions in the input, and the keys there."""
    at, keys = [], []
    for half in (0, 1):
        bits = (fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        word, other = bits & 0x7FFFFF, bits >> 23
        errors = near_codewords()[_syndromes(word)]
        for i in range(errors.shape[1]):
            new = np.flatnonzero(errors[:, i] != errors[:, 0]) if i else np.arange(len(bits))
            at.append(new)
            keys.append(((word ^ errors[:, i]) << 9 | other)[new] | half << 40)
        at.append(np.arange(len(bits)))
        keys.append(word | half << 40 | 1 << 41)
    at, keys = np.concatenate(at), np.concatenate(keys)
    shift = np.where(keys >> 40 & 1, 0, 32).astype(np.uint64)
    others = (fingerprints[at] >> shift).astype(np.int64)
    narrowed = [keys | (others >> 8 * byte & 0xFF) << 32 | byte << 42 for byte in range(4)]
    return np.tile(at, 4), np.concatenate(narrowed)


def _bucket_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a bucket that lie close, directly or by others.

    Walks from one fingerprint to all near ones not reached yet, so a crowd of
    near copies gives one link each, not one per pair.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        reach, left = [left[0]], left[1:]
        while reach and len(left):
            at = reach.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= MAX_DISTANCE
            if near.any():
                found = left[near]
                yield np.full(len(found), at), found
                reach += found.tolist()
                left = left[~near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (key, fingerprint) that come sorted by key."""
    held: list[np.ndarray] = []

    def close(rows: np.ndarray) -> pa.RecordBatch:
        key, prints = rows[0], rows[1].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        a, b = [], []
        small = np.repeat(sizes <= _SMALL_BUCKET, sizes)
        for shift in range(1, min(_SMALL_BUCKET, int(sizes.max()))):
            near = small[shift:] & (key[shift:] == key[:-shift])
            at = np.flatnonzero(near)
            at = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= MAX_DISTANCE]
            a.append(prints[at])
            b.append(prints[at + shift])
        for i in np.flatnonzero(sizes > _SMALL_BUCKET):
            bucket = slice(starts[i], starts[i] + sizes[i])
            for x, y in _bucket_links(prints[bucket]):
                a.append(prints[bucket][x])
                b.append(prints[bucket][y])
        a, b = (np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            ends = np.flatnonzero(rows[0] != rows[0, -1])
            if len(ends):  # all but the last bucket is complete
                cut = ends[-1] + 1
                yield close(np.concatenate([*held, rows[:, :cut]], axis=1))
                held, rows = [], rows[:, cut:]
            elif held and held[-1][0, -1] != rows[0, 0]:
                yield close(np.concatenate(held, axis=1))
                held = []
            held.append(rows)
    if held:
        yield close(np.concatenate(held, axis=1))


def near_duplicate_groups(prints: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every row of ``prints``.

    Fingerprints link at three or fewer differing bits; ``component_id`` is the
    smallest document id reachable over links. Equal fingerprints are one
    vertex, whatever number of documents shares it. Rows that share a document
    id are separate documents, linked by their fingerprints alone. A row whose
    fingerprint is null links to nothing: its component is its own id.
    """
    rows = prints.select(F.col(doc_id).alias("doc_id"), F.col(fingerprint).alias("fingerprint"))
    vertices = rows.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("least"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            at, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[at])], ["key", "fingerprint"])

    keys = vertices.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    links = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
    roots = connected_components(links, "a", "b")
    rooted = vertices.join(roots, vertices.fingerprint == roots.vertex, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, row: str) -> DataFrame:
    """The rows of ``docs`` that come first in their near-duplicate group.

    ``groups`` names each row by a struct that holds its number ``row`` and by
    whose order the first is found.
    """
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col(f"doc_id.{row}").alias("_other"))
    return docs.join(others, docs[row] == others["_other"], "left_anti")
