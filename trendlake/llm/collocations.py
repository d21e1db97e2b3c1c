"""Counting phrases in texts, and finding those whose words belong together.

Each task counts its phrases in a HAT-trie: hash containers under a shallow
trie of word ids, which burst into a trie node when they grow. A full trie
leaves as sorted runs of phrases, one for each prefix partition, and the runs
of a partition are merged where they meet.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from itertools import count as counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.arrow import map_batches

#: Lower-cases A-Z, turns the characters that end a piece of text into line ends, and tabs into spaces.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Windows in a container before it bursts, and in all tries of a task before they are spilled.
_BURST, _SPILL = 65_536, 500_000
#: Bytes of text whose phrases share a prefix partition.
_PARTITION_BYTES = 8 << 20
_ID, _OTHERS, _SPACE = np.dtype(">u4"), -1, pa.scalar(b" ", pa.binary())


class PhraseTrie:
    """How often each window of words occurs.

    A window is a row of word ids, filled up with zeros where its piece of text
    ends. A node maps frequent next words to what lies below them, another node
    or a container that counts whole windows; all other words share one.
    """

    def __init__(self, width: int):
        self.width, self.size, self.root = width, 0, Counter()

    def add(self, windows: np.ndarray) -> None:
        self.root = self._add(self.root, windows, 0)

    def _add(self, below: Counter | dict, windows: np.ndarray, depth: int) -> Counter | dict:
        if isinstance(below, Counter):
            self._count(below, windows)
            return self._burst(below, depth) if len(below) > _BURST and depth < self.width - 1 else below
        words = windows[:, depth].astype(np.int64)
        own = np.isin(words, np.fromiter(below, np.int64), kind="table")
        self._count(below[_OTHERS], windows[~own])
        windows, words = windows[own], words[own]
        order = np.argsort(words, kind="stable")
        windows, words = windows[order], words[order]
        heads = np.flatnonzero(np.diff(words, prepend=_OTHERS)).tolist()
        for start, end in zip(heads, [*heads[1:], len(words)]):
            word = int(words[start])
            below[word] = self._add(below[word], windows[start:end], depth + 1)
        return below

    def _count(self, container: Counter, windows: np.ndarray) -> None:
        before = len(container)
        container.update(windows.view(f"V{_ID.itemsize * self.width}").ravel().tolist())
        self.size += len(container) - before

    def _burst(self, container: Counter, depth: int) -> dict:
        """A node with a container for each frequent next word, and one for all others."""
        windows, counts = self._table([container])
        words, place, each = np.unique(windows[:, depth], return_inverse=True, return_counts=True)
        node = {int(word): Counter() for word in words[each > _BURST // 64]} | {_OTHERS: Counter()}
        below = [node.get(int(word), node[_OTHERS]) for word in words]
        for i, (window, count) in zip(place.tolist(), container.items()):
            below[i][window] = count
        return node

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows and their counts, subtree by subtree."""
        containers, below = [], [self.root]
        while below:
            node = below.pop()
            if isinstance(node, Counter):
                containers.append(node)
            else:
                below.extend(node.values())
        return self._table(containers)

    def _table(self, containers: list[Counter]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(chain.from_iterable(containers)), _ID).reshape(-1, self.width)
        return ids, np.fromiter(chain.from_iterable(map(Counter.values, containers)), np.int64, len(ids))


class _Words(defaultdict[bytes, int]):
    """Ids of words, from 1, in the order of their first use; 0 ends a piece, -1 is no word."""

    def __init__(self) -> None:
        super().__init__(counter(1).__next__, {b"\n": 0, b"": -1})

    def texts(self) -> list[bytes]:
        """The word of each id, an empty one for 0."""
        return [b"", *list(self)[2:]]


def _windows(texts: list[str | None], words: _Words, width: int) -> np.ndarray:
    """The window that starts at each word of the texts."""
    joined = "\n".join(text or "" for text in texts).encode().translate(_LETTERS)
    tokens = joined.replace(b"\n", b" \n ").split(b" ")
    ids = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
    ids = np.concatenate([ids[ids >= 0], np.zeros(width, np.int64)])
    rows = np.stack([ids[i : len(ids) - width + i] for i in range(width)], axis=1)
    for i in range(1, width):
        rows[rows[:, i - 1] == 0, i] = 0
    return np.ascontiguousarray(rows[rows[:, 0] > 0].astype(_ID))


def _runs(trie: PhraseTrie, words: _Words, partitions: int) -> Iterator[tuple[int, bytes]]:
    """(partition, run) for the trie's phrases of every length, the empty phrase included.

    The first two words of a phrase choose its partition, so all counts of a
    phrase meet in one, and a common word has many.
    """
    ids, counts = trie.windows()
    texts = pa.array(words.texts(), pa.binary())
    hashes = np.array([zlib.crc32(word) for word in words.texts()], np.uint64)
    rank = np.empty(len(texts), np.int32)
    rank[pc.array_sort_indices(texts).to_numpy()] = np.arange(len(texts))
    # Phrases of one word and of none are counted apart: their windows lie in several partitions.
    firsts = np.bincount(ids[:, 0], counts, len(texts)).astype(np.int64)
    single = np.flatnonzero(firsts)
    single = single[np.lexsort([rank[single], hashes[single] % partitions])]
    found = [(hashes[single] % partitions, texts.take(pa.array(single)), firsts[single])]
    found.append((np.zeros(1, np.uint64), texts[:1], counts.sum(keepdims=True)))
    if trie.width > 1:
        ids, counts = ids[ids[:, 1] > 0], counts[ids[:, 1] > 0]
        owner = (hashes[ids[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[ids[:, 1]]) % np.uint64(partitions)
        order = np.lexsort([*(rank[ids[:, i]] for i in reversed(range(trie.width))), owner])
        ids, counts, owner = ids[order].astype(np.int64), counts[order], owner[order]
    for length in range(2, trie.width + 1):
        whole = ids[:, length - 1] > 0
        ids, counts, owner = ids[whole], counts[whole], owner[whole]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:, :length] != ids[:-1, :length]).any(axis=1)
        heads = np.flatnonzero(new)
        if len(heads):
            phrases = pc.binary_join_element_wise(*(texts.take(pa.array(ids[heads, i])) for i in range(length)), _SPACE)
            found.append((owner[heads], phrases, np.add.reduceat(counts, heads)))
    bounds = [np.searchsorted(owner, np.arange(partitions + 1)) for owner, _, _ in found]
    for part in range(partitions):
        own = [(p[b[part] : b[part + 1]], n[b[part] : b[part + 1]]) for (_, p, n), b in zip(found, bounds)]
        run = pa.record_batch([pa.concat_arrays([p for p, _ in own]), pa.array(np.concatenate([n for _, n in own]))], ["phrase", "n"])
        if run.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(run)
            yield part, sink.getvalue().to_pybytes()


def count_phrases(docs: DataFrame, max_words: int = 3, least: int = 10, text: str = "text", group: str = "lang") -> DataFrame:
    """Rows (group, phrase, words, n): how often each phrase of up to ``max_words`` words occurs in its group.

    Letters A-Z are lower-cased. Pieces of text end at punctuation and line
    ends, words at spaces and tabs. Every occurrence within a piece counts,
    overlapping ones too. Phrases that occur fewer than ``least`` times are left
    out. The empty phrase has the number of all words. A null text has no
    words; null groups count as one group.
    """
    rows = docs.select(F.col(f"`{group}`").cast("string").alias("group"), F.col(f"`{text}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = -(-size // _PARTITION_BYTES) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str | None, PhraseTrie] = {}
        words = _Words()

        def spill() -> Iterator[pa.RecordBatch]:
            for name, trie in tries.items():
                runs = list(_runs(trie, words, partitions))
                if runs:
                    part, run = zip(*runs)
                    columns = [pa.array([name] * len(runs), pa.string()), pa.array(part, pa.int64()), pa.array(run)]
                    yield pa.RecordBatch.from_arrays(columns, ["group", "part", "run"])

        for batch in batches:
            for name in pc.unique(batch.column("group")):
                own = pc.equal(batch.column("group"), name) if name.is_valid else pc.is_null(batch.column("group"))
                windows = _windows(batch.column("text").filter(own).to_pylist(), words, max_words)
                if len(windows):
                    tries.setdefault(name.as_py(), PhraseTrie(max_words)).add(windows)
            if sum(trie.size for trie in tries.values()) > _SPILL:
                yield from spill()
                tries, words = {}, _Words()
        yield from spill()

    def merge(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        tables = [pa.ipc.open_stream(run.as_buffer()).read_all() for run in runs.column("run")]
        merged = pa.concat_tables(tables).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        common = merged.filter(pc.greater_equal(merged["n_sum"], least))
        phrase = common["phrase"].cast(pa.string())
        words = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1)).cast(pa.int32())
        return pa.table({"group": pa.array([key[0].as_py()] * len(common), pa.string()), "phrase": phrase, "words": words, "n": common["n_sum"]})

    runs = map_batches(rows, count, "group string, part long, run binary")
    return runs.groupBy("group", "part").applyInArrow(merge, "group string, phrase string, words int, n long")


def _parts(phrase: str, words: str) -> F.Column:
    """(first part, rest, words before the cut) for each cut of a phrase between two words."""
    split = F.split(F.col(phrase), " ", -1)
    return F.transform(
        F.sequence(F.lit(1), F.col(words) - 1),
        lambda k: F.struct(
            F.array_join(F.slice(split, F.lit(1), k), " ").alias("head"),
            F.array_join(F.slice(split, k + 1, F.size(split)), " ").alias("rest"),
            k.alias("k"),
        ),
    )


def collocations(
    docs: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    max_words: int = 3,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    text: str = "text",
    group: str = "lang",
) -> DataFrame:
    """The phrases of each group whose words occur together more often than their parts would by chance.

    Returns (group, rank, phrase, a, l, r, n, score): the phrase occurs a times,
    the two parts of its weakest cut l and r times, and score is
    floor(1000000 * a * a / (l * r)). A phrase is left out if a longer one that
    holds it occurs at least ``covered_percent`` percent as often. The best
    ``top`` phrases of each group are ranked by score, a and phrase. ``store``
    writes a DataFrame to shared storage and reads it back, so that the texts
    are counted once. Phrases are counted by ``count_phrases``.
    """
    counts = store(count_phrases(docs, max_words, least, text, group)).withColumn("group", F.struct("group"))
    phrases = counts.where("words > 1").select("group", "phrase", "words", F.col("n").alias("a"))
    # Every part of a common phrase is common itself, so it is among the counts.
    cuts = phrases.select("group", "phrase", "a", F.inline(_parts("phrase", "words")))
    known = counts.select("group", F.col("phrase").alias("part"), "n")
    heads = known.select("group", F.col("part").alias("head"), F.col("n").alias("l"))
    rests = known.select("group", F.col("part").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(heads, ["group", "head"]).join(rests, ["group", "rest"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumn("_over", a * a * F.lit(1_000_000)).withColumn("_under", l * r)
    weakest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("group", "phrase", "a").agg(weakest).select("group", "phrase", "a", "cut.*")
    split = F.split("phrase", " ", -1)
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice(split, start, size), " ")
            ),
        )
    )
    longer = phrases.where("words > 2").select("group", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = longer.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(longest, ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered_percent)
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of 64 shares first, so that the last ranking meets few rows however large a group is.
    shares = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = free.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("group", "n")
    return best.join(totals, "group").select(F.col("group.group").alias("group"), "rank", "phrase", "a", "l", "r", "n", "score")
