"""Short codes for vectors: each part of a vector becomes the number of its nearest entry.

A codebook per part position is fitted by Lloyd's rounds over integer
components. Equal parts of a block of vectors count once: in lexicographic
order they are the leaves of a trie, and the distances from a common beginning
to every entry are added up once for all parts that share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, StructField

from trendlake.llm.arrow import add_columns, map_batches

#: Vectors whose parts share one trie, and leaves that are visited at once.
_VECTORS_AT_ONCE, _LEAVES_AT_ONCE = 65_536, 8192


def components(embedding: str, scale: int) -> Column:
    """floor(scale * x) of each component, null for vectors that are null or hold a null, NaN or infinite one."""
    v = F.col(f"`{embedding}`").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(v, lambda x: F.floor(x * scale)))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, cut to or filled up with zeros to ``width``."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.repeat(np.arange(len(sizes)), sizes)[place < width], place[place < width]] = values[place < width]
    return rows


def _exact(*numbers: np.ndarray) -> list[np.ndarray]:
    """The arrays as 64-bit integers if squared distances between them fit, else as Python integers."""
    most = max((int(abs(int(m))) for n in numbers if n.size for m in (n.min(), n.max())), default=0)
    return [n.astype(np.int64 if most < 1 << 26 else object) for n in numbers]


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, how often each occurs, and each row's place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    heads, place = np.flatnonzero(new), np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[heads], np.diff(heads, append=len(parts)), place


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest of ``entries`` for each row, ties to the lower number.

    ``leaves`` are in the order in which a depth-first walk of their trie meets
    them. A node is a common beginning; its distances to all entries are those
    of its parent plus one more component's.
    """
    leaves, entries = _exact(leaves, entries)
    near, least = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), leaves.dtype)
    for start in range(0, len(leaves), _LEAVES_AT_ONCE):
        walked = leaves[start : start + _LEAVES_AT_ONCE]
        new, node = np.zeros(len(walked), bool), np.zeros(len(walked), np.int64)
        new[0] = True
        distances = np.zeros((1, len(entries)), leaves.dtype)
        for depth, column in enumerate(walked.T):
            new[1:] |= column[1:] != column[:-1]
            heads = np.flatnonzero(new)
            distances = distances[node[heads]] + (column[heads, None] - entries[:, depth]) ** 2
            node = np.cumsum(new) - 1
        best = distances.argmin(axis=1)
        near[start : start + len(walked)] = best[node]
        least[start : start + len(walked)] = distances[np.arange(len(best)), best][node]
    return near, least


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _trie_leaves(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Rows (part, leaf, weight): the different parts of each block of vectors, in lexicographic order."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, _VECTORS_AT_ONCE):
            whole = _matrix(block.column("v").combine_chunks(), parts * width)
            for part in range(parts):
                leaf, weight, _ = distinct_parts(whole[:, part * width : (part + 1) * width])
                ends = pa.array(np.arange(len(leaf) + 1) * width, pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(leaf.ravel()))
                columns = [pa.array(np.full(len(leaf), part, np.int32)), lists, pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "leaf", "weight"])

    return map_batches(vectors.select("v"), leaves, "part int, leaf array<long>, weight long")


def _moved(leaves: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the floor of the mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per part and entry the sums of the components and, behind them, the number of parts.
        sums = np.zeros((parts, entries, width + 1), object)
        for block in _blocks(batches, _VECTORS_AT_ONCE):
            part, weight = (block.column(c).to_numpy() for c in ("part", "weight"))
            rows = _matrix(block.column("leaf").combine_chunks(), width)
            for one in np.unique(part):
                own = part == one
                near, _ = nearest_entries(rows[own], books[one])
                (leaf,) = _exact(rows[own])
                weighted = np.column_stack([leaf, np.ones_like(leaf[:, :1])]) * weight[own, None]
                for entry in np.unique(near):
                    sums[one, entry] += weighted[near == entry].sum(axis=0)
        used = np.flatnonzero(sums)
        numbers = pa.array([int(n) for n in sums.ravel()[used]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(used), numbers], ["cell", "total"])

    cells = map_batches(leaves, totals, "cell long, total decimal(38,0)")
    found = cells.groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), object)
    for row in found:
        sums[row.cell] = int(row.total)
    sums = sums.reshape(parts, entries, width + 1)
    moved, used = books.copy(), sums[:, :, -1] > 0
    moved[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return moved


def fit_codebooks(
    vectors: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> np.ndarray:
    """Integer codebooks as an array (part, entry, component), from all usable vectors.

    A vector is cut into ``parts`` equal consecutive parts; a shorter one counts
    as if it ended in zeros. Each part position starts with the parts of the
    ``entries`` vectors with the smallest ids (fewer if there are fewer
    vectors; repeated rows count one by one; rows without an id come last).
    Every round assigns all parts and moves the entries to the floor of their
    mean. ``store`` writes a DataFrame to shared storage and reads it back: the
    tries are built once. Only sums per entry come to the driver.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("id"), components(embedding, scale).alias("v")).where("v IS NOT NULL")
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = -(-longest // parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    books = np.zeros((parts, len(first), width), object)
    for i, row in enumerate(first):
        books[:, i] = np.array(row.v + [0] * (parts * width - len(row.v)), object).reshape(parts, width)
    if books.size == 0:
        return books
    leaves = store(_trie_leaves(rows, parts, width))
    for _ in range(rounds):
        books = _moved(leaves, books)
    return books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, scale: int = 4096, embedding: str = "embedding", keep: list[str] | None = None
) -> DataFrame:
    """``vectors`` with ``code``, one byte a part, and ``error``, the squared distance to what the code stands for.

    Vectors that are null or hold a null or non-finite component are left out.
    ``error`` is null where it exceeds 64 bits. ``keep`` names the columns to
    carry along; columns named code or error are replaced.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte a part: at most 256 entries")

    def compute(lists: pa.ListArray) -> list[pa.Array]:
        whole = _matrix(lists, parts * width)
        codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), object)
        for part in range(parts) if books.size else ():
            leaves, _, place = distinct_parts(whole[:, part * width : (part + 1) * width])
            near, least = nearest_entries(leaves, books[part])
            codes[:, part] = near[place]
            error += least[place]
        return [pa.array([row.tobytes() for row in codes]), pa.array([e if e < 1 << 63 else None for e in error], pa.int64())]

    kept = [c for c in (vectors.columns if keep is None else keep) if c.lower() not in ("code", "error")]
    rows = vectors.select(*[F.col(f"`{c}`") for c in kept], components(embedding, scale).alias("_components"))
    outputs = [StructField("code", BinaryType()), StructField("error", rows.schema["_components"].dataType.elementType)]
    return add_columns(rows.where("_components IS NOT NULL"), ["_components"], outputs, compute, keep=kept)


def decode_vectors(coded: DataFrame, books: np.ndarray, scale: int = 4096, code: str = "code", output: str = "decoded") -> DataFrame:
    """``coded`` with the vector that each code stands for, its components at the middle of their step."""
    table = F.array(*[F.array(*[F.array(*[F.lit((int(x) + 0.5) / scale) for x in entry]) for entry in book]) for book in books])
    numbers = F.transform(F.sequence(F.lit(1), F.lit(len(books))), lambda p: F.conv(F.hex(F.substring(F.col(code), p, F.lit(1))), 16, 10).cast("int"))
    parts = F.transform(numbers, lambda entry, part: F.get(F.get(table, part), entry))
    return coded.withColumn(output, F.flatten(parts))
