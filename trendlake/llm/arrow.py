"""Columns computed in Arrow batches next to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Spark hands to Python at once, and about how many bytes are then worked on at once.
MOST_ROWS, SLICE_BYTES = 1000, 2 << 20


def map_batches(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow`` for rows with texts: ``compute`` gets small batches.

    The session's limit of rows per Arrow batch is lowered to ``MOST_ROWS`` if
    it is higher, since both Spark and Python hold whole batches.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= MOST_ROWS:
        conf.set(_BATCH_ROWS, str(MOST_ROWS))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)

    return df.mapInArrow(lambda batches: compute(parts(batches)), schema)


def add_columns(
    df: DataFrame,
    inputs: list[str],
    outputs: list[StructField],
    compute: Callable[..., list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with ``outputs`` added, computed batch by batch from ``inputs``.

    ``compute`` takes one Arrow array per input and returns one per output.
    A column of ``df`` that has the name of an output (in any case) is
    replaced by it. ``keep`` names the columns to carry along; the default is
    all of them.
    """
    made = {f.name.lower() for f in outputs}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in made]
    fields = [df.schema[c] for c in kept]
    source = df.select(
        *[F.col(f"`{c}`") for c in kept],
        *[F.col(f"`{c}`").alias(f"_input_{i}") for i, c in enumerate(inputs)],
    )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            columns = batch.columns[: len(kept)]
            columns += compute(*batch.columns[len(kept) :])
            yield pa.RecordBatch.from_arrays(columns, [*kept, *(f.name for f in outputs)])

    return map_batches(source, batches, StructType([*fields, *outputs]))


def grouped(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Runs of texts with about so many characters together, a longer text alone."""
    group: list[str] = []
    held = 0
    for text in texts:
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group
