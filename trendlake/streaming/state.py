"""Keyed state for streams: first record per key.

The per-key function runs in Python workers; it is built inside the
factory function so it carries everything it needs and does not depend
on this package being installed where the workers run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _value_helpers():
    def plain(v):
        # Plain Python value: numpy scalars unwrapped, NaN/NaT as None.
        if v is None:
            return None
        if not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v):
            return None
        return v.item() if hasattr(v, "item") else v

    def null_low(v):
        # Sort key that puts missing values below every present value.
        return (0, 0) if v is None else (1, v)

    return plain, null_low


def first_per_key(df: DataFrame, keys: list[str], order: list[str], schema: str) -> DataFrame:
    """Emit each key's first row, once, across all batches of a stream.

    Within a batch the row smallest in ``order`` wins; a key already
    emitted in an earlier batch emits nothing again. The state per key is
    one flag, kept in the checkpoint.
    """
    plain, null_low = _value_helpers()
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]

    def emit_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        best = min(range(len(pdf)), key=lambda i: tuple(null_low(plain(pdf.at[i, c])) for c in order))
        state.update((True,))
        yield pdf.iloc[[best]][out_cols]

    return df.groupBy(*keys).applyInPandasWithState(emit_first, schema, "emitted boolean", "append", GroupStateTimeout.NoTimeout)
