"""Equi-joins on paired key lists, with a size-checked broadcast of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Rows are counted per partition, so none of them leaves its task.
    """
    return df.count() <= max_rows


def join_equi(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    how: str = "inner",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Join where ``left[a] == right[b]`` for each key pair.

    SQL semantics: nulls never match, duplicate keys multiply, both key
    columns stay. The right side is broadcast only after a row count
    proves it holds at most ``broadcast_max_rows`` rows; otherwise the
    planner chooses, and adaptive execution may still broadcast it once
    its real size is known, or split skewed keys of a shuffled join.
    """
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("key lists must be non-empty and of equal length")
    clash = (set(left.columns) & set(right.columns)) - (set(left_keys) & set(right_keys))
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    if broadcast_max_rows is not None and has_at_most(right, broadcast_max_rows):
        right = F.broadcast(right)
    cond = [left[a] == right[b] for a, b in zip(left_keys, right_keys)]
    return left.join(right, cond, how)
