"""Select, rename and type columns from a list of mapping tuples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlake.functions.rules import bool_rule, int_rule

# A mapping is (source column, target column, target type).
Mapping = tuple[str, str, str]

_INTEGER_TYPES = {"bigint", "long", "int", "integer", "smallint", "tinyint"}


def _convert(df: DataFrame, source: str, target_type: str) -> Column:
    field = df.schema[source]
    c = F.col(source)
    is_text = isinstance(field.dataType, StringType)
    if target_type in _INTEGER_TYPES:
        typed = int_rule(c) if is_text else c.try_cast("bigint")
        return typed if target_type in {"bigint", "long"} else typed.try_cast(target_type)
    if target_type == "boolean":
        return bool_rule(c) if is_text else c.try_cast("boolean")
    if target_type == "string":
        return c if is_text else c.cast("string")
    return c.try_cast(target_type)


def apply_mapping(df: DataFrame, mappings: Iterable[Mapping], strict: bool = False) -> DataFrame:
    """One ``select`` that outputs the mapped columns in mapping order.

    Text sources are typed by the reading rules, other sources by
    ``try_cast``; a value that cannot be typed becomes null, or fails the
    job naming the column when ``strict`` is set. Unmapped columns are
    dropped; a missing source column raises before anything runs.
    """
    mappings = list(mappings)
    missing = [m[0] for m in mappings if m[0] not in df.columns]
    if missing:
        raise ValueError(f"mapping sources not found: {missing}")
    out = []
    for source, target, target_type in mappings:
        typed = _convert(df, source, target_type.lower())
        if strict:
            typed = F.when(
                F.col(source).isNotNull() & typed.isNull(),
                F.raise_error(F.concat(F.lit(f"cannot read {source} as {target_type}: "), F.col(source).cast("string"))),
            ).otherwise(typed)
        out.append(typed.alias(target))
    return df.select(*out)
