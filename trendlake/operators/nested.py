"""Nested data: one row per array element, struct flattening, SQL-safe names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unnest(df: DataFrame, array_col: str, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per element of ``array_col``; the element's fields become columns.

    ``keep`` columns of the enclosing row are carried along; everything
    else in the envelope is dropped. A null or empty array gives no rows.
    With ``position`` set, the element's 0-based index is kept under that name.
    """
    keep = keep or []
    if position:
        exploded = df.select(*keep, F.posexplode(array_col).alias(position, "_element"))
        return exploded.select(*keep, position, "_element.*")
    return df.select(*keep, F.inline(array_col))


def _leaves(schema: StructType, prefix: list[str]) -> list[tuple[list[str], Column]]:
    out = []
    for field in schema.fields:
        path = prefix + [field.name]
        col = F.col(path[0])
        for part in path[1:]:
            col = col.getField(part)
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, path))
        else:
            out.append((path, col))
    return out


def sql_name(path: list[str]) -> str:
    """Flattened column name: parts joined by '_', lower-cased, and every
    run of characters other than letters, digits and '_' replaced by '_'."""
    return re.sub(r"[^0-9a-z_]+", "_", "_".join(path).lower())


def flatten_structs(df: DataFrame) -> DataFrame:
    """Turn nested struct fields into top-level columns at any depth.

    ``snippet.title`` becomes ``snippet_title``; arrays stay arrays and a
    null struct gives nulls in its leaf columns. Two paths that map to the
    same name are an error.
    """
    leaves = _leaves(df.schema, [])
    names = [sql_name(path) for path, _ in leaves]
    seen: dict[str, str] = {}
    for (path, _), name in zip(leaves, names):
        dotted = ".".join(path)
        if name in seen:
            raise ValueError(f"flattened names collide: {seen[name]!r} and {dotted!r} both give {name!r}")
        seen[name] = dotted
    return df.select(*[col.alias(name) for (_, col), name in zip(leaves, names)])
