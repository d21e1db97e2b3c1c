"""Splitting the ``tags`` field into normalised tag values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.rules import trim_ws


def tag_list(tags: Column | str) -> Column:
    """Array of normalised tags from a ``|``-separated tags value.

    Each piece is trimmed, loses one pair of surrounding double quotes, is
    trimmed again and lower-cased; empty pieces are dropped. A null value
    gives an empty array.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    pieces = F.split(F.coalesce(c, F.lit("")), r"\|", -1)

    def normalise(p: Column) -> Column:
        t = trim_ws(p)
        unquoted = F.when(
            (F.length(t) >= 2) & t.startswith('"') & t.endswith('"'),
            t.substr(F.lit(2), F.length(t) - F.lit(2)),
        ).otherwise(t)
        return F.lower(trim_ws(unquoted))

    return F.filter(F.transform(pieces, normalise), lambda t: F.length(t) > 0)
