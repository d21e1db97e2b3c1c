"""Column functions: the reading rules for raw text and small helpers."""

from trendlake.functions.rules import (
    bool_rule,
    date_rule,
    has_encoding_damage,
    int_rule,
    is_blank,
    iso_weekday,
    timestamp_rule,
    trim_ws,
    utc_date,
    utc_hour,
)
from trendlake.functions.tags import tag_list

__all__ = [
    "bool_rule",
    "date_rule",
    "has_encoding_damage",
    "int_rule",
    "is_blank",
    "iso_weekday",
    "tag_list",
    "timestamp_rule",
    "trim_ws",
    "utc_date",
    "utc_hour",
]
