"""Property tests: Spark expressions against plain Python statements of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.functions import bool_rule, date_rule, int_rule, tag_list
from trendlake.operators.nested import flatten_structs

TRIM = " \t\r\n"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

number_text = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.text(alphabet="0123456789+-, \t.xn/a", max_size=22),
    st.builds(lambda p, n, s: p + n + s, st.sampled_from(["", " ", "\t", "+", "-"]), st.integers(0, 10**20).map(str), st.sampled_from(["", " ", "\r\n"])),
)


def py_int(v):
    if v is None:
        return None
    t = v.strip(TRIM)
    if not re.fullmatch(r"[+-]?[0-9]{1,19}", t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def py_bool(v):
    if v is None:
        return None
    t = v.strip(TRIM).lower()
    return {"true": True, "false": False}.get(t)


def py_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


def py_tags(v):
    out = []
    for piece in (v or "").split("|"):
        t = piece.strip(TRIM)
        if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
            t = t[1:-1]
        t = t.strip(TRIM).lower()
        if t:
            out.append(t)
    return out


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=30))
def test_int_rule_matches_python(spark, values):
    assert run(spark, values, int_rule) == [py_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["true", "FALSE", " True ", "yes", "", "t", "false\t"]), st.text(max_size=6)), min_size=1, max_size=30))
def test_bool_rule_matches_python(spark, values):
    assert run(spark, values, bool_rule) == [py_bool(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1)).map(str), st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True)), min_size=1, max_size=30))
def test_date_rule_matches_python(spark, values):
    assert run(spark, values, date_rule) == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab C"| \t', max_size=20)), min_size=1, max_size=30))
def test_tag_list_matches_python(spark, values):
    assert run(spark, values, tag_list) == [py_tags(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.tuples(st.text(max_size=3))))), max_size=20))
def test_flatten_keeps_rows_and_values(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "a struct<b: int, c: struct<d: string>>")
    flat = flatten_structs(df).collect()
    assert len(flat) == len(rows)
    expected = [(None, None) if r is None else (r[0], None if r[1] is None else r[1][0]) for r in rows]
    assert sorted((tuple(x) for x in flat), key=repr) == sorted(expected, key=repr)


raw_row = st.fixed_dictionaries(
    {
        "video_id": st.sampled_from(["v1", " v1", "v2 ", "v3", "", "  ", None]),
        "trending_date": st.sampled_from(["2026-01-01", "2026-01-02", "2026-02-30", None]),
        "region": st.sampled_from(["us", "ca"]),
        "views": st.sampled_from(["10", " 10", "7", "1,000", "-1", None, "n/a"]),
        "title": st.sampled_from(["a", "b", " b ", "Z", None]),
        "landed": st.integers(0, 2),
    }
)


def py_current(rows):
    best = {}
    for r in rows:
        vid = None if r["video_id"] is None else r["video_id"].strip(TRIM)
        day = py_date(r["trending_date"])
        if not vid or day is None:
            continue
        key = (vid, day, r["region"])
        rank = (r["landed"], (0, 0) if py_int(r["views"]) is None else (1, py_int(r["views"])), (0, "") if r["title"] is None else (1, r["title"]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: (v[1]["landed"], py_int(v[1]["views"]), None if v[1]["title"] is None else v[1]["title"].strip(TRIM)) for k, v in best.items()}


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=40))
def test_current_rows_match_brute_force(spark, rows):
    from trendlake.operators.statistics import current_rows
    from trendlake.sources.tables import RAW_STATISTICS_COLUMNS

    base = dt.datetime(2026, 1, 5)
    full = []
    for r in rows:
        values = dict.fromkeys(RAW_STATISTICS_COLUMNS)
        values.update({k: r[k] for k in ("video_id", "trending_date", "region", "views", "title")})
        values["source_file"] = "f"
        values["landed_at"] = base + dt.timedelta(days=r["landed"])
        full.append(tuple(values[c] for c in RAW_STATISTICS_COLUMNS))
    df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_STATISTICS_COLUMNS[:-1]) + ", landed_at timestamp")
    got = {
        (r.video_id, r.trending_date, r.region): ((r.landed_at - base).days, r.views, r.title)
        for r in current_rows(df).collect()
    }
    assert got == py_current(rows)
