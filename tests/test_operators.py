import pytest
from pyspark.sql import functions as F

from trendlake.operators.joins import has_at_most, join_equi
from trendlake.operators.mapping import apply_mapping
from trendlake.operators.nested import flatten_structs, sql_name, unnest
from trendlake.operators.statistics import CURRENT_COLUMNS, current_rows
from trendlake.sources.tables import RAW_STATISTICS_COLUMNS


def test_flatten_three_levels_null_struct_and_inner_array(spark):
    df = spark.createDataFrame(
        [((1, ("x", [1, 2])), "k"), (None, "n")],
        "a struct<b: int, c: struct<d: string, e: array<int>>>, Other_Col string",
    )
    flat = flatten_structs(df)
    assert flat.columns == ["a_b", "a_c_d", "a_c_e", "other_col"]
    assert [tuple(r) for r in flat.collect()] == [(1, "x", [1, 2], "k"), (None, None, None, "n")]


def test_flatten_collision_is_an_error(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError, match="collide"):
        flatten_structs(df)


def test_sql_name():
    assert sql_name(["snippet", "channelId"]) == "snippet_channelid"
    assert sql_name(["a-b", "c d"]) == "a_b_c_d"


def test_unnest_drops_envelope_and_empty_arrays(spark):
    df = spark.createDataFrame([("k1", [("1", "x"), ("2", "y")]), ("k2", []), ("k3", None)], "kind string, items array<struct<id: string, t: string>>")
    assert [tuple(r) for r in unnest(df, "items").collect()] == [("1", "x"), ("2", "y")]
    assert unnest(df, "items", keep=["kind"], position="pos").columns == ["kind", "pos", "id", "t"]


def test_apply_mapping(spark):
    df = spark.createDataFrame([("1", "x", "True", "zz")], "a string, b string, c string, unused string")
    out = apply_mapping(df, [("c", "flag", "boolean"), ("a", "n", "bigint"), ("b", "m", "bigint")])
    assert out.columns == ["flag", "n", "m"]
    assert tuple(out.first()) == (True, 1, None)
    with pytest.raises(ValueError, match="not found"):
        apply_mapping(df, [("missing", "x", "string")])
    with pytest.raises(Exception, match="cannot read b as bigint"):
        apply_mapping(df, [("b", "m", "bigint")], strict=True).collect()


def test_join_equi_semantics(spark):
    left = spark.createDataFrame([(1, "a", 10), (1, "b", 11), (None, "a", 12), (2, "a", 13)], "k1 int, k2 string, v int")
    right = spark.createDataFrame([(1, "a", "r1"), (1, "a", "r2"), (None, "a", "r3"), (3, "a", "r4")], "j1 int, j2 string, w string")
    out = join_equi(left, right, ["k1", "k2"], ["j1", "j2"])
    assert sorted((r.v, r.w) for r in out.collect()) == [(10, "r1"), (10, "r2")]
    assert set(out.columns) == {"k1", "k2", "v", "j1", "j2", "w"}
    with pytest.raises(ValueError):
        join_equi(left, right, ["k1"], ["j1", "j2"])


def test_join_size_is_sum_of_key_products(spark):
    left = spark.range(200).select((F.col("id") % 7).alias("k"))
    right = spark.range(50).select((F.col("id") % 5).alias("j"))
    expected = sum((sum(1 for i in range(200) if i % 7 == k) * sum(1 for i in range(50) if i % 5 == k)) for k in range(5))
    assert join_equi(left, right, ["k"], ["j"]).count() == expected


def test_broadcast_only_after_size_check(spark):
    left = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "j")
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    plan = join_equi(left, small, ["k"], ["j"], broadcast_max_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _raw(rows):
    base = {c: None for c in RAW_STATISTICS_COLUMNS}
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[c] for c in RAW_STATISTICS_COLUMNS))
    return out


def test_current_row_rules(spark):
    import datetime as dt

    t1 = dt.datetime(2026, 1, 1, 3, 0)
    t2 = dt.datetime(2026, 1, 5, 3, 0)
    rows = _raw(
        [
            # An exact repeat, then a correction landed later: the correction wins.
            dict(video_id="v1", trending_date="2026-01-01", region="us", views="10", title="a", source_file="f1", landed_at=t1),
            dict(video_id="v1", trending_date="2026-01-01", region="us", views="10", title="a", source_file="f1", landed_at=t1),
            dict(video_id="v1 ", trending_date="2026-01-01", region="us", views="15", title="a", source_file="f2", landed_at=t2),
            # Same landing instant: larger views wins, null views lowest, then larger title.
            dict(video_id="v2", trending_date="2026-01-01", region="us", views=None, title="z", source_file="f1", landed_at=t1),
            dict(video_id="v2", trending_date="2026-01-01", region="us", views="7", title="a", source_file="f1", landed_at=t1),
            dict(video_id="v3", trending_date="2026-01-01", region="us", views="7", title="b", source_file="f1", landed_at=t1),
            dict(video_id="v3", trending_date="2026-01-01", region="us", views="7", title="c ", source_file="f1", landed_at=t1),
            # Left out: blank id, invalid day.
            dict(video_id="  ", trending_date="2026-01-01", region="us", source_file="f1", landed_at=t1),
            dict(video_id="v4", trending_date="2026-02-30", region="us", source_file="f1", landed_at=t1),
        ]
    )
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_STATISTICS_COLUMNS[:-1]) + ", landed_at timestamp")
    cur = current_rows(df)
    assert cur.columns == CURRENT_COLUMNS
    got = {r.video_id: (r.views, r.title, r.source_file) for r in cur.collect()}
    assert got == {"v1": (15, "a", "f2"), "v2": (7, "a", "f1"), "v3": (7, "c", "f1")}
