"""Approximate queries stay inside their error bounds against exact answers."""

import pytest

from tests.support import duckdb_for
from trendlake.plans.approx import approx_distinct_videos, approx_top_tags, approx_view_quantiles
from trendlake.plans.reference_sql import compose


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_distinct_videos_within_bounds(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duckdb_for(folder).execute(
            """SELECT region,
                      CASE WHEN regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
                           THEN try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS c,
                      count(DISTINCT trim(video_id, ' ' || chr(9) || chr(13) || chr(10)))
               FROM trending_rows WHERE length(trim(video_id, ' ' || chr(9) || chr(13) || chr(10))) > 0 GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.region, r.category_id): r.approx_videos for r in approx_distinct_videos(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert abs(got[k] - n) <= 1, (k, n, got[k])
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, n, got[k])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_view_quantiles_rank_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    con = duckdb_for(folder)
    values = {}
    for c, v in con.execute(compose("-- uses: current_rows\nSELECT category_id, views FROM current_rows WHERE views IS NOT NULL")).fetchall():
        values.setdefault(c, []).append(v)
    for r in approx_view_quantiles(spark, folder).collect():
        vs = sorted(values[r.category_id])
        n = len(vs)
        assert r.rows == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            tol = max(1, 0.01 * n)
            lo_rank = sum(1 for v in vs if v < got)
            hi_rank = sum(1 for v in vs if v <= got)
            assert got in vs
            assert lo_rank - tol <= q * n <= hi_rank + tol, (r.category_id, q, got)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_tags_bounds(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    con = duckdb_for(folder)
    sql = compose(
        "-- uses: current_rows\n"
        "SELECT region, lower(trim(CASE WHEN length(t) >= 2 AND starts_with(t, '\"') AND ends_with(t, '\"') THEN substr(t, 2, length(t) - 2) ELSE t END, ' ' || chr(9) || chr(13) || chr(10))) AS tag "
        "FROM (SELECT region, trim(unnest(string_split(coalesce(tags, ''), '|')), ' ' || chr(9) || chr(13) || chr(10)) AS t FROM current_rows)"
    )
    counts, totals = {}, {}
    for region, tag in con.execute(sql).fetchall():
        if tag:
            counts[(region, tag)] = counts.get((region, tag), 0) + 1
            totals[region] = totals.get(region, 0) + 1
    got = {(r.region, r.tag): r.approx_count for r in approx_top_tags(spark, folder).collect()}
    for (region, tag), n in counts.items():
        share = n / totals[region]
        if share >= 0.01:
            assert (region, tag) in got
        if share < 0.005:
            assert (region, tag) not in got
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.005 * totals[k[0]]


def test_distinct_sketch_is_nearly_exact_for_small_groups(spark):
    from pyspark.sql import functions as F

    from trendlake.plans.approx import DISTINCT_LOG_BUCKETS

    rows = spark.range(2000 * 85).select((F.col("id") % 2000).alias("g"), F.col("id").cast("string").alias("v"))
    counts = rows.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", DISTINCT_LOG_BUCKETS)).alias("n"))
    assert counts.where("abs(n - 85) > 1").count() == 0
