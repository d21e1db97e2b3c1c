"""Lake jobs: partial overwrites, reruns, merges and schema changes."""

import glob
import os

from pyspark.sql import functions as F

from trendlake.operators.statistics import CURRENT_COLUMNS, current_rows, typed_observations
from trendlake.plans.categories import merge_categories, retype_category_table
from trendlake.plans.maintenance import create_current_table, merge_increment
from trendlake.plans.pipelines import Lake, refresh_lake, run_cleansing
from trendlake.sinks.catalog import register_table
from trendlake.sinks.files import write_parquet
from trendlake.sources import tables


def rows_of(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def local(path):
    return path.removeprefix("file:")


def test_region_rebuild_leaves_other_folders_untouched(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lake = Lake.fresh(spark, "t_overwrite").create(spark)
    raw = tables.trending_rows(spark, folder)
    first = rows_of(run_cleansing(spark, raw, lake))
    path = local(lake.path("cleansed", "statistics"))
    before = {r: sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{path}/region={r}/*.parquet")) for r in ("ca", "gb", "us")}
    assert all(len(v) == 1 for v in before.values())
    again = rows_of(run_cleansing(spark, raw, lake, regions=("us",)))
    assert again == first
    for r in ("ca", "gb"):
        assert sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{path}/region={r}/*.parquet")) == before[r]
    assert sorted(glob.glob(f"{path}/region=us/*.parquet")) != [f for f, _ in before["us"]]


def test_full_refresh_is_idempotent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lake = Lake.fresh(spark, "t_refresh").create(spark)
    once = rows_of(refresh_lake(spark, lake, folder))
    tables_once = {t: rows_of(spark.table(t)) for t in (lake.categories_table, lake.statistics_table, lake.analytics_table)}
    twice = rows_of(refresh_lake(spark, lake, folder))
    assert once == twice
    for t, rows in tables_once.items():
        assert rows_of(spark.table(t)) == rows


def test_merge_equals_full_recompute_and_reruns_change_nothing(spark, data_root):
    folder = f"{data_root}/odd"
    lake = Lake.fresh(spark, "t_merge").create(spark)
    typed = typed_observations(tables.trending_rows(spark, folder))
    cut = F.lit("2026-01-15 00:00:00").cast("timestamp")
    table, path = f"{lake.db('cleansed')}.cur", lake.path("cleansed", "cur")
    create_current_table(spark, typed.where(F.col("landed_at") < cut), table, path)
    inc = typed.where(F.col("landed_at") >= cut)
    merged = rows_of(merge_increment(spark, table, path, inc, lake.path("cleansed", "s1")), CURRENT_COLUMNS)
    expected = rows_of(current_rows(tables.trending_rows(spark, folder)), CURRENT_COLUMNS)
    assert merged == expected
    assert rows_of(merge_increment(spark, table, path, inc, lake.path("cleansed", "s2")), CURRENT_COLUMNS) == expected


def test_category_merge_in_steps_equals_one_pass(spark, data_root):
    docs = tables.category_docs(spark, f"{data_root}/sf0.01")
    one = rows_of(merge_categories(None, docs))
    times = sorted({r.uploaded_at for r in docs.select("uploaded_at").collect()})
    stored = None
    for t in times:
        stored = merge_categories(stored, docs.where(F.col("uploaded_at") == t))
    assert rows_of(stored) == one


def test_retype_rewrites_to_bigint(spark, scratch):
    from trendlake.sinks.catalog import ensure_database

    ensure_database(spark, "retype_test", f"{scratch}/db")
    df = spark.createDataFrame([("24", "Ent"), (" 10", "Music"), ("x", "Bad")], "id string, snippet_title string")
    write_parquet(df, f"{scratch}/text")
    register_table(spark, "retype_test.cats", f"{scratch}/text")
    out = retype_category_table(spark, "retype_test.cats", f"{scratch}/typed")
    assert dict(out.dtypes)["id"] == "bigint"
    assert sorted(rows_of(out), key=repr) == sorted([(24, "Ent"), (10, "Music"), (None, "Bad")], key=repr)
    assert dict(spark.read.parquet(f"{scratch}/typed").dtypes)["id"] == "bigint"


def test_analytics_new_column_reads_null_for_old_rows(spark, data_root):
    from trendlake.plans.maintenance import analytics_add_columns

    out = analytics_add_columns(spark, f"{data_root}/sf0.01")
    by_region = {r.region: (r.n, r.with_file) for r in out.groupBy("region").agg(F.count("*").alias("n"), F.count("source_file").alias("with_file")).collect()}
    assert by_region["ca"][1] == 0 and by_region["gb"][1] == 0
    assert by_region["us"][0] == by_region["us"][1] > 0


def test_compaction_of_a_fragmented_table(spark, scratch):
    from trendlake.plans.maintenance import compact_table
    from trendlake.sinks.catalog import ensure_database

    ensure_database(spark, "compact_test", f"{scratch}/db")
    df = spark.range(0, 2000).select((F.col("id") % 4).cast("string").alias("region"), F.col("id").alias("v"))
    write_parquet(df.repartition(16), f"{scratch}/v1", partition_by=["region"])
    register_table(spark, "compact_test.t", f"{scratch}/v1", schema=df.schema, partition_by=["region"])
    assert len(glob.glob(f"{scratch}/v1/region=0/*.parquet")) > 1
    out = compact_table(spark, "compact_test.t", f"{scratch}/v2", ["region"], 5_000_000)
    assert rows_of(out, ["v", "region"]) == rows_of(df, ["v", "region"])
    for r in range(4):
        assert len(glob.glob(f"{scratch}/v2/region={r}/*.parquet")) == 1


def test_exact_median_matches_spark_median(spark):
    import random

    from trendlake.operators.order_stats import exact_median

    random.seed(7)
    rows = []
    for g, n in enumerate([1, 2, 3, 10, 257, 1000]):
        for _ in range(n):
            rows.append((g, random.choice([random.randint(-(10**12), 10**12), random.randint(0, 9), None, 2**62, -(2**63) + 1])))
    rows += [(None, 3), (None, 8)]  # a null key is a group like any other
    df = spark.createDataFrame(rows, "g int, v long")
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert {r.g: r.median for r in exact_median(df, ["g"], "v").collect()} == want


def test_reports_from_the_stored_current_table_equal_the_queries(spark, data_root):
    from trendlake.plans import reports
    from trendlake.plans.dashboard import publish_reports

    folder = f"{data_root}/odd"
    lake = Lake.fresh(spark, "t_dashboard").create(spark)
    typed = typed_observations(tables.trending_rows(spark, folder))
    stored = create_current_table(spark, typed, f"{lake.db('cleansed')}.cur", lake.path("cleansed", "cur"))
    names = ["video_dimension", "top_videos_by_region", "tag_frequency", "weekly_category_trend", "region_overlap_matrix", "category_share_by_region"]
    published = publish_reports(spark, lake, stored, names)
    for name in names:
        assert rows_of(published[name]) == rows_of(getattr(reports, name)(spark, folder)), name
