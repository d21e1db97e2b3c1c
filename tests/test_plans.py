"""Physical plan shape: pruning, pushdown, broadcast, no Python in batch plans."""

import pytest

from trendlake.plans import approx, pipelines, quality, reports
from trendlake.plans import categories as category_plans


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    reports.dedupe_statistics,
    reports.video_dimension,
    reports.channel_dimension,
    reports.top_videos_by_region,
    reports.trending_streaks,
    reports.region_overlap_matrix,
    reports.weekly_category_trend,
    reports.campaign_category_scorecard,
    reports.tag_frequency,
    quality.statistics_profile,
    quality.duplicate_statistics_rows,
    approx.approx_top_tags,
    category_plans.validate_category_documents,
    category_plans.categories_by_region,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data_root, query):
    plan = plan_of(query(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    cols = scanned_columns(plan_of(quality.encoding_damage_report(spark, f"{data_root}/sf0.001")))
    assert cols == {"title", "channel_title", "tags", "description", "region"}


def test_region_filter_is_pushed_to_the_scan(spark, data_root):
    from trendlake.operators.statistics import cleanse
    from trendlake.sources import tables

    plan = plan_of(cleanse(tables.trending_rows(spark, f"{data_root}/sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "region" in pushed


def test_category_join_is_broadcast(spark, data_root):
    assert "BroadcastHashJoin" in plan_of(pipelines.us_category_titles(spark, f"{data_root}/sf0.001"))


def test_top_k_limits_groups_before_the_shuffle(spark, data_root):
    plan = plan_of(reports.top_videos_by_region(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_current_rows_combine_map_side(spark, data_root):
    plan = plan_of(reports.dedupe_statistics(spark, f"{data_root}/sf0.001"))
    # A partial aggregate runs before the exchange on the observation key.
    assert plan.count("Aggregate") >= 2 and "Exchange hashpartitioning(video_id" in plan


def scanned_columns(plan):
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    return {c.split("#")[0] for c in scan.split("[", 1)[1].split("]", 1)[0].split(",")}


def test_reports_do_not_read_or_shuffle_long_text(spark, data_root):
    cols = scanned_columns(plan_of(reports.trend_report_by_channel(spark, f"{data_root}/sf0.001")))
    assert "description" not in cols and "tags" not in cols
    assert {"description", "tags"} <= scanned_columns(plan_of(reports.dedupe_statistics(spark, f"{data_root}/sf0.001")))


def test_cleansing_reads_only_its_region_folders(spark, data_root):
    from trendlake.operators.statistics import cleanse
    from trendlake.plans.pipelines import Lake, land_raw_statistics
    from trendlake.sources import tables

    lake = Lake.fresh(spark, "t_raw_table").create(spark)
    raw = land_raw_statistics(spark, tables.trending_rows(spark, f"{data_root}/sf0.001"), lake)
    assert raw.select("region").distinct().count() == 10
    plan = plan_of(cleanse(raw))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "region" in partition_filters and "ca" in partition_filters and "gb" in partition_filters and "us" in partition_filters


def test_merge_reads_only_touched_partitions(spark, data_root):
    from pyspark.sql import functions as F

    from trendlake.operators.statistics import typed_observations
    from trendlake.plans.maintenance import create_current_table, touched_rows
    from trendlake.plans.pipelines import Lake
    from trendlake.sources import tables

    lake = Lake.fresh(spark, "t_touched").create(spark)
    typed = typed_observations(tables.trending_rows(spark, f"{data_root}/sf0.01"))
    cut = F.lit("2026-02-01 00:00:00").cast("timestamp")
    stored = create_current_table(spark, typed.where(F.col("landed_at") < cut), f"{lake.db('cleansed')}.cur", lake.path("cleansed", "cur"))
    plan = plan_of(touched_rows(stored, typed.where(F.col("landed_at") >= cut)))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("\n", 1)[0]
    assert "dynamicpruning" in partition_filters
