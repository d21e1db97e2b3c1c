"""Publishing report tables from the stored current-row table.

In a running lake the current rows are kept by the merge job
(``maintenance.merge_increment``), so reports read that table instead of
re-deriving current rows from every landed line. Each report is written
as compacted Parquet and registered in the analytics database.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans import reports
from trendlake.plans.pipelines import Lake
from trendlake.sinks.catalog import register_table
from trendlake.sinks.files import write_parquet

# Reports computed from current rows alone, by table name.
CURRENT_ROW_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "latest_video_snapshot": reports.latest_snapshot,
    "video_dimension": reports.video_dimension_from,
    "channel_dimension": reports.channel_dimension_from,
    "trend_report_by_channel": reports.trend_report_by_channel_from,
    "trend_report_by_date": reports.trend_report_by_date_from,
    "top_videos_by_region": reports.top_videos_by_region_from,
    "top_channels_by_category": reports.top_channels_by_category_from,
    "category_share_by_region": reports.category_share,
    "engagement_by_category": reports.engagement,
    "days_to_trend": reports.days_to_trend_from,
    "trending_streaks": reports.trending_streaks_from,
    "trending_duration": reports.trending_duration_from,
    "cross_region_videos": reports.cross_region_videos_from,
    "daily_view_growth": reports.daily_view_growth_from,
    "tag_frequency": reports.tag_frequency_from,
    "disabled_features_share": reports.disabled_features_share_from,
    "removed_videos": reports.removed_videos_from,
    "publish_hour_profile": reports.publish_hour_profile_from,
    "weekly_category_trend": reports.weekly_category_trend_from,
    "new_entrants_by_date": reports.new_entrants_by_date_from,
    "region_overlap_matrix": reports.region_overlap,
    "channel_region_spread": reports.channel_region_spread_from,
}


def publish_reports(spark: SparkSession, lake: Lake, current: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Write and register the named reports (all by default) from ``current``.

    ``current`` is a stored current-row table with the text columns; each
    report reads only the columns it needs from it.
    """
    out = {}
    for name in names or list(CURRENT_ROW_REPORTS):
        report = CURRENT_ROW_REPORTS[name](current)
        path = lake.path("analytics", name)
        write_parquet(report.hint("rebalance"), path)
        out[name] = register_table(spark, f"{lake.db('analytics')}.{name}", path, schema=report.schema)
    return out
