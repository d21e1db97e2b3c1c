"""Reports over the current statistics rows.

The current rows keep one typed row per video, trending day and region
(see ``operators.statistics``). Every report here starts from them and is
a plain aggregation or window plan; groups that could be large are reduced
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.rules import iso_weekday, utc_date, utc_hour
from trendlake.functions.tags import tag_list
from trendlake.operators.categories import categories
from trendlake.operators.joins import join_equi
from trendlake.operators.order_stats import exact_median
from trendlake.operators.statistics import CURRENT_COLUMNS, TEXT_COLUMNS, current_rows
from trendlake.operators.topk import top_k_per_group
from trendlake.session import new_run_dir
from trendlake.sinks.files import write_parquet
from trendlake.sources import tables


def _current(spark: SparkSession, folder: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Current rows without the long text columns unless asked for."""
    return current_rows(tables.trending_rows(spark, folder), text_columns=text_columns)


def _sums(*cols: str) -> list:
    return [F.try_sum(c).alias(c) for c in cols]


def dedupe_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One current, typed row per video, trending date and region."""
    return _current(spark, folder, TEXT_COLUMNS).select(*CURRENT_COLUMNS)


# Columns of a video's latest snapshot in a region, besides its key.
SNAPSHOT_COLUMNS = ["trending_date", "title", "channel_title", "category_id", "views", "likes", "dislikes", "comment_count"]


def latest_snapshot(current: DataFrame) -> DataFrame:
    """The current row with the latest trending_date per (video_id, region).

    Snapshot columns that ``current`` lacks are left out of the result.
    """
    cols = [c for c in SNAPSHOT_COLUMNS if c in current.columns]
    best = current.groupBy("video_id", "region").agg(F.max(F.struct(*cols)).alias("_s"))
    return best.select("video_id", "region", *[F.col(f"_s.{c}").alias(c) for c in cols])


def latest_video_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest trending snapshot of each video in each region."""
    return latest_snapshot(_current(spark, folder))


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video: span, regions, trending days and latest descriptive values.

    The descriptive values come from the row with the latest
    (trending_date, landed_at), ties going to the smaller region.
    """
    return video_dimension_from(_current(spark, folder))


def video_dimension_from(current: DataFrame) -> DataFrame:
    """Video dimension from current rows."""
    # min over (-day, -landed, region) is the latest day and landing, then the smaller region.
    order = F.struct(
        (-F.unix_date("trending_date")).alias("d"),
        (-F.unix_micros("landed_at")).alias("l"),
        F.col("region").alias("r"),
    )
    agg = current.groupBy("video_id").agg(
        F.min("trending_date").alias("first_trending_date"),
        F.max("trending_date").alias("last_trending_date"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.count_distinct("trending_date").alias("trending_days"),
        F.min(F.struct(order.alias("o"), "title", "channel_title", "category_id")).alias("_v"),
    )
    return agg.select(
        "video_id",
        "first_trending_date",
        "last_trending_date",
        "regions",
        "trending_days",
        F.col("_v.title").alias("title"),
        F.col("_v.channel_title").alias("channel_title"),
        F.col("_v.category_id").alias("category_id"),
    )


def channel_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per channel with videos, rows, regions, span and main category."""
    return channel_dimension_from(_current(spark, folder))


def channel_dimension_from(current: DataFrame) -> DataFrame:
    """Channel dimension from current rows."""
    cur = current.where(F.col("channel_title").isNotNull())
    per_cat = (
        cur.where(F.col("category_id").isNotNull())
        .groupBy("channel_title", "category_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("channel_title")
        # most rows first, then the smaller id: max of (n, -id)
        .agg(F.max(F.struct("n", (-F.col("category_id")).alias("neg"), "category_id")).alias("_m"))
        .select(F.col("channel_title").alias("_ct"), F.col("_m.category_id").alias("main_category_id"))
    )
    agg = cur.groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.min("trending_date").alias("first_trending_date"),
        F.max("trending_date").alias("last_trending_date"),
    )
    return agg.join(per_cat, agg["channel_title"] == per_cat["_ct"], "left").select(
        "channel_title", "videos", "rows", "regions", "first_trending_date", "last_trending_date", "main_category_id"
    )


def trend_report_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Trending metrics per channel across all regions."""
    return trend_report_by_channel_from(_current(spark, folder))


def trend_report_by_channel_from(current: DataFrame) -> DataFrame:
    """Trend report by channel from current rows."""
    cur = current.where(F.col("channel_title").isNotNull())
    return cur.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_id").alias("videos"),
        *_sums("views", "likes", "dislikes", "comment_count"),
    )


def trend_report_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trending metrics per region."""
    return trend_report_by_date_from(_current(spark, folder))


def trend_report_by_date_from(current: DataFrame) -> DataFrame:
    """Trend report by date from current rows."""
    return (
        current
        .groupBy("region", "trending_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"), *_sums("views", "likes", "comment_count"))
    )


def top_videos_by_region(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` videos with the highest peak views in each region.

    A video's peak row is its largest views there, earliest day first; ties
    between videos go to the smaller video_id.
    """
    return top_videos_by_region_from(_current(spark, folder), k=k)


def top_videos_by_region_from(current: DataFrame, k: int = 10) -> DataFrame:
    """Top videos by region from current rows."""
    cur = current.where(F.col("views").isNotNull())
    peaks = cur.groupBy("video_id", "region").agg(
        F.max(F.struct("views", (-F.unix_date("trending_date")).alias("d"), "title", "channel_title")).alias("_p")
    ).select("video_id", "region", F.col("_p.views").alias("peak_views"), F.col("_p.title").alias("title"), F.col("_p.channel_title").alias("channel_title"))
    top = top_k_per_group(peaks, ["region"], [F.col("peak_views").desc(), F.col("video_id").asc()], k)
    return top.select("region", F.col("rank").cast("int").alias("rank"), "video_id", "title", "channel_title", "peak_views")


def top_channels_by_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` channels with the most trending videos in each category."""
    return top_channels_by_category_from(_current(spark, folder), k=k)


def top_channels_by_category_from(current: DataFrame, k: int = 5) -> DataFrame:
    """Top channels by category from current rows."""
    cur = current.where(F.col("category_id").isNotNull() & F.col("channel_title").isNotNull())
    per = cur.groupBy("category_id", "channel_title").agg(F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("rows"))
    top = top_k_per_group(per, ["category_id"], [F.col("videos").desc(), F.col("rows").desc(), F.col("channel_title").asc()], k)
    return top.select("category_id", F.col("rank").cast("int").alias("rank"), "channel_title", "videos", "rows")


def category_share(current: DataFrame) -> DataFrame:
    """Rows per (region, category_id) and their share of the region's rows."""
    per = current.groupBy("region", "category_id").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated rows: one per category of a region.
    total = F.sum("rows").over(Window.partitionBy("region"))
    return per.select("region", "category_id", "rows", (F.col("rows") / total).alias("share"))


def category_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of a region's trending rows."""
    return category_share(_current(spark, folder))


def engagement(current: DataFrame) -> DataFrame:
    """Like ratio and comment rate per (region, category_id).

    like_ratio = sum(likes) / sum(likes + dislikes) over rows with both
    counts and ratings not disabled; comment_rate = sum(comment_count) /
    sum(views) over rows with both, a non-negative comment count and
    comments not disabled. Either is null when its denominator is 0 or no
    row qualifies.
    """
    cur = current.where(F.col("category_id").isNotNull())
    like_ok = F.col("likes").isNotNull() & F.col("dislikes").isNotNull() & ~F.coalesce(F.col("ratings_disabled"), F.lit(False))
    comment_ok = (
        F.col("comment_count").isNotNull()
        & F.col("views").isNotNull()
        & (F.col("comment_count") >= 0)
        & ~F.coalesce(F.col("comments_disabled"), F.lit(False))
    )
    agg = cur.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(like_ok, F.col("likes"))).alias("_l"),
        F.sum(F.when(like_ok, F.col("likes") + F.col("dislikes"))).alias("_ld"),
        F.sum(F.when(comment_ok, F.col("comment_count"))).alias("_c"),
        F.sum(F.when(comment_ok, F.col("views"))).alias("_v"),
    )
    return agg.select(
        "region",
        "category_id",
        "rows",
        F.when(F.col("_ld") != 0, F.col("_l") / F.col("_ld")).alias("like_ratio"),
        F.when(F.col("_v") != 0, F.col("_c") / F.col("_v")).alias("comment_rate"),
    )


def engagement_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Like ratio and comment rate per category and region."""
    return engagement(_current(spark, folder))


def days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Days from publishing to the first trending day, per video."""
    return days_to_trend_from(_current(spark, folder))


def days_to_trend_from(current: DataFrame) -> DataFrame:
    """Days to trend from current rows."""
    agg = current.groupBy("video_id").agg(
        F.min("trending_date").alias("first_trending_date"), F.min("publish_time").alias("publish_time")
    )
    return agg.select(
        "video_id",
        "first_trending_date",
        "publish_time",
        F.date_diff("first_trending_date", utc_date("publish_time")).cast("int").alias("days_to_trend"),
    )


def trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive trending days per video and region.

    Days of one run share ``day - position``; a group holds at most one row
    per calendar day, so it stays small whatever the table size.
    """
    return trending_streaks_from(_current(spark, folder))


def trending_streaks_from(current: DataFrame) -> DataFrame:
    """Trending streaks from current rows."""
    days = current.select("video_id", "region", "trending_date").distinct()
    w = Window.partitionBy("video_id", "region").orderBy("trending_date")
    runs = (
        days.withColumn("_run", F.date_sub("trending_date", F.row_number().over(w).cast("int")))
        .groupBy("video_id", "region", "_run")
        .agg(F.count(F.lit(1)).alias("len"), F.min("trending_date").alias("start"))
    )
    best = runs.groupBy("video_id", "region").agg(
        F.max(F.struct("len", (-F.unix_date("start")).alias("neg"), "start")).alias("_b"),
        F.count(F.lit(1)).alias("runs"),
    )
    return best.select(
        "video_id",
        "region",
        F.col("_b.len").cast("int").alias("longest_streak"),
        F.col("_b.start").alias("streak_start"),
        F.col("runs").cast("int").alias("runs"),
    )


def trending_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Days on the trending list per video and region, with first and last day."""
    return trending_duration_from(_current(spark, folder))


def trending_duration_from(current: DataFrame) -> DataFrame:
    """Trending duration from current rows."""
    return (
        current
        .groupBy("video_id", "region")
        .agg(F.count_distinct("trending_date").alias("days"), F.min("trending_date").alias("first_date"), F.max("trending_date").alias("last_date"))
    )


def cross_region_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos that trended in two or more regions, with the regions."""
    return cross_region_videos_from(_current(spark, folder))


def cross_region_videos_from(current: DataFrame) -> DataFrame:
    """Cross region videos from current rows."""
    agg = current.groupBy("video_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    return agg.select("video_id", "regions", F.size("regions").cast("int").alias("region_count")).where(F.col("region_count") >= 2)


def daily_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained since the previous trending snapshot of the same video and region."""
    return daily_view_growth_from(_current(spark, folder))


def daily_view_growth_from(current: DataFrame) -> DataFrame:
    """Daily view growth from current rows."""
    w = Window.partitionBy("video_id", "region").orderBy("trending_date")
    return current.select(
        "video_id",
        "region",
        "trending_date",
        "views",
        F.lag("trending_date").over(w).alias("prev_trending_date"),
        F.try_subtract(F.col("views"), F.lag("views").over(w)).alias("view_gain"),
    )


def tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct videos carrying each normalised tag, per region."""
    return tag_frequency_from(_current(spark, folder, ("tags",)))


def tag_frequency_from(current: DataFrame) -> DataFrame:
    """Tag frequency from current rows. Needs the tags column."""
    tagged = current.select("region", "video_id", F.explode(tag_list("tags")).alias("tag"))
    return tagged.groupBy("region", "tag").agg(F.count_distinct("video_id").alias("videos"))


def disabled_features_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of videos with comments or ratings switched off, per category."""
    return disabled_features_share_from(_current(spark, folder))


def disabled_features_share_from(current: DataFrame) -> DataFrame:
    """Disabled features share from current rows."""
    per_video = current.groupBy("category_id", "video_id").agg(
        F.bool_or(F.coalesce(F.col("comments_disabled"), F.lit(False))).alias("c"),
        F.bool_or(F.coalesce(F.col("ratings_disabled"), F.lit(False))).alias("r"),
    )
    agg = per_video.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if("c").alias("comments_off"),
        F.count_if("r").alias("ratings_off"),
    )
    return agg.select(
        "category_id",
        "videos",
        "comments_off",
        "ratings_off",
        (F.col("comments_off") / F.col("videos")).alias("comments_off_share"),
        (F.col("ratings_off") / F.col("videos")).alias("ratings_off_share"),
    )


def removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos flagged removed or in error while trending, per region."""
    return removed_videos_from(_current(spark, folder))


def removed_videos_from(current: DataFrame) -> DataFrame:
    """Removed videos from current rows."""
    flagged = current.where(F.col("video_error_or_removed"))
    return flagged.groupBy("video_id", "region").agg(F.count(F.lit(1)).alias("flagged_rows"), F.min("trending_date").alias("first_flagged_date"))


def publish_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Videos by UTC weekday and hour of publishing, per region."""
    return publish_hour_profile_from(_current(spark, folder))


def publish_hour_profile_from(current: DataFrame) -> DataFrame:
    """Publish hour profile from current rows."""
    first = (
        current
        .where(F.col("publish_time").isNotNull())
        .groupBy("video_id", "region")
        .agg(F.min("publish_time").alias("p"))
    )
    return (
        first.select("region", iso_weekday(utc_date("p")).alias("weekday"), utc_hour("p").alias("hour"))
        .groupBy("region", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("videos"))
    )


def weekly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and videos per region, category and week, with the weekly change.

    The previous week is found by an equi-join on ``week_start - 7``; a
    missing week counts as 0 and the earliest week in the data has no
    change. The earliest week is a scalar subquery, not a join.
    """
    return weekly_category_trend_from(_current(spark, folder))


def weekly_category_trend_from(current: DataFrame) -> DataFrame:
    """Weekly category trend from current rows."""
    cur = current.withColumn("week_start", F.date_sub("trending_date", F.weekday("trending_date")))
    weekly = cur.groupBy("region", "category_id", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )
    prev = weekly.select(
        F.col("region").alias("_r"), F.col("category_id").alias("_c"), F.date_add("week_start", 7).alias("_w"), F.col("rows").alias("_prev")
    )
    first_week = weekly.select(F.min("week_start")).scalar()
    joined = weekly.join(
        prev,
        (weekly["region"] == prev["_r"]) & weekly["category_id"].eqNullSafe(prev["_c"]) & (weekly["week_start"] == prev["_w"]),
        "left",
    )
    return joined.select(
        "region",
        "category_id",
        "week_start",
        "rows",
        "videos",
        F.when(F.col("week_start") != first_week, F.col("rows") - F.coalesce(F.col("_prev"), F.lit(0))).alias("change"),
    )


def new_entrants_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Videos entering each region's trending list for the first time, per day."""
    return new_entrants_by_date_from(_current(spark, folder))


def new_entrants_by_date_from(current: DataFrame) -> DataFrame:
    """New entrants by date from current rows."""
    first = current.groupBy("video_id", "region").agg(F.min("trending_date").alias("trending_date"))
    return first.groupBy("region", "trending_date").agg(F.count(F.lit(1)).alias("new_videos"))


def category_rank(snapshot: DataFrame) -> DataFrame:
    """Dense rank of categories within a region by total views of their videos."""
    per = (
        snapshot.where(F.col("category_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("region", "category_id")
        .agg(F.count(F.lit(1)).alias("videos"), F.try_sum("views").alias("total_views"))
    )
    # One row per category of a region reaches the window.
    w = Window.partitionBy("region").orderBy(F.col("total_views").desc())
    return per.select("region", "category_id", "videos", "total_views", F.dense_rank().over(w).cast("int").alias("rank"))


def category_rank_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by the views of their videos' latest snapshots, per region."""
    return category_rank(latest_snapshot(_current(spark, folder)))


def region_overlap(current: DataFrame) -> DataFrame:
    """Shared distinct videos for every pair of regions present.

    Each video is reduced to its sorted set of regions, and videos are
    counted per set. Pairs are then taken from the distinct sets, whose
    number is bounded by the number of region combinations, never from
    the videos themselves.
    """
    sets = current.groupBy("video_id").agg(F.array_sort(F.collect_set("region")).alias("rs"))
    per_set = sets.groupBy("rs").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        per_set.select(F.posexplode("rs").alias("i", "a"), "rs", "n")
        .select("a", F.explode(F.slice("rs", F.col("i") + 2, F.size("rs"))).alias("b"), "n")
        .groupBy(F.col("a").alias("region_a"), F.col("b").alias("region_b"))
        .agg(F.sum("n").alias("shared_videos"))
    )
    # One row: the regions present, from at most one set per region combination.
    present = per_set.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("rs")))).alias("all"))
    all_pairs = present.select(F.posexplode("all").alias("i", "region_a"), "all").select(
        "region_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("region_b")
    )
    return all_pairs.join(pairs, ["region_a", "region_b"], "left").select(
        "region_a", "region_b", F.coalesce("shared_videos", F.lit(0)).cast("bigint").alias("shared_videos")
    )


def region_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How many trending videos each pair of regions shares."""
    return region_overlap(_current(spark, folder))


def unmatched_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose category_id matches no category, by region and id."""
    return unmatched_categories(_current(spark, folder), categories(tables.category_docs(spark, folder)))


def unmatched_categories(current: DataFrame, cats: DataFrame) -> DataFrame:
    """Rows and videos per (region, category_id) of current rows whose id is
    null or absent from the category table ``cats``."""
    ids = cats.select("id").where(F.col("id").isNotNull()).distinct()
    unmatched = current.join(ids, current["category_id"] == ids["id"], "left_anti")
    return unmatched.groupBy("region", "category_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))


def campaign_category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and category: local title, videos, median views, engagement and share."""
    return scorecard(_current(spark, folder), tables.category_docs(spark, folder))


# Columns of the current rows that the scorecard's figures come from.
SCORECARD_INPUTS = [
    "video_id",
    "trending_date",
    "region",
    "category_id",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "ratings_disabled",
]


def scorecard(current: DataFrame, docs: DataFrame) -> DataFrame:
    """Advertiser scorecard per (region, category_id) from current rows and
    category documents: the region's title, videos, exact median views of
    the latest snapshots, like ratio, comment rate and row share.

    Several figures come from the current rows, so the columns they need are
    written to the shared folder once and read from there."""
    from trendlake.plans.categories import titles_by_region

    spark = current.sparkSession
    needed = current.select(*SCORECARD_INPUTS)
    path = f"{new_run_dir(spark, 'scorecard')}/current_rows"
    write_parquet(needed, path)
    cur = spark.read.schema(needed.schema).parquet(path)
    snap = latest_snapshot(cur).where(F.col("category_id").isNotNull())
    videos = snap.groupBy("region", "category_id").agg(F.count(F.lit(1)).alias("videos"))
    medians = exact_median(snap, ["region", "category_id"], "views", out="median_views")
    base = videos.join(medians, ["region", "category_id"], "left")
    eng = engagement(cur).select("region", "category_id", "like_ratio", "comment_rate")
    share = category_share(cur).select("region", "category_id", F.col("share").alias("row_share"))
    titles = titles_by_region(docs).select(
        "region", F.col("id").alias("category_id"), "snippet_title"
    )
    keys = ["region", "category_id"]
    out = base.join(eng, keys, "left").join(share, keys, "left")
    out = join_equi(
        out,
        titles.withColumnsRenamed({"region": "_tr", "category_id": "_tc"}),
        keys,
        ["_tr", "_tc"],
        how="left",
        broadcast_max_rows=1_000_000,
    )
    return out.select("region", "category_id", "snippet_title", "videos", F.col("median_views").cast("double"), "like_ratio", "comment_rate", "row_share")


def channel_region_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's current rows in each region.

    One row per (channel_title, region) with rows, and share = rows / all
    current rows of the channel; null channel titles are left out. A
    channel with a share near 1 trends in one market only.
    """
    return channel_region_spread_from(_current(spark, folder))


def channel_region_spread_from(current: DataFrame) -> DataFrame:
    """Channel region spread from current rows."""
    cur = current.where(F.col("channel_title").isNotNull())
    per = cur.groupBy("channel_title", "region").agg(F.count(F.lit(1)).alias("rows"))
    # The window sees at most one row per region of a channel.
    total = F.sum("rows").over(Window.partitionBy("channel_title"))
    return per.select("channel_title", "region", "rows", (F.col("rows") / total).alias("share"))


def category_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many current rows per region carry a category the region's documents title.

    One row per region: rows, labelled (rows whose category_id has a title
    in the latest document of that region listing it), and share =
    labelled / rows. Unlabelled rows show as an unnamed category on the
    dashboard.
    """
    return label_coverage(_current(spark, folder), tables.category_docs(spark, folder))


def label_coverage(current: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows, labelled rows and their share per region, from current rows and category documents."""
    from trendlake.plans.categories import titles_by_region

    cur = current
    titles = titles_by_region(docs).where(F.col("snippet_title").isNotNull())
    keys = titles.select(F.col("region").alias("_r"), F.col("id").alias("_id"), F.lit(True).alias("_has"))
    joined = join_equi(cur.select("region", "category_id"), keys, ["region", "category_id"], ["_r", "_id"], how="left", broadcast_max_rows=1_000_000)
    agg = joined.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.count("_has").alias("labelled"))
    return agg.select("region", "rows", "labelled", (F.col("labelled") / F.col("rows")).alias("share"))
