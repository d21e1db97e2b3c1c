"""Tags that videos carry together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.tags import tag_list
from trendlake.operators.statistics import current_rows
from trendlake.session import new_run_dir
from trendlake.sinks.files import write_parquet
from trendlake.sources import tables

# Tags of one video are paired in blocks of about this many.
TAGS_PER_BLOCK = 100


def video_tags(current: DataFrame) -> DataFrame:
    """The different tags of each video over all its rows: (video_id, tag).

    A video mostly keeps its tags while it trends, so equal values are dropped
    before they are split.
    """
    values = current.select("video_id", "tags").distinct()
    return values.select("video_id", F.explode(tag_list("tags")).alias("tag")).distinct()


def pairs_within_videos(tags: DataFrame, tags_per_block: int = TAGS_PER_BLOCK) -> DataFrame:
    """Every pair of different tags of a video as (tag_a, tag_b), the smaller one first.

    A video's tags are dealt to blocks by hash. A block is paired with itself
    in place and with every other block of its video in a row of its own, so
    the work for a video with very many tags spreads over tasks.
    """
    sizes = tags.groupBy("video_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(tags_per_block)).alias("blocks"))
    dealt = tags.join(sizes, "video_id").withColumn("block", F.pmod(F.xxhash64("tag"), F.col("blocks")))
    blocks = dealt.groupBy("video_id", "blocks", "block").agg(F.collect_list("tag").alias("own"))
    crossing = blocks.where("blocks > 1")
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    upper = F.explode(F.filter(others, lambda o: o > F.col("block"))).alias("other")
    lower = F.explode(F.filter(others, lambda o: o < F.col("block"))).alias("other")
    first = crossing.select("video_id", "block", upper, "own")
    second = crossing.select("video_id", F.col("block").alias("_block"), lower, F.col("own").alias("met"))
    second = second.select("video_id", F.col("other").alias("block"), F.col("_block").alias("other"), "met")
    met = first.join(second, ["video_id", "block", "other"]).select("own", "met")
    same = blocks.select("own", F.col("own").alias("met"), F.lit(True).alias("same"))
    both = same.unionByName(met.withColumn("same", F.lit(False)))
    pairs = both.select(F.explode("own").alias("a"), "met", "same").select("a", F.explode("met").alias("b"), "same")
    # Within a block each pair comes up in both orders.
    pairs = pairs.where(~F.col("same") | (F.col("a") < F.col("b")))
    return pairs.select(F.least("a", "b").alias("tag_a"), F.greatest("a", "b").alias("tag_b"))


def tag_pairs_from(current: DataFrame) -> DataFrame:
    """Pairs of tags that at least two videos carry together, with their lift.

    lift = videos * N / (videos with tag_a * videos with tag_b), where N is
    the number of videos with any tag; 1 is what chance gives. Tags of a
    single video can't be in such a pair and are dropped before pairing. The
    others are numbered, since a video has many more pairs than tags and
    numbers are shorter to move and compare than text. The videos' tags and the
    numbered tags are written to the shared folder, since several steps read them.
    """
    spark = current.sparkSession
    folder = new_run_dir(spark, "tags")
    write_parquet(video_tags(current), f"{folder}/video_tags")
    tags = spark.read.schema("video_id string, tag string").parquet(f"{folder}/video_tags")
    carried = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    write_parquet(carried.withColumn("number", F.monotonically_increasing_id()), f"{folder}/numbered_tags")
    numbered = spark.read.schema("tag string, n bigint, number bigint").parquet(f"{folder}/numbered_tags")
    shared = tags.join(numbered, "tag").select("video_id", F.col("number").alias("tag"))
    pairs = pairs_within_videos(shared).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos")).where("videos > 1")
    everyone = tags.select(F.count_distinct("video_id")).scalar()
    first, second = (numbered.select(F.col("number").alias(f"tag_{x}"), F.col("tag").alias(f"_{x}"), F.col("n").alias(f"_n{x}")) for x in "ab")
    counted = pairs.join(first, "tag_a").join(second, "tag_b")
    lift = F.col("videos").cast("double") * everyone / (F.col("_na").cast("double") * F.col("_nb"))
    # Numbers don't follow the order of the tags.
    return counted.select(F.least("_a", "_b").alias("tag_a"), F.greatest("_a", "_b").alias("tag_b"), "videos", lift.alias("lift"))


def tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that trending videos carry together, and how much more often than by chance."""
    return tag_pairs_from(current_rows(tables.trending_rows(spark, folder), text_columns=("tags",)))
