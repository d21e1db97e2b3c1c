"""Shards of nearly equal size whose documents are alike, by a k-d tree.

The rows are split again and again: along the dimension in which a node
spreads widest, at the place where the bytes before it reach the share of its
shards. Places come from distributed running sums, so no node is ever held by
one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Store = Callable[[DataFrame], DataFrame]


def running_total(df: DataFrame, group: str, order: list[str], weight: Column, name: str, store: Store) -> DataFrame:
    """``df`` with the sum of ``weight`` over the rows before each in its group.

    Rows are dealt by ranges of group and order and stored; sums per range,
    one row each, tell where each range starts.
    """
    ranges = store(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(group, "_range").agg(F.sum(weight).alias("_sum"))
    starts = sums.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(weight).over(inside), F.lit(0))
    # As many rows as there are ranges and groups, whatever the number of documents.
    return ranges.join(F.broadcast(starts), [group, "_range"]).withColumn(name, total).drop("_range", "_start")


def split_by_size(df: DataFrame, shards: int, dimensions: list[str], size: str, ties: list[str], store: Store) -> DataFrame:
    """``df`` with ``shard`` from 0 to shards - 1 and ``slot``, gapless from 0 in each shard.

    ``dimensions`` are numeric columns (null counts as 0); rows equal in them
    keep the order of ``ties``, so rows that agree in both stay together unless
    a border falls among them. Each cut is off by at most half a row, so shards
    differ little as long as no row is large beside a shard. With fewer rows
    than shards some shards stay empty; an empty table gives an empty result.
    ``store`` writes a table and reads it back.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = df.withColumns({"shard": F.lit(0), "_shards": F.lit(shards)})
    widths = df.agg(*(F.expr(f"max(`{d}`) - min(`{d}`)").alias(d) for d in dimensions)).first()
    most = shards
    while most > 1:
        # Per node, of which there are no more than shards: its size and widest dimension.
        spreads = [
            F.struct(F.expr(f"(max(`{d}`) - min(`{d}`)) / {float(widths[d] or 1)}").alias("width"), F.lit(i).alias("at"))
            for i, d in enumerate(dimensions)
        ]
        spread = F.greatest(*spreads) if len(spreads) > 1 else spreads[0]
        nodes = rows.groupBy("shard").agg(F.sum(size).alias("_bytes"), spread["at"].alias("_widest"))
        values = F.array(*(F.coalesce(F.col(f"`{d}`").cast("double"), F.lit(0.0)) for d in dimensions))
        placed = rows.join(F.broadcast(nodes), "shard").withColumn("_value", F.element_at(values, F.col("_widest") + 1))
        placed = running_total(placed, "shard", ["_value", *ties], F.col(size), "_before", store)
        left = F.floor(F.col("_shards") / 2)
        goes_left = (F.col("_before") + F.col(size) / 2) * F.col("_shards") <= F.col("_bytes") * left
        rows = placed.select(
            *df.columns,
            F.when((F.col("_shards") == 1) | goes_left, F.col("shard")).otherwise(F.col("shard") + left).cast("int").alias("shard"),
            F.when(F.col("_shards") == 1, 1).when(goes_left, left).otherwise(F.col("_shards") - left).cast("int").alias("_shards"),
        )
        most = most - most // 2
    return running_total(rows.drop("_shards"), "shard", ties, F.lit(1), "slot", store)
