"""Exact medians without gathering a group in one task.

The median of a group is found digit by digit, like a radix select. The
64-bit values are mapped to an unsigned order and split into four 16-bit
digits. At each level the rows still in play are counted per (group,
prefix, digit): at most 65,536 rows per group and target, whatever the
group's size. A running sum over those counts tells which digit holds the
target rank, and only rows with that prefix stay for the next level. Four
levels fix every bit, so the answer is exact; each level is one scan with
a map-side combined count and a join against a table of two rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import has_at_most

_DIGIT_BITS = 16
_LEVELS = 64 // _DIGIT_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def _digit(u: F.Column, level: int) -> F.Column:
    shift = 64 - _DIGIT_BITS * (level + 1)
    return F.shiftrightunsigned(u, shift).bitwiseAND(F.lit(_DIGIT_MASK))


def exact_median(
    df: DataFrame, group_cols: list[str], value: str, out: str = "median", broadcast_max_rows: int = 1_000_000
) -> DataFrame:
    """Exact median of integer ``value`` per group, ignoring nulls.

    The mean of the two middle values when a group's count is even; groups
    with no values are absent. A null in a group column is a group key like
    any other.

    The values are checkpointed once, to the
    folder set by ``spark.checkpoint.dir``, so the four levels read them
    from storage instead of recomputing the input plan. Rows are only ever
    counted, combined map-side, before anything meets the target table,
    so a hot group never lands whole in one task.
    """
    # One struct as key: structs with nulls in the same places are equal in joins.
    g = ["_group"]
    # Flipping the sign bit makes signed order equal unsigned order.
    vals = df.where(F.col(value).isNotNull()).select(
        F.struct(*group_cols).alias("_group"), F.col(value).cast("long").bitwiseXOR(F.lit(-(2**63))).alias("_u")
    )
    vals = vals.checkpoint(eager=True)
    counts = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    # Two targets per group: ranks floor((n-1)/2) and floor(n/2), from 0.
    targets = counts.select(
        *g,
        F.explode(F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))).alias("_rank"),
    ).withColumn("_t", F.row_number().over(Window.partitionBy(*g).orderBy("_rank")) - 1)
    targets = targets.withColumn("_prefix", F.lit(0).cast("long"))
    small = has_at_most(counts, broadcast_max_rows // 2)
    for level in range(_LEVELS):
        if level == 0:
            live = vals.withColumn("_p", F.lit(0).cast("long"))
        else:
            wanted = targets.select(*g, F.col("_prefix").alias("_p")).distinct()
            live = vals.withColumn("_p", F.shiftrightunsigned(F.col("_u"), 64 - _DIGIT_BITS * level)).join(
                F.broadcast(wanted) if small else wanted, [*g, "_p"], "left_semi"
            )
        # At most 2 prefixes x 2^16 digits per group leave this aggregation.
        hist = live.groupBy(*g, "_p", _digit(F.col("_u"), level).alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
        hist = hist.join(targets.select(*g, "_t", "_rank", F.col("_prefix").alias("_p")), [*g, "_p"])
        w = Window.partitionBy(*g, "_t").orderBy("_d")
        hist = hist.withColumn("_upto", F.sum("_c").over(w))
        chosen = hist.where((F.col("_upto") - F.col("_c") <= F.col("_rank")) & (F.col("_rank") < F.col("_upto")))
        targets = chosen.select(
            *g,
            "_t",
            (F.col("_rank") - (F.col("_upto") - F.col("_c"))).alias("_rank"),
            (F.shiftleft(F.col("_p"), _DIGIT_BITS).bitwiseOR(F.col("_d"))).alias("_prefix"),
        )
    picked = targets.select(*g, F.col("_prefix").bitwiseXOR(F.lit(-(2**63))).alias("_v"))
    medians = picked.groupBy(*g).agg(F.avg(F.col("_v").cast("double")).alias(out))
    return medians.select(*(F.col("_group")[c].alias(c) for c in group_cols), out)
