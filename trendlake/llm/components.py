"""Connected components of a graph given as links, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import new_run_dir


def _stored(df: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """``df`` written to and read from ``path``, with a digest of its rows."""
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return stored, tuple(stored.agg(F.count(F.lit(1)), digest).first())


def _hung_to_least(links: DataFrame, larger_side: bool) -> DataFrame:
    """Each vertex's neighbours linked to the least vertex next to it.

    With ``larger_side`` a vertex looks at all its neighbours and moves the
    larger ones; otherwise it looks at the smaller ones and moves them and
    itself. The two in turn keep components and end in stars.
    """
    if larger_side:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if larger_side:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The least vertex (``root``) reachable from each linked ``vertex``.

    Links may repeat, run either way or join a vertex to itself; those with a
    null end are ignored. Vertices without a link to another one do not
    appear. Each round's links are written below ``spark.checkpoint.dir``, so
    a lost executor never costs more than one round. A vertex with very many
    links only meets map-side combined minima and joins that adaptive
    execution can split.
    """
    run = new_run_dir(links.sparkSession, "components")
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now, digest = _stored(pairs.where("a > b").distinct(), f"{run}/0")
    step, before = 0, None
    while digest != before:
        step, before = step + 1, digest
        wide = _hung_to_least(now, larger_side=True)
        now, digest = _stored(_hung_to_least(wide, larger_side=False), f"{run}/{step}")
    roots = now.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(roots)
