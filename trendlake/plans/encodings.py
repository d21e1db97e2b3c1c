"""Cleansing the statistics of regions whose files have text encodings of their own."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.pipelines import Lake, run_cleansing
from trendlake.sources.landing import read_statistics_tree

# Regions whose files aren't in UTF-8, with Java's names of their encodings:
# Shift_JIS for Japanese, code page 949 with all Hangul syllables for Korean.
REGION_ENCODINGS = {"jp": "Shift_JIS", "kr": "x-windows-949"}

_JAVA_CHARSETS = "spark.sql.legacy.javaCharsets"


@contextmanager
def java_charsets(spark: SparkSession) -> Iterator[None]:
    """Let CSV files be read and written in any encoding that Java knows, for as long as the block runs."""
    before = spark.conf.get(_JAVA_CHARSETS)
    spark.conf.set(_JAVA_CHARSETS, "true")
    try:
        yield
    finally:
        spark.conf.set(_JAVA_CHARSETS, before)


def read_encoded_tree(spark: SparkSession, root: str, encodings: dict[str, str] | None = None) -> DataFrame:
    """A landed CSV tree as text, each region's folder read in its own encoding, all others in UTF-8.

    Bytes are decoded before quotes, commas and line ends are looked for, so a
    character whose second byte is that of a backslash or quote does no harm.
    Use it, and run what reads it, within ``java_charsets``.
    """
    encodings = REGION_ENCODINGS if encodings is None else encodings
    others = read_statistics_tree(spark, root).where(~F.col("region").isin(*encodings))
    own = [read_statistics_tree(spark, root, [region], encoding) for region, encoding in encodings.items()]
    return reduce(DataFrame.unionByName, own, others)


def cleanse_encoded_tree(spark: SparkSession, root: str, lake: Lake, encodings: dict[str, str] | None = None) -> DataFrame:
    """Type the statistics of every region of a landed CSV tree and store them by region.

    The table is replaced, so a rerun never repeats rows.
    """
    with java_charsets(spark):
        return run_cleansing(spark, read_encoded_tree(spark, root, encodings), lake, regions=None, mode="overwrite")
