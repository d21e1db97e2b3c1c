"""Writing DataFrames as partitioned files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Write modes: append, overwrite (replace everything under the path) and
# overwrite_partitions (replace only the partitions present in the data).
MODES = ("append", "overwrite", "overwrite_partitions")

# Default upper bound on rows in one output file.
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    w = df.write
    if mode == "overwrite_partitions":
        if not partition_by:
            raise ValueError("overwrite_partitions needs partition columns")
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    compression: str = "snappy",
) -> None:
    """Write Parquet under ``path``; ``overwrite_partitions`` keeps the
    partitions that the data does not touch."""
    w = _writer(df, mode, partition_by).option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def balanced_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Spread rows over writer tasks by the output partition columns.

    The rebalance hint lets adaptive execution split a hot partition value
    over several tasks and merge small ones, so one skewed folder never
    lands in a single task.
    """
    return df.hint("rebalance", *partition_by)


def _file_count(max_records: int) -> Column:
    """Files for the counted rows: one up to the cap, else with room for uneven groups."""
    rows = F.count(F.lit(1))
    filled = max(1, max_records - 5 * math.isqrt(max_records))
    return F.when(rows <= max_records, F.lit(1).cast("long")).otherwise(F.ceil(rows / F.lit(filled)))


def compacted_for_write(df: DataFrame, partition_by: list[str], max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Arrange rows so each output folder gets as few files as the cap allows.

    Rows are counted per folder first; a folder over the cap is split into
    groups by a hash of the whole row, and each group goes to one writer
    task. Groups are sized a little below the cap, since a hash fills them
    unevenly and a group over the cap would leave a scrap of a file. A small folder becomes one file, while a large
    folder is written by several tasks in parallel. The hash is
    deterministic, so a retried task rebuilds the same file.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    if not partition_by:
        # One folder: the file count is a scalar subquery over the row count.
        files = df.select(_file_count(max_records_per_file)).scalar()
        return df.repartition(F.pmod(row_hash, files))
    keys = [f"_key{i}" for i in range(len(partition_by))]
    counts = df.groupBy(*[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        _file_count(max_records_per_file).alias("_files")
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    keyed = df.join(F.broadcast(counts), cond, "inner").drop(*keys)
    grouped = keyed.withColumn("_file", F.pmod(row_hash, F.col("_files")))
    return grouped.repartition(*[F.col(c) for c in partition_by], F.col("_file")).drop("_files", "_file")


def write_compacted_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> None:
    """Snappy Parquet with one file per folder unless the row cap forces more."""
    write_parquet(
        compacted_for_write(df, partition_by or [], max_records_per_file),
        path,
        mode=mode,
        partition_by=partition_by or None,
        max_records_per_file=max_records_per_file,
    )


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """CSV with a header, doubled quotes and quoted multi-line values.

    Leading and trailing spaces are kept, and an empty string is written
    as ``""`` so it stays distinct from a missing value.
    """
    (
        _writer(df, mode, partition_by)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
