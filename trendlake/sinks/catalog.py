"""Catalog tables over file folders: registration, partitions, schema updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.sinks.files import write_parquet


def quote(name: str) -> str:
    """Backtick-quote a possibly qualified identifier."""
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    source: str = "parquet",
    schema: StructType | None = None,
    partition_by: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Register a folder as a catalog table, replacing an older entry.

    Without ``schema`` the columns are inferred from the files. Partition
    columns are declared with their types, since a folder name such as
    ``category_id=24`` would otherwise read back as a 32-bit integer. A
    partitioned table shows no rows until its folders are registered, so
    they are discovered right away.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    if not partition_by:
        if schema is None:
            spark.catalog.createTable(table, path=path, source=source, **options)
        else:
            spark.catalog.createTable(table, path=path, source=source, schema=schema, **options)
        return spark.table(table)
    if schema is None:
        schema = spark.read.format(source).options(**options).load(path).schema
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(quote(c) for c in partition_by)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE {quote(table)} ({cols}) USING {source} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"PARTITIONED BY ({parts}) LOCATION '{path}'"
    )
    if partition_by:
        discover_partitions(spark, table)
    else:
        spark.catalog.refreshTable(table)
    return spark.table(table)


def discover_partitions(spark: SparkSession, table: str) -> None:
    """Register ``key=value`` folders added under the table's location."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def empty_partition(spark: SparkSession, table: str, values: dict[str, object]) -> None:
    """Leave the partition that ``values`` name in full without rows.

    A dynamic overwrite only replaces partitions that get new rows; this one
    replaces the partition's files by none.
    """
    fields = spark.table(table).schema.fields
    none = spark.createDataFrame([], StructType([f for f in fields if f.name not in values]))
    spec = ", ".join(f"{quote(name)} = :{name}" for name in values)
    spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION ({spec}) SELECT * FROM {{none}}", args=values, none=none)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def add_new_columns(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Widen ``table`` with the columns of ``df`` it lacks.

    A column present on both sides with another type is an error: that is
    a rewrite, not an update. Returns ``df`` with the table's missing
    columns added as nulls, in table order followed by the new columns.
    """
    current = spark.table(table).schema
    have = {f.name: f.dataType for f in current.fields}
    changed = [f.name for f in df.schema.fields if f.name in have and have[f.name] != f.dataType]
    if changed:
        raise TypeError(f"column types differ from {table}: {changed}; retype by rewriting the table")
    new = [f for f in df.schema.fields if f.name not in have]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({cols})")
    order = [f.name for f in current.fields] + [f.name for f in new]
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(have[c]).alias(c) for c in order])


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    partition_by: list[str],
    mode: str = "overwrite",
) -> DataFrame:
    """Write Snappy Parquet by ``partition_by`` and create or update ``table``.

    On an existing table new columns are added to its schema first, then
    the files are written and the new partition folders registered.
    """
    exists = table_exists(spark, table)
    if exists and mode != "overwrite":
        df = add_new_columns(spark, table, df)
    write_parquet(df, path, mode=mode, partition_by=partition_by)
    if not exists or mode == "overwrite":
        return register_table(spark, table, path, schema=df.schema, partition_by=partition_by)
    if partition_by:
        discover_partitions(spark, table)
    else:
        spark.catalog.refreshTable(table)
    return spark.table(table)
