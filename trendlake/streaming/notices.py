"""Resolving notifications to object paths as they arrive, without redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.notices import resolve_records
from trendlake.streaming.runs import MAX_FILE_AGE, run_available
from trendlake.streaming.state import first_per_key

NOTICE_SCHEMA = "notice_id bigint, received_at timestamp, payload string"

STREAM_COLUMNS = ["notice_id", "record_index", "bucket", "raw_key", "sequencer", "object_key", "uri", "event_time"]
_OUT_SCHEMA = (
    "bucket string, raw_key string, sequencer string, notice_id bigint, record_index int, object_key string, "
    "uri string, event_time timestamp, received_at timestamp"
)


def notice_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """New notifications, stored as Parquet batches under ``landing_root``."""
    return spark.readStream.schema(NOTICE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(landing_root)


def first_records(records: DataFrame) -> DataFrame:
    """Each (bucket, raw_key, sequencer) once: from its earliest received notice."""
    cols = ["bucket", "raw_key", "sequencer", "notice_id", "record_index", "object_key", "uri", "event_time", "received_at"]
    return first_per_key(records.select(*cols), ["bucket", "raw_key", "sequencer"], ["received_at", "notice_id", "record_index"], _OUT_SCHEMA)


def start_notice_stream(spark: SparkSession, landing_root: str, output: str, checkpoint: str) -> None:
    """Resolve notifications received since the last run, dropping redeliveries, then stop."""
    records = resolve_records(notice_stream(spark, landing_root), keep=["received_at"])
    run_available(first_records(records).select(*STREAM_COLUMNS), output, checkpoint)
