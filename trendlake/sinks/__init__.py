"""Writers: Parquet and CSV outputs, compaction, and catalog tables."""
