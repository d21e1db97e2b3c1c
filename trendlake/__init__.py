"""trendlake: a Spark lake for trending-video statistics.

Raw per-region CSV statistics and nested JSON category documents are turned
into typed, partitioned Parquet tables in the Spark catalog, joined into an
analytics table, and summarised into dashboard reports. Every job is a
DataFrame plan; nothing passes table rows through the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
