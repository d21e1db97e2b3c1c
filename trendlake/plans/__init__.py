"""Jobs and queries. Each query takes ``(spark, folder)``, where ``folder``
holds the raw-zone tables, and returns a DataFrame."""
