"""End-to-end jobs. Each takes ``(spark, source_dir)`` and returns a DataFrame."""
