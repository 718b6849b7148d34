"""End-to-end jobs. Each public job takes ``(spark, source_dir)`` and returns a DataFrame."""
