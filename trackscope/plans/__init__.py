"""The named jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame,
where ``tables_dir`` holds the input tables as ``<name>.parquet``."""
