"""Entry points that read the stored tables from one folder.

Every function here takes ``(spark, base_dir)`` where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame; parameters keep
their documented defaults. The operators they call take DataFrames and are
the reusable API."""
