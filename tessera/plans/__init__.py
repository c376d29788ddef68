"""Jobs. Each takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame.

``data_dir`` holds the Parquet tables (``<name>.parquet``). Jobs that must leave durable output
write it below ``out_dir``, or below a new folder under the session's shared checkpoint folder.
"""
