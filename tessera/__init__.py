"""tessera: social-graph and rating analytics written on the Spark DataFrame API.

Sub-packages:

- ``functions``: column expressions (id-list parsing, birth dates, list formatting, vector maths).
- ``operators``: DataFrame-in, DataFrame-out building blocks and algorithms.
- ``sources``: readers and writers for the delimited text formats and the Parquet tables.
- ``plans``: the jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs over rating events.
"""

__version__ = "0.1.0"
