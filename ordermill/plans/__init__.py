"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory either contains the shop's tables as ``<name>.parquet`` or is a warehouse root.
It is never modified: queries that write use a new warehouse under ``spark.checkpoint.dir`` and
return the data they wrote.
"""
