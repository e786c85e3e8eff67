"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Additional parameters are keyword arguments with defaults. Jobs that write tables store them under `output` or, if
it is not set, in a new directory under the session's spark.checkpoint.dir.
"""
