"""Predefined jobs. Each takes a SparkSession and a directory of tables and returns a DataFrame.

The input directory is never modified. Jobs that write tables, files or checkpoints put them in a
new directory under `spark.checkpoint.dir`.
"""
