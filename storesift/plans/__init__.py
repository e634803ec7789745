"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write their result also take `output_dir`. If it is omitted, they write to a new
directory under `spark.checkpoint.dir`.
"""
