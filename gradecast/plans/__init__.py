"""Batch jobs. Each takes a SparkSession and a source directory and returns a DataFrame.

Jobs that write datasets also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
