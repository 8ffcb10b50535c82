"""Batch jobs. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output also take an `out_dir`, which defaults to a new subdirectory of the shared directory.
"""
