"""Batch jobs.

A job is a function `(spark, data_dir)` that reads landing tables and returns a DataFrame. Its logic lives
in DataFrame transformations in the same module, which can be reused with any other source. Jobs that write
take a `store_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
