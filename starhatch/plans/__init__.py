"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, the data lake directory; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
