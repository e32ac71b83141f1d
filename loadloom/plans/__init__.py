"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read the tables in ``data_dir`` and return their result.
Any output is written to a new scratch directory; the corresponding job function takes explicit
paths instead.
"""
