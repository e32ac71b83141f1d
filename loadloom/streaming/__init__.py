"""Structured Streaming jobs.

Each ``start_*`` function starts a job and returns its query. With ``every=None`` the query processes
all available data and stops; with a trigger interval in seconds it runs as a service. Functions
taking ``(spark, data_dir)`` run a job to completion on the tables in ``data_dir`` and return its output.
"""
