"""Runnable jobs: each takes a session and the folder holding the tables and returns a DataFrame.

The folder holds one Parquet file per table (``shipments.parquet``,
``history.parquet`` and so on). Jobs that write outputs put them in a new
folder under the session's ``spark.checkpoint.dir``.
"""
