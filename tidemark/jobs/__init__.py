"""Runnable jobs over a warehouse folder: each takes ``(spark, folder, ...)``.

The folder holds the stored tables (``raw_events``, ``ingestion_manifest``,
``archive_lines``, ``landed_files``, ``sql_requests``).  Jobs that write keep their
output in a fresh folder under the session's shared checkpoint folder and never
modify the input tables.
"""
