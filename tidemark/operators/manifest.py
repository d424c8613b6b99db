"""The file manifest: one state per hourly file, kept as an append-only log.

Parquet tables cannot update rows, so every change appends an entry with a
sequence number; a file's state is its newest entry.  An entry with a null status
is a tombstone that removes the file from the manifest.  The manifest holds one
row per file ever attempted (24 per day of archive), which keeps it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.filenames import file_calendar

STATUS_COMPLETED = "completed"
STATUS_FAILED = "failed"
STATUS_IN_PROGRESS = "in_progress"

MANIFEST_COLUMNS = ["filename", "status", "row_count", "loaded_at", "error_message"]


def as_log(manifest: DataFrame, seq: int | Column = 0) -> DataFrame:
    """A plain manifest table as log entries with sequence number ``seq``."""
    seq_col = seq if isinstance(seq, Column) else F.lit(seq)
    return manifest.select(*MANIFEST_COLUMNS, seq_col.cast("long").alias("seq"), F.lit(None).cast("long").alias("arrival"))


def latest(log: DataFrame) -> DataFrame:
    """Current manifest: the newest entry per file, tombstoned files left out.

    Two writers may give their entries the same number; a completed load then counts
    before any other entry, since its rows are stored.
    """
    w = Window.partitionBy("filename").orderBy(F.desc("seq"), F.desc(F.col("status").eqNullSafe(STATUS_COMPLETED)), F.desc("loaded_at"))
    newest = log.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return newest.where(F.col("status").isNotNull()).select(*log.drop("seq").columns)


def entries(files: DataFrame, status: str, seq: int) -> DataFrame:
    """Log entries giving ``status`` to every file of ``files`` (column ``filename``).

    ``files`` may carry ``row_count``, ``error_message`` and ``arrival``; ``loaded_at`` is the
    current time for completed files and null otherwise, as the manifest defines.
    """
    cols = set(files.columns)
    row_count = F.col("row_count").cast("long") if "row_count" in cols else F.lit(None).cast("long")
    error = F.col("error_message") if "error_message" in cols else F.lit(None).cast("string")
    loaded_at = (
        F.current_timestamp().cast("timestamp_ntz") if status == STATUS_COMPLETED else F.lit(None).cast("timestamp_ntz")
    )
    return files.select(
        "filename",
        F.lit(status).alias("status"),
        row_count.alias("row_count") if status == STATUS_COMPLETED else F.lit(None).cast("long").alias("row_count"),
        loaded_at.alias("loaded_at"),
        error.alias("error_message") if status == STATUS_FAILED else F.lit(None).cast("string").alias("error_message"),
        F.lit(seq).cast("long").alias("seq"),
        (F.col("arrival") if "arrival" in cols else F.lit(None)).cast("long").alias("arrival"),
    )


def tombstones(files: DataFrame, seq: int) -> DataFrame:
    """Log entries removing every file of ``files`` from the manifest."""
    return files.select(
        "filename",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(seq).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("arrival"),
    )


def completed_files(manifest: DataFrame) -> DataFrame:
    """Files whose status is exactly ``completed``; failed and interrupted ones are retried."""
    return manifest.where(F.col("status") == STATUS_COMPLETED).select(F.col("filename").alias("file_name"))


def pending_files(spark, manifest: DataFrame, start, end) -> DataFrame:
    """Calendar files of the window that the manifest does not mark completed.

    The calendar has 24 rows per day of the window, a bound known from the
    parameters, so it is the side that drives the anti-join; the completed set is
    reduced to the window's names first.
    Columns: ``file_name``, ``file_hour``.
    """
    calendar = file_calendar(spark, start, end)
    done = completed_files(manifest).join(F.broadcast(calendar.select("file_name")), "file_name", "left_semi")
    return calendar.join(done, "file_name", "left_anti")
