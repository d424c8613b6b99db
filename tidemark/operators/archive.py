"""Scanning landed archive files and classifying their lines.

Input is a lines DataFrame with ``file_name``, ``line_no`` and ``line`` (bytes),
one row per physical line, as :mod:`tidemark.sources.landing` produces it from
gzip files or from a stored lines table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import classify, strip_text
from tidemark.functions.filenames import file_hour
from tidemark.sources.landing import DAMAGED

EVENT_COLUMNS = ["id", "event_type", "actor_login", "repo_name", "created_at", "payload"]


def hourly_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name is an hourly archive name, with ``file_hour``."""
    return lines.withColumn("file_hour", file_hour(F.col("file_name"))).where(F.col("file_hour").isNotNull())


def file_line_stats(lines: DataFrame) -> DataFrame:
    """One row per hourly file present in ``lines``: whether all its bytes are valid
    UTF-8 (``valid``), its line count, its blank-line count, and what is wrong with a
    file that could not be read whole (``damage``).

    A single aggregation with map-side partial aggregation, so a file holding a large
    share of all lines does not land in one task.  The result has one row per file,
    at most 24 per day of archive, which is what lets callers broadcast it.
    """
    decoded = F.col("line").cast("string")
    return (
        hourly_lines(lines)
        .groupBy("file_name", "file_hour")
        .agg(
            F.bool_and(F.is_valid_utf8(decoded)).alias("valid"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(strip_text(decoded) == "").alias("blank"),
            F.max(F.when(F.startswith("line", F.lit(DAMAGED)), F.expr(f"CAST(substring(line, {len(DAMAGED) + 1}) AS STRING)"))).alias("damage"),
        )
    )


def scan_archive(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Non-blank, trimmed lines of hourly files that hold only valid UTF-8.

    A file with any invalid byte sequence contributes no line at all: a file is
    loaded whole or not at all.  ``files`` may pass a precomputed
    :func:`file_line_stats`.  Columns: ``file_name``, ``file_hour``, ``line_no``, ``text``.
    """
    stats = files if files is not None else file_line_stats(lines)
    good = stats.where("valid").select("file_name")
    text = strip_text(F.col("line").cast("string"))
    return (
        hourly_lines(lines)
        .join(F.broadcast(good), "file_name", "left_semi")
        .select("file_name", "file_hour", "line_no", text.alias("text"))
        .where(F.col("text") != "")
    )


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Add the parsed envelope and ``reject_reason`` (null for an accepted line)."""
    return classify(scanned, "text")


def accepted_events(classified: DataFrame) -> DataFrame:
    """Accepted lines as raw-event rows with their position (``source_file``, ``line_no``)."""
    return classified.where(F.col("reject_reason").isNull()).select(
        *EVENT_COLUMNS,
        F.col("file_name").alias("source_file"),
        "line_no",
        "file_hour",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the trimmed text and a reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        F.col("file_name").alias("source_file"),
        "line_no",
        "text",
        F.col("reject_reason").alias("reason"),
    )
