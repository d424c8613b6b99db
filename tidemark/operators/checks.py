"""Load checks over the raw store and the manifest.

Each check is one aggregation (partial on every executor, then final), joined at
most to the manifest, which has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.manifest import STATUS_COMPLETED


def row_count(raw: DataFrame) -> DataFrame:
    """Total rows of the raw store, repeats and rows with null fields included."""
    return raw.agg(F.count(F.lit(1)).alias("count"))


def completed_files(manifest: DataFrame) -> DataFrame:
    """Manifest entries whose status is exactly ``completed``, as stored."""
    return manifest.where(F.col("status") == STATUS_COMPLETED)


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids held by two or more stored rows; a healthy store returns none."""
    return raw.groupBy("id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def event_types(raw: DataFrame) -> DataFrame:
    """Number of distinct non-null event types."""
    return raw.agg(F.count_distinct("event_type").alias("count"))


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Stored rows per source file (one row per file)."""
    return raw.groupBy("source_file").agg(F.count("id").alias("stored_rows"))


def manifest_counts(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Each manifest entry's recorded row count against the rows stored from its file.

    ``matches_count`` is a plain comparison, so it is null when the manifest has no
    count (failed or interrupted files).
    """
    per_file = rows_per_file(raw).withColumnRenamed("source_file", "filename")
    joined = manifest.select("filename", "row_count").join(per_file, "filename", "left")
    actual = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    return joined.select(
        "filename",
        F.col("row_count").alias("manifest_row_count"),
        actual.alias("actual_count"),
        (F.col("row_count") == actual).alias("matches_count"),
    )


def health_report(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """The five post-load checks as one value each."""
    raw_stats = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("event_type").alias("event_types")
    )
    dup = duplicate_ids(raw).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    man = manifest_counts(manifest, raw).agg(
        F.count_if(F.coalesce(~F.col("matches_count"), F.lit(True))).alias("manifest_mismatches")
    )
    done = completed_files(manifest).agg(F.count(F.lit(1)).alias("completed_files"))
    values = raw_stats.select(
        "raw_rows",
        done.scalar().alias("completed_files"),
        dup.scalar().alias("duplicate_ids"),
        "event_types",
        man.scalar().alias("manifest_mismatches"),
    )
    names = ["raw_rows", "completed_files", "duplicate_ids", "event_types", "manifest_mismatches"]
    stacked = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return values.selectExpr(f"stack({len(names)}, {stacked}) as (check_name, value)")
