"""Audits of the landing area, the manifest and the raw store.

All of them work on per-file tables (one row per hourly file, 24 per day) or on
single aggregations of the line and event tables, so nothing larger than the
file list is ever joined without a shuffle on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.filenames import file_calendar, file_hour
from tidemark.operators import checks as C
from tidemark.operators import dedup
from tidemark.operators import manifest as M
from tidemark.operators.archive import accepted_events, classify_lines, file_line_stats, scan_archive
from tidemark.sources.landing import lines_table
from tidemark.sources.tables import read_table

WINDOW_START, WINDOW_END = "2024-01-08", "2024-01-10"

# An hourly file name in SQL: date, dash, hour 0-23 without padding, on a real date.
HOURLY_NAME_SQL = (
    "regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}-(0|[1-9]|1[0-9]|2[0-3])\\.json\\.gz$') "
    "AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL"
)
# The hour a file name stands for, in SQL.
FILE_HOUR_SQL = (
    "strptime(substr({c}, 1, 10), '%Y-%m-%d') + "
    "to_hours(CAST(regexp_extract({c}, '-(\\d+)\\.json\\.gz$', 1) AS INTEGER))"
)
# The calendar of the window 2024-01-08 to 2024-01-10 in SQL (72 names).
CALENDAR_SQL = """calendar AS (
    SELECT strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name, h AS file_hour
    FROM generate_series(TIMESTAMP '2024-01-08 00:00:00', TIMESTAMP '2024-01-10 23:00:00', INTERVAL 1 HOUR) t(h)
)"""


def _hourly(df: DataFrame, col: str) -> DataFrame:
    return df.where(file_hour(F.col(col)).isNotNull())


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file name known to the landing listing or the manifest: landed,
    manifest status and rows stored from it."""
    landed = read_table(spark, folder, "landed_files").select("file_name").distinct()
    manifest = read_table(spark, folder, "ingestion_manifest")
    names = _hourly(landed.unionByName(manifest.select(F.col("filename").alias("file_name"))).distinct(), "file_name")
    stored = C.rows_per_file(read_table(spark, folder, "raw_events")).withColumnRenamed("source_file", "file_name")
    return (
        names.join(landed.withColumn("landed", F.lit(True)), "file_name", "left")
        .join(manifest.select(F.col("filename").alias("file_name"), "status"), "file_name", "left")
        .join(stored, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("landed", F.lit(False)).alias("landed"),
            "status",
            F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        )
    )


LANDING_RECONCILIATION_SQL = f"""
WITH names AS (SELECT file_name FROM landed_files UNION SELECT filename FROM ingestion_manifest),
stored AS (SELECT source_file, count(*) AS n FROM raw_events GROUP BY source_file)
SELECT n.file_name,
       n.file_name IN (SELECT file_name FROM landed_files) AS landed,
       m.status,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stored_rows
FROM names n
LEFT JOIN ingestion_manifest m ON m.filename = n.file_name
LEFT JOIN stored s ON s.source_file = n.file_name
WHERE {HOURLY_NAME_SQL.format(c="n.file_name")}
"""


def missing_landed_files(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Calendar files of the window that have not landed, with their manifest status."""
    calendar = file_calendar(spark, start, end)
    landed = read_table(spark, folder, "landed_files").select("file_name")
    manifest = read_table(spark, folder, "ingestion_manifest").select(F.col("filename").alias("file_name"), "status")
    return calendar.join(landed, "file_name", "left_anti").join(manifest, "file_name", "left").select("file_name", "status")


MISSING_LANDED_FILES_SQL = f"""
WITH {CALENDAR_SQL}
SELECT c.file_name, m.status FROM calendar c LEFT JOIN ingestion_manifest m ON m.filename = c.file_name
WHERE c.file_name NOT IN (SELECT file_name FROM landed_files)
"""

PENDING_FILES_SQL = f"""
WITH {CALENDAR_SQL}
SELECT file_name, file_hour FROM calendar
WHERE file_name NOT IN (SELECT filename FROM ingestion_manifest WHERE status = 'completed')
ORDER BY file_hour
"""


def recovery_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly files needing an operator: failed, interrupted, completed with no stored
    rows although rows were counted, or landed but never attempted."""
    landed = read_table(spark, folder, "landed_files").select("file_name").distinct().withColumn("landed", F.lit(True))
    manifest = read_table(spark, folder, "ingestion_manifest").select(
        F.col("filename").alias("file_name"), "status", "row_count", "error_message", F.lit(True).alias("in_manifest")
    )
    stored = C.rows_per_file(read_table(spark, folder, "raw_events")).withColumnRenamed("source_file", "file_name")
    files = _hourly(
        manifest.join(landed, "file_name", "full").join(stored, "file_name", "left"), "file_name"
    )
    reason = (
        F.when(F.col("status") == M.STATUS_FAILED, F.lit("failed"))
        .when(F.col("status") == M.STATUS_IN_PROGRESS, F.lit("interrupted"))
        .when(
            (F.col("status") == M.STATUS_COMPLETED) & (F.col("row_count") > 0) & F.col("stored_rows").isNull(),
            F.lit("completed_without_rows"),
        )
        .when(F.col("landed") & F.col("in_manifest").isNull(), F.lit("not_attempted"))
    )
    out = files.select(
        "file_name",
        reason.alias("reason"),
        F.when(F.col("status").isin(M.STATUS_FAILED, M.STATUS_IN_PROGRESS), F.col("error_message")).alias("error_message"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )
    return out.where(F.col("reason").isNotNull())


RECOVERY_WORKLIST_SQL = f"""
WITH stored AS (SELECT source_file, count(*) AS n FROM raw_events GROUP BY source_file),
names AS (SELECT file_name FROM landed_files UNION SELECT filename FROM ingestion_manifest),
f AS (
    SELECT n.file_name, m.status, m.row_count, m.error_message, m.filename IS NOT NULL AS in_manifest,
           n.file_name IN (SELECT file_name FROM landed_files) AS landed, s.n AS stored_rows
    FROM names n LEFT JOIN ingestion_manifest m ON m.filename = n.file_name
    LEFT JOIN stored s ON s.source_file = n.file_name
    WHERE {HOURLY_NAME_SQL.format(c="n.file_name")}
),
r AS (
    SELECT file_name,
           CASE WHEN status = 'failed' THEN 'failed'
                WHEN status = 'in_progress' THEN 'interrupted'
                WHEN status = 'completed' AND row_count > 0 AND stored_rows IS NULL THEN 'completed_without_rows'
                WHEN landed AND NOT in_manifest THEN 'not_attempted' END AS reason,
           CASE WHEN status IN ('failed', 'in_progress') THEN error_message END AS error_message,
           landed
    FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def late_events_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored source file: rows before, after and without a time, against the file's hour."""
    raw = read_table(spark, folder, "raw_events")
    per_file = raw.select("source_file", "created_at").withColumn("file_hour", file_hour(F.col("source_file")))
    end = F.col("file_hour") + F.expr("INTERVAL 1 HOUR")
    return per_file.groupBy("source_file", "file_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("created_at") < F.col("file_hour")).alias("before_hour"),
        F.count_if(F.col("created_at") >= end).alias("after_hour"),
        F.count_if(F.col("created_at").isNull()).alias("no_time"),
    )


LATE_EVENTS_BY_FILE_SQL = f"""
SELECT source_file, {FILE_HOUR_SQL.format(c="source_file")} AS file_hour, count(*) AS rows,
       count(*) FILTER (WHERE created_at < {FILE_HOUR_SQL.format(c="source_file")}) AS before_hour,
       count(*) FILTER (WHERE created_at >= {FILE_HOUR_SQL.format(c="source_file")} + INTERVAL 1 HOUR) AS after_hour,
       count(*) FILTER (WHERE created_at IS NULL) AS no_time
FROM raw_events GROUP BY source_file
"""


def _accepted_resolved(spark: SparkSession, folder: str):
    lines = lines_table(spark, folder)
    stats = file_line_stats(lines)
    accepted = accepted_events(classify_lines(scan_archive(lines, stats)))
    resolved = dedup.resolve(accepted, read_table(spark, folder, "raw_events"), ["file_hour", "line_no"])
    return stats, accepted, resolved


def file_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file of the archive that does not fail: how its lines split into
    blank, accepted and rejected, and how many accepted ids repeat or are stored."""
    stats, accepted, resolved = _accepted_resolved(spark, folder)
    per_file = accepted.groupBy(F.col("source_file")).agg(F.count(F.lit(1)).alias("accepted"))
    winners = resolved.groupBy(F.col("winner_file").alias("source_file")).agg(F.count(F.lit(1)).alias("winners"))
    stored = dedup.stored_lines_per_file(accepted, resolved)
    counts = per_file.join(winners, "source_file", "left").join(stored, "source_file", "left")
    good = stats.where("valid").withColumnRenamed("file_name", "source_file")
    accepted_n = F.coalesce("accepted", F.lit(0))
    return good.join(counts, "source_file", "left").select(
        F.col("source_file").alias("file_name"),
        F.col("blank").cast("long").alias("blank"),
        accepted_n.cast("long").alias("accepted"),
        (F.col("lines") - F.col("blank") - accepted_n).cast("long").alias("rejected"),
        (accepted_n - F.coalesce("winners", F.lit(0))).cast("long").alias("repeated_in_load"),
        F.coalesce("already_stored", F.lit(0)).cast("long").alias("already_stored"),
    )


def duplicate_id_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """For each id accepted on several lines or already stored: which line wins."""
    _, _, resolved = _accepted_resolved(spark, folder)
    return resolved.where((F.col("lines") > 1) | F.col("already_stored")).select(
        "id",
        "lines",
        "already_stored",
        F.when(~F.col("already_stored"), F.col("winner_file")).alias("winner_file"),
        F.when(~F.col("already_stored"), F.col("winner_line_no")).alias("winner_line_no"),
    )
