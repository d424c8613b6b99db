"""Post-load checks of a warehouse folder: row count, completed files, duplicate
ids, event types and manifest reconciliation, separately and as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import checks as C
from tidemark.sources.tables import read_table


def _raw(spark, folder):
    return read_table(spark, folder, "raw_events")


def _manifest(spark, folder):
    return read_table(spark, folder, "ingestion_manifest")


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of the raw store."""
    return C.row_count(_raw(spark, folder))


CHECK_ROW_COUNT_SQL = "SELECT count(*) AS count FROM raw_events"


def check_completed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries of files that completed loading."""
    return C.completed_files(_manifest(spark, folder))


CHECK_COMPLETED_FILES_SQL = "SELECT * FROM ingestion_manifest WHERE status = 'completed'"


def check_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids stored more than once."""
    return C.duplicate_ids(_raw(spark, folder))


CHECK_DUPLICATE_IDS_SQL = "SELECT id, count(*) AS count FROM raw_events GROUP BY id HAVING count(*) > 1"


def check_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct event types stored."""
    return C.event_types(_raw(spark, folder))


CHECK_EVENT_TYPES_SQL = "SELECT count(DISTINCT event_type) AS count FROM raw_events"


def check_manifest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest row counts reconciled with the rows stored per file."""
    return C.manifest_counts(_manifest(spark, folder), _raw(spark, folder))


CHECK_MANIFEST_COUNTS_SQL = """
WITH stored AS (SELECT source_file, count(*) AS n FROM raw_events GROUP BY source_file),
counted AS (SELECT filename, row_count, coalesce(n, 0) AS n FROM ingestion_manifest LEFT JOIN stored ON source_file = filename)
SELECT filename, row_count AS manifest_row_count, n AS actual_count, row_count = n AS matches_count FROM counted
"""


def load_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five post-load checks, one value each."""
    return C.health_report(_manifest(spark, folder), _raw(spark, folder))


LOAD_HEALTH_REPORT_SQL = f"""
SELECT 'raw_rows' AS check_name, (SELECT count(*) FROM raw_events) AS value
UNION ALL SELECT 'completed_files', (SELECT count(*) FROM ingestion_manifest WHERE status = 'completed')
UNION ALL SELECT 'duplicate_ids', (SELECT count(*) FROM ({CHECK_DUPLICATE_IDS_SQL}))
UNION ALL SELECT 'event_types', (SELECT count(DISTINCT event_type) FROM raw_events)
UNION ALL SELECT 'manifest_mismatches',
    (SELECT count(*) FROM ({CHECK_MANIFEST_COUNTS_SQL}) WHERE matches_count IS NOT TRUE)
"""
