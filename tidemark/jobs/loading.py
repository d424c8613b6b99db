"""Loading jobs: scan, validate, de-duplicate and append landed archive files.

Jobs that write use a fresh store folder under the session's shared checkpoint
folder, layered over the raw events and manifest of the given warehouse folder,
which are never modified.  Each returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import reason_group
from tidemark.functions.filenames import calendar_size, file_calendar, is_hourly_name
from tidemark.operators import manifest as M
from tidemark.operators.archive import (
    EVENT_COLUMNS,
    accepted_events,
    classify_lines,
    rejected_lines,
    scan_archive,
)
from tidemark.operators.loader import load_files
from tidemark.session import new_run_dir
from tidemark.sources.landing import Landing, landing_from_files, landing_from_tables, lines_table
from tidemark.sources.store import EventStore, store_over_folder
from tidemark.sources.tables import read_table

# The default window of the hourly load, both days inclusive.
WINDOW_START, WINDOW_END = "2024-01-08", "2024-01-10"
# The three sample hours the one-off seed loads, in this order.
SEED_FILES = ["2024-01-08-0.json.gz", "2024-01-08-1.json.gz", "2024-01-08-2.json.gz"]

RAW_COLUMNS = EVENT_COLUMNS + ["source_file"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines_table(spark, folder)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed non-blank lines of every landed hourly file that holds only valid UTF-8."""
    return scan_archive(_lines(spark, folder)).select("file_name", "line_no", "text")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(scan_archive(_lines(spark, folder)))


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted archive lines as typed raw-event rows with their position."""
    return accepted_events(_classified(spark, folder)).select(*RAW_COLUMNS, "line_no")


def scrub_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted line's cleaned payload (U+0000 removed, falsy payloads as ``{}``)."""
    return accepted_events(_classified(spark, folder)).select("source_file", "line_no", "payload")


def reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every line that cannot be loaded, with a reason; returns the quarantine table."""
    store = EventStore(spark, new_run_dir(spark, "quarantine"))
    store.bootstrap()
    store.append_rejected(rejected_lines(_classified(spark, folder)).withColumn("run_at", F.current_timestamp().cast("timestamp_ntz")))
    return store.rejected().drop("run_at")


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per hourly file and reason, for triaging damaged archives."""
    return (
        rejected_lines(_classified(spark, folder))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _store(spark: SparkSession, folder: str, label: str) -> EventStore:
    return store_over_folder(spark, new_run_dir(spark, label), folder)


def _all_line_files(landing: Landing) -> Landing:
    """A landing whose listing is every file that has lines (the lines table is the archive)."""
    names = landing.lines.select("file_name").distinct()
    return Landing(names.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")), landing.lines)


def dedup_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every accepted line whose id is new, first occurrence winning; return the appended rows."""
    store = _store(spark, folder, "dedup-append")
    landing = _all_line_files(landing_from_tables(spark, folder))
    targets = landing.listing.select("file_name")
    load_files(store, landing, targets, record_manifest=False)
    return store.own_raw()


def load_file_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed hourly file whatever the manifest says; each completes or fails alone."""
    store = _store(spark, folder, "isolation")
    landing = landing_from_tables(spark, folder)
    targets = landing.listing.select("file_name")
    result = load_files(store, landing, targets, record_manifest=False)
    return result.select(
        "file_name",
        F.when(F.col("succeeded"), F.lit(M.STATUS_COMPLETED)).otherwise(F.lit(M.STATUS_FAILED)).alias("status"),
        F.col("accepted").alias("row_count"),
    )


def run_window_load(store: EventStore, landing: Landing, start: str, end: str, **kwargs) -> DataFrame:
    """The hourly incremental load: every pending calendar file of the window.

    Pending means not marked completed; files that never landed are reported as
    failed and get no manifest entry, so a later run retries them.
    """
    spark = store.spark
    store.bootstrap()
    pending = M.pending_files(spark, store.manifest(), start, end)
    return load_files(store, landing, pending.select("file_name"), **kwargs)


def window_outcome(result: DataFrame) -> DataFrame:
    return result.select("file_name", "succeeded", "accepted", "rejected", "inserted").orderBy("file_name")


def load_archive_window(
    spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Load the window's pending landed files; one outcome row per pending file."""
    store = _store(spark, folder, "window-load")
    return window_outcome(run_window_load(store, landing_from_tables(spark, folder), start, end))


def manifest_upsert(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """The manifest after loading the window's pending files."""
    store = _store(spark, folder, "manifest-upsert")
    run_window_load(store, landing_from_tables(spark, folder), start, end)
    return store.manifest()


def load_landing_folder(store: EventStore, landing_dir: str) -> DataFrame:
    """Load every hourly gzip file of a landing folder that the manifest does not mark completed."""
    store.bootstrap()
    landing = landing_from_files(store.spark, landing_dir)
    hourly = landing.listing.select("file_name").where(is_hourly_name(F.col("file_name")))
    return load_files(store, landing, hourly.join(M.completed_files(store.manifest()), "file_name", "left_anti"))


def quarantine_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per hourly load run and reason, to spot a source that starts sending damaged files.

    Loads all files that are still open in one pass; each belongs to the first full hour
    at or after its landing, when the scheduled run would have met it.
    """
    store = _store(spark, folder, "quarantine-runs")
    landing = landing_from_tables(spark, folder)
    hour = F.date_trunc("hour", F.col("landed_at") + F.expr("INTERVAL '3599.999999' SECOND")).cast("timestamp_ntz")
    hourly = landing.listing.where(is_hourly_name(F.col("file_name"))).select("file_name", hour.alias("run_at"))
    load_files(store, landing, hourly.join(M.completed_files(read_table(spark, folder, "ingestion_manifest")), "file_name", "left_anti"))
    return store.rejected().groupBy("run_at", reason_group(F.col("reason")).alias("reason")).agg(F.count("*").alias("lines"))


def load_tallies(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """One summary row of a windowed load: files by state and lines accepted and skipped."""
    store = _store(spark, folder, "tallies")
    manifest_before = read_table(spark, folder, "ingestion_manifest")
    calendar = file_calendar(spark, start, end)
    completed_before = M.completed_files(manifest_before).join(calendar, "file_name", "left_semi")
    result = run_window_load(store, landing_from_tables(spark, folder), start, end)
    ok = F.col("succeeded")
    summary = result.agg(
        F.count(F.lit(1)).alias("files_pending"),
        F.count_if(ok).alias("files_succeeded"),
        F.count_if(~ok).alias("files_failed"),
        F.coalesce(F.sum(F.when(ok, F.col("accepted"))), F.lit(0)).cast("long").alias("lines_accepted"),
        F.coalesce(F.sum(F.when(ok, F.col("rejected"))), F.lit(0)).cast("long").alias("lines_skipped"),
    )
    before = completed_before.agg(F.count(F.lit(1))).scalar()
    return summary.select(
        F.lit(calendar_size(start, end)).cast("long").alias("files_total"),
        before.alias("files_completed_before"),
        "files_pending",
        "files_succeeded",
        "files_failed",
        "lines_accepted",
        "lines_skipped",
    )


def run_seed(store: EventStore, landing: Landing, files: list[str] = SEED_FILES) -> DataFrame:
    """The one-off seed: a fixed list of files, first id winning by list order.

    Files the manifest marks completed are skipped and get no outcome row.
    """
    spark = store.spark
    store.bootstrap()
    listed = spark.createDataFrame([(name, i) for i, name in enumerate(files)], "file_name string, arrival long")
    todo = listed.join(M.completed_files(store.manifest()), "file_name", "left_anti")
    return load_files(store, landing, todo, order=["arrival", "file_hour", "line_no"])


def seed_sample_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three sample hours in order through the file loader."""
    store = _store(spark, folder, "seed")
    return window_outcome(run_seed(store, landing_from_tables(spark, folder)))


def reload_file(spark: SparkSession, folder: str, file_name: str = "2024-01-08-0.json.gz") -> DataFrame:
    """Clear one file's manifest entry and load it again; returns the events it appended."""
    store = _store(spark, folder, "reload")
    store.bootstrap()
    one = spark.createDataFrame([(file_name,)], "filename string")
    store.append_manifest(M.tombstones(one, store.next_manifest_seq()))
    load_files(store, landing_from_tables(spark, folder), one.select(F.col("filename").alias("file_name")))
    return store.own_raw()


def pending_files(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Calendar files of the window that the manifest does not mark completed."""
    manifest = read_table(spark, folder, "ingestion_manifest")
    return M.pending_files(spark, manifest, start, end).orderBy("file_hour")
