"""The file loader: load a set of landed hourly files, each all or nothing, together.

All target files go through the same few Spark jobs (one scan, one classification,
one append), never one job per file.

For every target file the loader decides one outcome.  A file that never landed
is failed and gets no manifest entry.  A landed file holding invalid UTF-8 fails
whole: none of its lines is accepted, rejected or stored, and the manifest marks
it failed.  Any other landed file completes: its bad lines are quarantined with a
reason, its accepted lines are appended first-id-wins, and the manifest records
its accepted-line count (repeated ids included).

Order of writes: ``in_progress`` entries, then the raw rows, then the final
manifest entries.  A stop anywhere leaves the file pending; its replay finds its
rows already stored, adds nothing and completes it with the full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.filenames import file_hour
from tidemark.operators import dedup
from tidemark.operators import manifest as M
from tidemark.operators.archive import EVENT_COLUMNS, classify_lines, file_line_stats, scan_archive
from tidemark.sources.landing import Landing
from tidemark.sources.store import EventStore
from tidemark.sources.versions import together

INVALID_UTF8_MESSAGE = "file holds bytes that are not valid UTF-8"


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after writing rows (used to rehearse recovery)."""


def _targets_with_hour(targets: DataFrame) -> DataFrame:
    cols = ["file_name"] + [c for c in ("arrival", "run_at") if c in targets.columns]
    return targets.select(*cols).withColumn("file_hour", file_hour(F.col("file_name"))).where(
        F.col("file_hour").isNotNull()
    )


def stage_lines(store: EventStore, landing: Landing, targets: DataFrame, order: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classify the lines of the landed target files and pick each id's winner.

    ``targets`` has one row per file (``file_name`` and optional ``arrival``), at most
    24 a day of the load's window; their names reach the scan of the lines as a
    filter, so other files are not read.  The classified lines are written once (every line is parsed exactly once, however
    many results read it), then the winner of every accepted id is computed from
    them and written as a narrow table.
    Returns ``(files, classified, winners)``.
    """
    t = _targets_with_hour(targets)
    listed = landing.listing.select("file_name").distinct().withColumn("landed", F.lit(True))
    files = t.join(listed, "file_name", "left").withColumn("landed", F.coalesce("landed", F.lit(False)))

    landed_names = [r.file_name for r in files.where("landed").select("file_name").collect()]
    lines = landing.lines_of(landed_names)
    stats = store.write_staging(file_line_stats(lines), "file-stats")
    classified = classify_lines(scan_archive(lines, stats))
    if "arrival" in t.columns:
        classified = classified.join(F.broadcast(t.select("file_name", "arrival")), "file_name")
    staged = store.write_staging(
        classified.select(
            F.col("file_name").alias("source_file"),
            "line_no",
            "file_hour",
            *(["arrival"] if "arrival" in t.columns else []),
            *EVENT_COLUMNS,
            F.when(F.col("reject_reason").isNotNull(), F.col("text")).alias("text"),
            F.col("reject_reason").alias("reason"),
        ),
        "lines",
    )
    accepted = staged.where(F.col("reason").isNull())
    firsts = store.write_staging(dedup.first_positions(accepted, order), "firsts")
    flagged = dedup.with_indexed_flag(firsts, store.ids) if store.ids else dedup.with_stored_flag(firsts, store.raw())
    winners = store.write_staging(flagged, "winners")

    files = files.join(F.broadcast(stats.select("file_name", "valid", "damage")), "file_name", "left").withColumn(
        "valid", F.coalesce("valid", F.lit(True))
    )
    return files, staged, winners


def new_events(staged: DataFrame, winners: DataFrame) -> DataFrame:
    """Accepted lines that win their id and whose id the store did not hold."""
    firsts = winners.where(~F.col("already_stored")).select(
        "id", F.col("winner_file").alias("source_file"), F.col("winner_line_no").alias("line_no")
    )
    return staged.where(F.col("reason").isNull()).join(firsts, ["id", "source_file", "line_no"], "left_semi")


def outcomes(files: DataFrame, staged: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per target file: landed, succeeded and its line counts (null when failed)."""
    counts = staged.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )
    inserted = winners.where(~F.col("already_stored")).groupBy(F.col("winner_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_inserted")
    )
    ok = F.col("landed") & F.col("valid")
    joined = files.join(counts, "file_name", "left").join(inserted, "file_name", "left")
    return joined.select(
        "file_name",
        "landed",
        "valid",
        "damage",
        ok.alias("succeeded"),
        *[
            F.when(ok, F.coalesce(F.col(f"n_{c}"), F.lit(0))).cast("long").alias(c)
            for c in ("accepted", "rejected", "inserted")
        ],
        *(["arrival"] if "arrival" in files.columns else []),
        "file_hour",
    )


def quarantine(store: EventStore, staged: DataFrame, targets: DataFrame, names: list[str]) -> None:
    """Keep the rejected lines that the quarantine does not hold yet, each with its load run."""
    rejected = staged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "text", "reason")
    held = store.rejected().where(F.col("source_file").isin(names)).select("source_file", "line_no")
    fresh = rejected.join(held, ["source_file", "line_no"], "left_anti")
    now = F.date_trunc("hour", F.current_timestamp()).cast("timestamp_ntz")
    if "run_at" in targets.columns:
        runs = targets.select(F.col("file_name").alias("source_file"), "run_at")
        store.append_rejected(fresh.join(F.broadcast(runs), "source_file").withColumn("run_at", F.coalesce("run_at", now)))
    else:
        store.append_rejected(fresh.withColumn("run_at", now))


def load_files(
    store: EventStore,
    landing: Landing,
    targets: DataFrame,
    *,
    order: list[str] | None = None,
    record_manifest: bool = True,
    stop_after_rows: bool = False,
    on_rows=None,
) -> DataFrame:
    """Load the target files into the store; return one outcome row per target file.

    Columns: ``file_name``, ``landed``, ``valid``, ``damage``, ``succeeded``, ``accepted``,
    ``rejected``, ``inserted`` (+ ``arrival``), ``file_hour``.

    Targets may say which scheduled run each file belongs to (``run_at``, otherwise the
    present hour), so that one call catches up with several runs.  A rejected line is
    quarantined once, under the run that met it first, however often its file is
    loaded again.  ``on_rows``, when
    given, receives all rows stored from the target files before the manifest marks
    them completed: a replay after a stop hands on the rows that the interrupted
    load had stored, and the receiver leaves out what it already has.
    """
    store.bootstrap()
    # Fix the target set once: it is derived from the manifest this load changes.
    targets = store.write_staging(targets, "targets")
    t = _targets_with_hour(targets)
    names = [r.file_name for r in t.select("file_name").collect()]
    seq = store.next_manifest_seq() if record_manifest else 0
    if record_manifest:
        listed = landing.listing.select("file_name").distinct()
        started = t.join(listed, "file_name", "left_semi").withColumnRenamed("file_name", "filename")
        store.append_manifest(M.entries(started, M.STATUS_IN_PROGRESS, seq))

    files, staged, winners = stage_lines(store, landing, targets, order)
    new_rows = new_events(staged, winners).select(*EVENT_COLUMNS, "source_file")
    together([lambda: store.append_raw(new_rows), lambda: quarantine(store, staged, t, names)])
    if stop_after_rows:
        raise LoadInterrupted("stopped after writing rows, before the manifest")

    result = store.write_staging(outcomes(files, staged, winners), "outcome")
    if on_rows is not None:
        on_rows(store.own_raw().where(F.col("source_file").isin(names)))
    if record_manifest:
        arrival = ["arrival"] if "arrival" in result.columns else []
        done = result.where("succeeded").select(F.col("file_name").alias("filename"), F.col("accepted").alias("row_count"), *arrival)
        bad = result.where(F.col("landed") & ~F.col("valid")).select(
            F.col("file_name").alias("filename"), F.coalesce("damage", F.lit(INVALID_UTF8_MESSAGE)).alias("error_message"), *arrival
        )
        store.append_manifest(M.entries(done, M.STATUS_COMPLETED, seq + 1).unionByName(M.entries(bad, M.STATUS_FAILED, seq + 1)))
    return result
