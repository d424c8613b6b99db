"""Jobs that keep a warehouse going: the whole load-to-answers cycle, staleness, repair, and callers' own queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metrics import hour_bucket
from tidemark.jobs.audit import recovery_worklist
from tidemark.jobs.loading import WINDOW_END, WINDOW_START, run_window_load
from tidemark.operators import manifest as M
from tidemark.operators import marts as MO
from tidemark.operators import star
from tidemark.operators.loader import load_files
from tidemark.plans import star_analytics as answers
from tidemark.plans.adhoc import check_sql, run_select_query
from tidemark.session import new_run_dir
from tidemark.sources.landing import landing_from_tables
from tidemark.sources.marts import MART_NAMES, Marts
from tidemark.sources.store import EventStore, store_over_folder

# Days that are loaded one by one before a compaction.
LOAD_DAYS = ("2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11")


def _warehouse(spark: SparkSession, folder: str, label: str) -> tuple[EventStore, Marts]:
    """A store over the given tables, and marts built from it."""
    root = new_run_dir(spark, label)
    store, marts = store_over_folder(spark, root, folder), Marts(spark, f"{root}/marts")
    store.bootstrap()
    MO.rebuild(marts, store.raw())
    return store, marts


def refresh_and_analyse(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """One cycle: load the pending files, bring the stored marts up to date, answer three analyses from them."""
    store, marts = _warehouse(spark, folder, "cycle")
    run_window_load(store, landing_from_tables(spark, folder), start, end)
    MO.extend(marts, store.own_raw())
    stored = marts.read_all()
    none = F.lit(None)
    totals = answers.top_repos_running_total(stored).select(
        F.lit("running_totals").alias("analysis"), F.col("repo_name").alias("name"), "hour_bucket",
        F.col("events_this_hour").alias("value"), "running_total", none.cast("decimal(5,2)").alias("merge_rate_pct"))
    tiers = answers.user_tiers(stored).select(
        F.lit("user_tiers"), "tier", none.cast("timestamp_ntz"), "user_count", none.cast("long"), none.cast("decimal(5,2)"))
    rates = answers.pr_merge_rate_top20(stored).select(
        F.lit("merge_rates"), "org_name", none.cast("timestamp_ntz"), "total_closed", none.cast("long"), "merge_rate_pct")
    return totals.union(tiers).union(rates)


def mart_freshness(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """How far the marts lag behind the raw store after a load that did not update them."""
    store, marts = _warehouse(spark, folder, "freshness")
    run_window_load(store, landing_from_tables(spark, folder), start, end)
    newest = store.raw().agg(F.max("created_at").alias("newest_event"))
    hour = marts.read("fact_events").agg(F.max("time_id").alias("h")).select(
        F.timestamp_seconds(F.col("h") * 3600).cast("timestamp_ntz").alias("newest_fact_hour"))
    behind = F.timestamp_diff("HOUR", F.col("newest_fact_hour"), hour_bucket(F.col("newest_event")))
    return newest.select("newest_event", hour.scalar().alias("newest_fact_hour")).withColumn("hours_behind", behind.cast("long"))


def repair_raw_store(store: EventStore) -> None:
    """Keep each distinct row of the raw store once; whoever reads the old rows can go on."""
    versions = store.tables.versions()
    raw = store.tables.read("raw_events", versions)
    distinct = raw.withColumn("digest", star.row_digest(raw)).dropDuplicates(["id", "digest"]).drop("digest")
    store.tables.replace({"raw_events": distinct}, versions)
    star.report_conflicts(store.raw())


def deduplicate_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the raw store after overlapping loads; rows before and after, and conflicting ids, per source file."""
    store = store_over_folder(spark, new_run_dir(spark, "repair"), folder)
    before = store.raw().groupBy("source_file").agg(F.count("*").alias("rows_before"))
    repair_raw_store(store)
    repaired = store.raw()
    after = repaired.groupBy("source_file").agg(F.count("*").alias("rows_after"))
    conflicts = repaired.select("source_file", "id").distinct().join(star.conflicting_ids(repaired), "id", "left_semi")
    counted = conflicts.groupBy("source_file").agg(F.count("*").alias("conflicting_ids"))
    return before.join(after, "source_file").join(counted, "source_file", "left").select(
        "source_file", "rows_before", "rows_after", F.coalesce("conflicting_ids", F.lit(0)).cast("long").alias("conflicting_ids"))


def compact_store(spark: SparkSession, folder: str, days: tuple[str, ...] = LOAD_DAYS) -> DataFrame:
    """Merge the small files that daily loads and mart refreshes leave; rows and data files of every table."""
    store, marts = _warehouse(spark, folder, "compaction")
    landing = landing_from_tables(spark, folder)
    for day in days:
        run_window_load(store, landing, day, day, on_rows=lambda rows: MO.extend(marts, rows))
    files = store.tables.compact(["raw_events"]) | marts.compact(MART_NAMES)
    counted = spark.createDataFrame([(name, *n) for name, n in files.items()], "table_name string, files_before long, files_after long")
    rows = marts.counts().union(store.raw().agg(F.count("*").alias("n")).select(F.lit("raw_events"), "n"))
    return rows.join(F.broadcast(counted), "table_name")


def recover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file of the recovery worklist again; what became of each, and what it added."""
    store = store_over_folder(spark, new_run_dir(spark, "recovery"), folder)
    store.bootstrap()
    worklist = store.write_staging(recovery_worklist(spark, folder), "worklist")
    landed = worklist.where("landed").select("file_name")
    store.append_manifest(M.tombstones(landed.withColumnRenamed("file_name", "filename"), store.next_manifest_seq()))
    result = load_files(store, landing_from_tables(spark, folder), landed)
    outcome = F.when(~F.col("w.landed"), F.lit("not_landed")).when(F.col("succeeded"), F.lit("loaded")).otherwise(F.lit("failed"))
    return worklist.alias("w").join(result.drop("landed"), "file_name", "left").select(
        "file_name", "reason", outcome.alias("outcome"), "accepted", "inserted")


BUSIEST_USERS = """WITH b AS (SELECT user_id, COUNT(*) AS events FROM fact_events GROUP BY user_id)
SELECT u.login, b.events FROM b JOIN dim_users u USING (user_id) ORDER BY b.events DESC, u.login;"""


def select_from_marts(marts: Marts, sql: str) -> DataFrame:
    """The rows of a caller's read-only query over stored marts, at most 500, in its own order."""
    spark = marts.spark
    for name, table in marts.read_all().items():
        table.createOrReplaceTempView(name)
    rows = run_select_query(spark, sql)
    return spark.createDataFrame(rows, spark.sql(check_sql(spark, sql)).schema)


def adhoc_select_rows(spark: SparkSession, folder: str, sql: str = BUSIEST_USERS) -> DataFrame:
    """Store the marts, then answer a caller's query from them."""
    return select_from_marts(_warehouse(spark, folder, "adhoc")[1], sql)
