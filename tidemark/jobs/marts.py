"""Star-schema jobs: the marts built from the raw store, their publication,
incremental extension after loads, and their quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs.loading import WINDOW_END, WINDOW_START, run_seed, run_window_load
from tidemark.operators import marts as MO
from tidemark.operators import star
from tidemark.session import new_run_dir
from tidemark.sources.landing import landing_from_tables
from tidemark.sources.marts import Marts
from tidemark.sources.store import EventStore, store_over_folder
from tidemark.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_events")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hour dimension: one member per hour with a stored event."""
    return star.dim_time(_raw(spark, folder))


DIM_TIME_SQL = """
SELECT DISTINCT CAST(epoch(date_trunc('hour', created_at)) // 3600 AS BIGINT) AS time_id,
       date_trunc('hour', created_at) AS hour_bucket, CAST(created_at AS DATE) AS day,
       CAST(month(created_at) AS INTEGER) AS month, CAST(year(created_at) AS INTEGER) AS year
FROM raw_events WHERE created_at IS NOT NULL
"""


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension: one member per distinct actor login."""
    return star.dim_users(_raw(spark, folder))


def dim_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repository dimension with the owner prefix as organisation."""
    return star.dim_repos(_raw(spark, folder))


def dim_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Event-type dimension: one member per distinct type name."""
    return star.dim_event_types(_raw(spark, folder))


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event fact with four surrogate keys, organisation and two payload fields."""
    raw = _raw(spark, folder)
    star.report_conflicts(raw)
    return star.fact_events(raw)


def _marts(spark: SparkSession, label: str) -> Marts:
    return Marts(spark, new_run_dir(spark, label) + "/marts")


def rebuild_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the five marts from the raw store, published together."""
    marts = _marts(spark, "rebuild")
    MO.rebuild(marts, _raw(spark, folder))
    return marts.counts()


def run_initial_build(store: EventStore, marts: Marts) -> DataFrame:
    """Start-up: create absent store tables, seed three sample hours, then build the marts."""
    store.bootstrap()
    run_seed(store, landing_from_tables(store.spark, _folder_of(store)))
    MO.rebuild(marts, store.raw())
    return marts.counts()


def _folder_of(store: EventStore) -> str:
    return store.base_raw.rsplit("/", 1)[0]


def initial_build(spark: SparkSession, folder: str) -> DataFrame:
    """Create the store, seed it, then build the marts from the seeded store."""
    root = new_run_dir(spark, "initial-build")
    store = store_over_folder(spark, root, folder)
    return run_initial_build(store, Marts(spark, f"{root}/marts"))


def incremental_fact_refresh(
    spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Marts rebuilt from the store, then extended with one windowed load's new events.

    Returns the fact with natural keys, read from the published marts.
    """
    root = new_run_dir(spark, "incremental")
    store = store_over_folder(spark, root, folder)
    marts = Marts(spark, f"{root}/marts")
    store.bootstrap()
    MO.rebuild(marts, store.raw())
    run_window_load(store, landing_from_tables(spark, folder), start, end)
    MO.extend(marts, store.own_raw())
    return star.star_wide_fact(marts.read_all())


def fact_loss_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored events the fact leaves out, by missing field, and the number kept."""
    raw = _raw(spark, folder)
    events = distinct_events(raw)
    gaps = events.agg(
        F.count_if(F.col("actor_login").isNull()).alias("no_actor"),
        F.count_if(F.col("repo_name").isNull()).alias("no_repo"),
        F.count_if(F.col("created_at").isNull()).alias("no_time"),
    )
    kept = star.fact_rows(raw, with_payload=True).agg(F.count(F.lit(1))).scalar()
    stacked = gaps.select("no_actor", "no_repo", "no_time", kept.alias("kept")).selectExpr(
        "stack(4, 'no_actor', no_actor, 'no_repo', no_repo, 'no_time', no_time, 'kept', kept) as (reason, events)"
    )
    return stacked.where((F.col("events") > 0) | (F.col("reason") == "kept")).select(
        "reason", F.col("events").cast("long").alias("events")
    )


def distinct_events(raw: DataFrame) -> DataFrame:
    """Stored rows with exact repeats collapsed.  The payload takes part through a
    SHA-256 digest, so the shuffle moves 32 bytes instead of the payload text."""
    return raw.select(
        "id", "event_type", "actor_login", "repo_name", "created_at", "source_file",
        F.sha2(F.col("payload"), 256).alias("payload_digest"),
    ).distinct()


FACT_LOSS_BY_REASON_SQL = """
WITH e AS (SELECT DISTINCT * FROM raw_events),
f AS (SELECT * FROM e WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL),
r AS (
    SELECT 'no_actor' AS reason, count(*) FILTER (WHERE actor_login IS NULL) AS events FROM e
    UNION ALL SELECT 'no_repo', count(*) FILTER (WHERE repo_name IS NULL) FROM e
    UNION ALL SELECT 'no_time', count(*) FILTER (WHERE created_at IS NULL) FROM e
    UNION ALL SELECT 'kept', (SELECT count(*) FROM f)
)
SELECT reason, CAST(events AS BIGINT) AS events FROM r WHERE events > 0 OR reason = 'kept'
"""


def _missing_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension, the fact's keys that match no member.

    The fact's keys are made distinct first (map-side combined), so a key held by a
    large share of the fact is one row before any join.
    """
    return {
        name: fact.select(key).distinct().join(dims[name].select(key), key, "left_anti")
        for name, (key, _) in MO.KEYS.items()
    }


def _dangling(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with any key that matches no dimension member.

    The missing-key sets are tiny in a healthy store; adaptive execution sees their
    size at run time and broadcasts them, so the fact is not shuffled.
    """
    rows = fact.select("event_id", *[k for k, _ in MO.KEYS.values()])
    missing = _missing_keys(fact, dims)
    flags = []
    for name, (key, _) in MO.KEYS.items():
        flag = f"_missing_{name}"
        rows = rows.join(missing[name].withColumn(flag, F.lit(True)), key, "left")
        flags.append(F.col(flag).isNotNull())
    any_missing = flags[0]
    for f in flags[1:]:
        any_missing = any_missing | f
    return rows.where(any_missing)


def post_transform_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics after a rebuild: fact against raw, null shares, dangling keys."""
    raw = _raw(spark, folder)
    marts = _marts(spark, "post-checks")
    MO.rebuild(marts, raw)
    built = marts.read_all()
    fact = built["fact_events"]
    events = distinct_events(raw)
    ids = raw.select("id").distinct()
    total = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("actor_login").isNull()).alias("a"),
        F.count_if(F.col("repo_name").isNull()).alias("r"),
        F.count_if(F.col("created_at").isNull()).alias("t"),
    )
    metrics = total.select(
        ids.agg(F.count(F.lit(1))).scalar().cast("double").alias("distinct_raw_ids"),
        fact.agg(F.count(F.lit(1))).scalar().cast("double").alias("fact_rows"),
        ids.join(fact.select(F.col("event_id").alias("id")), "id", "left_anti").agg(F.count(F.lit(1))).scalar()
        .cast("double").alias("raw_without_fact"),
        *[F.coalesce(F.try_divide(F.col(c), F.col("n")), F.lit(0.0)).alias(f"null_{name}_share")
          for c, name in (("a", "actor"), ("r", "repo"), ("t", "created_at"))],
        _dangling(fact, built).agg(F.count(F.lit(1))).scalar().cast("double").alias("dangling_fact_keys"),
    )
    names = ["distinct_raw_ids", "fact_rows", "raw_without_fact", "null_actor_share", "null_repo_share",
             "null_created_at_share", "dangling_fact_keys"]
    stacked = ", ".join(f"'{n}', cast({n} as double)" for n in names)
    return metrics.selectExpr(f"stack({len(names)}, {stacked}) as (metric, value)")


def check_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension after a rebuild: members, distinct keys, fact rows without a member."""
    raw = _raw(spark, folder)
    marts = _marts(spark, "key-checks")
    MO.rebuild(marts, raw)
    built = marts.read_all()
    fact = built["fact_events"]
    parts = []
    for name, (key, _) in MO.KEYS.items():
        d = built[name]
        # Fact rows per key first: one row per key meets the dimension, never the hot key's rows.
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        unmatched = per_key.join(d.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
        parts.append(
            d.agg(F.count(F.lit(1)).alias("members"), F.count_distinct(key).alias("distinct_keys")).select(
                F.lit(name).alias("dimension"), "members", "distinct_keys", unmatched.alias("fact_unmatched")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_raw_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw store partitioned by month of event time; rows per partition.

    Rows keep every column unchanged; a null time forms its own partition.  A
    rebalance by month gives each writing task few months; adaptive execution
    splits a large month over several tasks, so no month funnels into one task.
    """
    raw = _raw(spark, folder)
    target = new_run_dir(spark, "raw-by-month") + "/raw_events"
    month = F.trunc(F.col("created_at").cast("date"), "month")
    raw.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(target)
    schema = T.StructType([*raw.schema.fields, T.StructField("month", T.DateType())])
    stored = spark.read.schema(schema).parquet(target)
    return stored.groupBy(F.col("month").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


PARTITION_RAW_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows FROM raw_events GROUP BY 1
"""

