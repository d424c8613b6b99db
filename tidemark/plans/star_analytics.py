"""The headline analyses over published marts, aggregating on surrogate keys first.

Over the marts the fact carries keys, not names.  Joining every fact row to the
user and repository dimensions would shuffle the whole fact twice; instead these
plans aggregate on the keys (partial aggregation on every executor) and look up
names only for the aggregated rows, and the organisation is read from the fact
itself, where it is stored denormalised for this purpose.  Results equal the
same analyses over the wide fact (:mod:`tidemark.plans.analytics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.metrics import PULL_REQUEST_EVENT, merge_rate_pct, tier_of


def top_repos_running_total(marts: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Hourly and cumulative counts for the ``n`` busiest repositories overall."""
    fact = marts["fact_events"]
    hourly = fact.groupBy("repo_id", "time_id").agg(F.count(F.lit(1)).alias("events_this_hour"))
    totals = hourly.groupBy("repo_id").agg(F.sum("events_this_hour").alias("events"))
    named = totals.join(marts["dim_repos"].select("repo_id", "repo_name"), "repo_id")
    top = named.orderBy(F.desc("events"), F.asc("repo_name")).limit(n).select("repo_id", "repo_name")
    # The hour dimension has one row per hour of the archive, so it is broadcast.
    hours = F.broadcast(marts["dim_time"].select("time_id", "hour_bucket"))
    kept = hourly.join(F.broadcast(top), "repo_id").join(hours, "time_id")
    w = Window.partitionBy("repo_name").orderBy("hour_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        kept.select("repo_name", "hour_bucket", "events_this_hour")
        .withColumn("running_total", F.sum("events_this_hour").over(w).cast("long"))
        .coalesce(1)
        .sortWithinPartitions("repo_name", "hour_bucket")
    )


def user_tiers(marts: dict[str, DataFrame]) -> DataFrame:
    """Users per tier; user and type keys stand one-to-one for login and type name,
    so no dimension is joined at all."""
    per_user = (
        marts["fact_events"].select("user_id", "event_type_id").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_types"))
    )
    tiers = per_user.groupBy(tier_of(F.col("distinct_types")).alias("tier")).agg(F.count(F.lit(1)).alias("user_count"))
    return tiers.coalesce(1).sortWithinPartitions(F.desc("user_count"), F.asc("tier"))


def pr_merge_rate_top20(marts: dict[str, DataFrame]) -> DataFrame:
    """Top 20 organisations by merge rate (more than ten closed PRs), from the fact's
    own ``org_name``; the type filter is a broadcast of the one matching type."""
    pr_type = marts["dim_event_types"].where(F.col("event_type_name") == PULL_REQUEST_EVENT).select("event_type_id")
    prs = marts["fact_events"].join(F.broadcast(pr_type), "event_type_id")
    closed = F.col("pr_action") == "closed"
    counts = prs.groupBy("org_name").agg(
        F.count_if(closed).alias("closed"),
        F.count_if(closed & (F.col("pr_merged") == F.lit(True))).alias("merged"),
    ).where(F.col("closed") > 10)
    rates = counts.select(
        "org_name",
        merge_rate_pct(F.col("merged"), F.col("closed")).alias("merge_rate_pct"),
        F.col("closed").cast("long").alias("total_closed"),
    )
    return rates.orderBy(F.desc_nulls_first("merge_rate_pct"), F.asc("org_name")).limit(20)
