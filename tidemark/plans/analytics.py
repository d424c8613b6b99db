"""Analyses over the event fact.

Every function takes the wide fact (:func:`tidemark.operators.star.wide_fact`:
``event_id``, ``event_type_name``, ``login``, ``repo_name``, ``hour_bucket``,
``org_name``, ``pr_action``, ``pr_merged``) and returns a lazy DataFrame.
Aggregations are partial-then-final, so a repository or organisation holding a
large share of all events is pre-aggregated on every executor before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.metrics import PULL_REQUEST_EVENT, merge_rate_pct, tier_of

ROW_LIMIT = 500


def _ts(value: str | dt.datetime) -> F.Column:
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def events(fact: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate: number of events, or of those that meet a condition.

    A fact for counting (:func:`tidemark.operators.star.counting_fact`) has weights to add up.
    """
    if "weight" in fact.columns:
        return F.sum("weight") if condition is None else F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0))
    return F.count(F.lit(1)) if condition is None else F.count_if(condition)


def _hourly_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("repo_name", "hour_bucket").agg(events(fact).alias("events_this_hour"))


def _running(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("repo_name").orderBy("hour_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.withColumn("running_total", F.sum("events_this_hour").over(w).cast("long"))


def hourly_running_totals(fact: DataFrame) -> DataFrame:
    """Per repository and hour with events: the hour's count and the running total.

    Empty hours are absent; a gap carries the total over.  The window partitions by
    repository after the hourly aggregation, so each partition holds one row per
    active hour, not one per event.
    """
    return _running(_hourly_counts(fact))


def top_repos_running_total(fact: DataFrame, n: int = 20) -> DataFrame:
    """Hourly and cumulative counts for the ``n`` busiest repositories overall.

    The fact is aggregated once to (repository, hour) counts.  The top ``n`` come
    from summing that aggregate, and are broadcast (exactly ``n`` rows) as a
    semi-join filter back onto it: the fact is scanned once (the aggregate's
    exchange is reused) and the window only sees ``n`` repositories' hours.
    """
    hourly = _hourly_counts(fact)
    totals = hourly.groupBy("repo_name").agg(F.sum("events_this_hour").alias("events"))
    top = totals.orderBy(F.desc("events"), F.asc("repo_name")).limit(n).select("repo_name")
    # An inner join on the n unique names keeps exactly the semi-join's rows; unlike a
    # semi-join it is not pushed below the aggregate, so the aggregate is reused.
    kept = hourly.join(F.broadcast(top), "repo_name", "inner")
    # At most n repositories times the archive's hours: sorted in one partition,
    # without the sampling pass a range-partitioned sort would need.
    return _running(kept).coalesce(1).sortWithinPartitions("repo_name", "hour_bucket")


def user_tier_assignments(fact: DataFrame) -> DataFrame:
    """Each login's number of distinct event types and its contribution tier."""
    per_user = fact.groupBy("login").agg(F.count_distinct("event_type_name").alias("distinct_types"))
    return per_user.select("login", "distinct_types", tier_of(F.col("distinct_types")).alias("tier"))


def user_tiers(fact: DataFrame) -> DataFrame:
    """Number of users per tier, largest first; empty tiers have no row."""
    tiers = user_tier_assignments(fact).groupBy("tier").agg(F.count(F.lit(1)).alias("user_count"))
    # At most three rows: sorted in one partition.
    return tiers.coalesce(1).sortWithinPartitions(F.desc("user_count"), F.asc("tier"))


def user_tiers_on_day(fact: DataFrame, day: str | dt.date) -> DataFrame:
    """Tiers computed from one calendar day's events only (UTC wall time)."""
    start = _ts(f"{day} 00:00:00")
    end = start + F.expr("INTERVAL 1 DAY")
    on_day = fact.where((F.col("hour_bucket") >= start) & (F.col("hour_bucket") < end))
    return user_tiers(on_day)


def user_tiers_by_day(fact: DataFrame) -> DataFrame:
    """Tier counts for every day at once; each day's tiers use that day's events."""
    per_user = (
        fact.select(F.to_date("hour_bucket").alias("day"), "login", "event_type_name")
        .groupBy("day", "login")
        .agg(F.count_distinct("event_type_name").alias("distinct_types"))
    )
    # Three rows per day at most: sorted in one partition.
    return (
        per_user.groupBy("day", tier_of(F.col("distinct_types")).alias("tier"))
        .agg(F.count(F.lit(1)).alias("user_count"))
        .coalesce(1)
        .sortWithinPartitions("day", F.desc("user_count"), "tier")
    )


def _pr_counts(fact: DataFrame, key: str) -> DataFrame:
    prs = fact.where(F.col("event_type_name") == PULL_REQUEST_EVENT)
    closed = F.col("pr_action") == "closed"
    return prs.groupBy(key).agg(
        events(prs, closed).alias("closed"),
        events(prs, closed & (F.col("pr_merged") == F.lit(True))).alias("merged"),
    )


def merge_rates(fact: DataFrame, key: str, min_closed: int) -> DataFrame:
    """Merge rate per ``key`` for groups with strictly more than ``min_closed`` closed PRs.

    The groups are all pull-request rows, so with a negative threshold a group with
    no closed pull request stays, with a null rate.
    """
    counts = _pr_counts(fact, key).where(F.col("closed") > F.lit(min_closed))
    return counts.select(
        key,
        merge_rate_pct(F.col("merged"), F.col("closed")).alias("merge_rate_pct"),
        F.col("closed").cast("long").alias("total_closed"),
    )


def pr_merge_rate_top20(fact: DataFrame) -> DataFrame:
    """Top 20 organisations by merge rate among those with more than ten closed PRs."""
    rates = merge_rates(fact, "org_name", 10)
    return rates.orderBy(F.desc_nulls_first("merge_rate_pct"), F.asc("org_name")).limit(20)


def pr_merge_rate_by_org(fact: DataFrame, min_closed_prs: int = 10) -> DataFrame:
    """Merge rate per organisation above a chosen threshold, at most 500 rows."""
    rates = merge_rates(fact, "org_name", int(min_closed_prs))
    return rates.orderBy(F.desc_nulls_first("merge_rate_pct"), F.asc("org_name")).limit(ROW_LIMIT)


def pr_merge_rate_by_repo(fact: DataFrame, min_closed_prs: int = 10) -> DataFrame:
    """Merge rate per repository with more than ``min_closed_prs`` closed PRs; all rows."""
    return merge_rates(fact, "repo_name", int(min_closed_prs))


def clamp_n(n: int) -> int:
    """Row count for a top-n request, clamped to 1..500."""
    return min(max(int(n), 1), ROW_LIMIT)


def in_hour_range(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Events whose hour bucket lies in ``[start, end]`` (buckets, not event times)."""
    return fact.where(F.col("hour_bucket").between(_ts(start), _ts(end)))


def top_repos_in_range(fact: DataFrame, start: str, end: str, n: int = 10) -> DataFrame:
    """The busiest repositories within an inclusive range of hour buckets."""
    counts = in_hour_range(fact, start, end).groupBy("repo_name").agg(events(fact).alias("event_count"))
    return counts.orderBy(F.desc("event_count"), F.asc("repo_name")).limit(clamp_n(n))


def hourly_event_counts_by_type(fact: DataFrame) -> DataFrame:
    """Events per hour bucket and event type."""
    return fact.groupBy("hour_bucket", "event_type_name").agg(events(fact).alias("events"))


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Exact distinct logins and events per day.

    Two aggregation levels (day and login, then day) instead of a distinct count
    next to a plain count, which Spark would plan as a row-multiplying expand.
    """
    per_user = (
        fact.groupBy(F.to_date("hour_bucket").alias("day"), "login")
        .agg(events(fact).alias("n"))
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("long").alias("events")
    )


def approx_daily_active_users(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct logins per day (HyperLogLog++ sketches, merged per day).

    Sketches are built per partition and merged, so no login set is ever shuffled
    whole; the relative standard deviation ``rsd`` bounds the error.
    """
    return (
        fact.select(F.to_date("hour_bucket").alias("day"), "login")
        .groupBy("day")
        .agg(F.approx_count_distinct("login", rsd).cast("double").alias("active_users_estimate"))
    )


def approx_top_repos_in_range(fact: DataFrame, start: str, end: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter repositories within an hour range, with their event counts.

    Counts are aggregated partially on every executor, so the hottest repository
    never concentrates in one task; the heavy hitters are those holding at least
    ``min_share`` of the range's events.  The total is a scalar subquery (one value
    computed once and shipped to every task), not a join.  The counts returned are
    exact, which is within any error bound an estimate would be allowed.
    """
    ranged = in_hour_range(fact, start, end)
    counts = ranged.groupBy("repo_name").agg(events(fact).alias("events"))
    total = counts.agg(F.sum("events")).scalar()
    return counts.where(F.col("events") >= total * F.lit(min_share)).select(
        "repo_name", F.col("events").cast("double").alias("estimated_events")
    )


def payload_action_counts(fact: DataFrame) -> DataFrame:
    """How often each payload action occurs per event type (null action is a group)."""
    return fact.groupBy("event_type_name", "pr_action").agg(
        events(fact).alias("events"),
        events(fact, F.col("pr_merged") == F.lit(True)).alias("merged_true"),
        events(fact, F.col("pr_merged").isNull()).alias("merged_null"),
    )


def org_activity(fact: DataFrame) -> DataFrame:
    """Per organisation: events, distinct repositories, distinct users, closed PRs.

    Each distinct count is its own two-level aggregation (pairs first, then per
    organisation), joined on the small per-organisation results; one organisation
    holding a large share of events is spread over its pairs, not one task.
    """
    closed_pr = (F.col("event_type_name") == PULL_REQUEST_EVENT) & (F.col("pr_action") == "closed")
    totals = fact.groupBy("org_name").agg(
        events(fact).alias("events"), events(fact, closed_pr).alias("pr_closed")
    )
    repos = fact.select("org_name", "repo_name").distinct().groupBy("org_name").agg(F.count(F.lit(1)).alias("repos"))
    users = fact.select("org_name", "login").distinct().groupBy("org_name").agg(F.count(F.lit(1)).alias("users"))
    return totals.join(repos, "org_name").join(users, "org_name").select(
        "org_name", "events", "repos", "users", "pr_closed"
    )


def empty_hours(fact: DataFrame) -> DataFrame:
    """Hours between the first and last observed hour bucket that have no event.

    Each observed hour is compared with the next one, and only the hours between them
    are generated.  The window runs over one row per hour of the archive.
    """
    following = F.lead("hour_bucket").over(Window.orderBy("hour_bucket"))
    gaps = fact.select("hour_bucket").distinct().select("hour_bucket", following.alias("next"))
    hour = F.expr("INTERVAL 1 HOUR")
    wide = gaps.where(F.col("next") > F.col("hour_bucket") + hour)
    return wide.select(F.explode(F.sequence(F.col("hour_bucket") + hour, F.col("next") - hour, hour)).alias("hour_bucket"))
