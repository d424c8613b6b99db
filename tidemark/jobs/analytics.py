"""Analyses over the raw store of a warehouse folder.

Each job builds the fact from ``raw_events`` (distinct stored events with actor,
repo and time present) and runs one analysis from :mod:`tidemark.plans.analytics`.
The ``*_SQL`` constants state the same results in plain SQL over the stored
tables (DuckDB dialect); the test suite compares the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.star import counting_fact, wide_fact
from tidemark.plans import analytics as A
from tidemark.sources.tables import read_table

# The fact in SQL: distinct stored events with actor, repo and time, with natural keys.
FACT_SQL = """
fact AS (
    SELECT
        id AS event_id,
        event_type AS event_type_name,
        actor_login AS login,
        repo_name,
        date_trunc('hour', created_at) AS hour_bucket,
        split_part(repo_name, '/', 1) AS org_name,
        json_extract_string(payload, '$.action') AS pr_action,
        CAST(json_extract_string(payload, '$.pull_request.merged') AS BOOLEAN) AS pr_merged
    FROM (SELECT DISTINCT * FROM raw_events)
    WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
)"""

# Exact half-up percentage of merged among closed, to two decimals, in integers.
_RATE_SQL = "CAST(CAST((merged * 20000 + closed) // (2 * closed) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2))"


def _fact(spark: SparkSession, folder: str, with_payload: bool = False, times=None, repeats: bool = False) -> DataFrame:
    raw = read_table(spark, folder, "raw_events")
    if times is not None:
        # Event-time bounds equivalent to the bucket range: they reach the Parquet scan.
        lo, hi = times
        raw = raw.where((F.col("created_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(hi).cast("timestamp_ntz")))
    return wide_fact(raw, with_payload, repeats=True) if repeats else counting_fact(raw, with_payload)


def bucket_range_times(start: str, end: str) -> tuple[str, str]:
    """Event-time half-open range ``[lo, hi)`` whose events have hour buckets in ``[start, end]``.

    A bucket is at or after ``start`` exactly when the event is at or after ``start``
    rounded up to a whole hour, and at or before ``end`` exactly when the event is
    before ``end`` rounded down to a whole hour plus one hour.
    """
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    lo = s.replace(minute=0, second=0, microsecond=0)
    if lo < s:
        lo += dt.timedelta(hours=1)
    hi = e.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return lo.isoformat(sep=" "), hi.isoformat(sep=" ")


def top_repos_running_total(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Hourly event counts and running totals for the ``n`` busiest repositories."""
    return A.top_repos_running_total(_fact(spark, folder), n)


TOP_REPOS_RUNNING_TOTAL_SQL = f"""
WITH {FACT_SQL},
top AS (SELECT repo_name FROM fact GROUP BY repo_name ORDER BY count(*) DESC, repo_name LIMIT 20)
SELECT repo_name, hour_bucket, count(*) AS events_this_hour,
       CAST(sum(count(*)) OVER (PARTITION BY repo_name ORDER BY hour_bucket
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM fact WHERE repo_name IN (SELECT repo_name FROM top)
GROUP BY repo_name, hour_bucket
ORDER BY repo_name, hour_bucket
"""


def repo_hourly_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts with running totals for every repository."""
    return A.hourly_running_totals(_fact(spark, folder))


REPO_HOURLY_RUNNING_TOTALS_SQL = f"""
WITH {FACT_SQL}
SELECT repo_name, hour_bucket, count(*) AS events_this_hour,
       CAST(sum(count(*)) OVER (PARTITION BY repo_name ORDER BY hour_bucket
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM fact GROUP BY repo_name, hour_bucket
"""

_TIER_SQL = """CASE WHEN distinct_types = 1 THEN 'single-type'
                 WHEN distinct_types BETWEEN 2 AND 4 THEN 'multi-type' ELSE 'power user' END"""


def user_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Users per contribution tier (distinct event types performed)."""
    return A.user_tiers(_fact(spark, folder, repeats=True))


USER_TIERS_SQL = f"""
WITH {FACT_SQL},
per_user AS (SELECT login, count(DISTINCT event_type_name) AS distinct_types FROM fact GROUP BY login)
SELECT {_TIER_SQL} AS tier, count(*) AS user_count FROM per_user GROUP BY 1 ORDER BY user_count DESC, tier
"""


def user_tier_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's distinct event types and tier."""
    return A.user_tier_assignments(_fact(spark, folder, repeats=True))


USER_TIER_ASSIGNMENTS_SQL = f"""
WITH {FACT_SQL},
per_user AS (SELECT login, count(DISTINCT event_type_name) AS distinct_types FROM fact GROUP BY login)
SELECT login, distinct_types, {_TIER_SQL} AS tier FROM per_user
"""


def user_tiers_on_day(spark: SparkSession, folder: str, day: str = "2024-01-04") -> DataFrame:
    """User tiers from one calendar day's events."""
    start = dt.date.fromisoformat(str(day))
    times = (f"{start} 00:00:00", f"{start + dt.timedelta(days=1)} 00:00:00")
    return A.user_tiers_on_day(_fact(spark, folder, times=times, repeats=True), day)


USER_TIERS_ON_DAY_SQL = f"""
WITH {FACT_SQL},
per_user AS (SELECT login, count(DISTINCT event_type_name) AS distinct_types FROM fact
             WHERE CAST(hour_bucket AS DATE) = DATE '2024-01-04' GROUP BY login)
SELECT {_TIER_SQL} AS tier, count(*) AS user_count FROM per_user GROUP BY 1 ORDER BY user_count DESC, tier
"""


def user_tiers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """User tier counts for every day, each from that day's events."""
    return A.user_tiers_by_day(_fact(spark, folder, repeats=True))


USER_TIERS_BY_DAY_SQL = f"""
WITH {FACT_SQL},
per_user AS (SELECT CAST(hour_bucket AS DATE) AS day, login, count(DISTINCT event_type_name) AS distinct_types
             FROM fact GROUP BY 1, 2)
SELECT day, {_TIER_SQL} AS tier, count(*) AS user_count FROM per_user GROUP BY 1, 2 ORDER BY day, user_count DESC, tier
"""

_PR_COUNTS_SQL = """
pr AS (
    SELECT {key},
           count(*) FILTER (WHERE pr_action = 'closed') AS closed,
           count(*) FILTER (WHERE pr_action = 'closed' AND pr_merged) AS merged
    FROM fact WHERE event_type_name = 'PullRequestEvent' GROUP BY {key}
)"""


def pr_merge_rate_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 organisations by pull-request merge rate (more than ten closed)."""
    return A.pr_merge_rate_top20(_fact(spark, folder, with_payload=True))


PR_MERGE_RATE_TOP20_SQL = f"""
WITH {FACT_SQL}, {_PR_COUNTS_SQL.format(key="org_name")}
SELECT org_name, {_RATE_SQL} AS merge_rate_pct, CAST(closed AS BIGINT) AS total_closed
FROM pr WHERE closed > 10
ORDER BY merge_rate_pct DESC NULLS FIRST, org_name LIMIT 20
"""


def pr_merge_rate_by_org(spark: SparkSession, folder: str, min_closed_prs: int = 10) -> DataFrame:
    """Merge rate per organisation above a threshold of closed PRs, at most 500 rows."""
    return A.pr_merge_rate_by_org(_fact(spark, folder, with_payload=True), min_closed_prs)


PR_MERGE_RATE_BY_ORG_SQL = f"""
WITH {FACT_SQL}, {_PR_COUNTS_SQL.format(key="org_name")}
SELECT org_name, CASE WHEN closed > 0 THEN {_RATE_SQL} END AS merge_rate_pct, CAST(closed AS BIGINT) AS total_closed
FROM pr WHERE closed > 10
ORDER BY merge_rate_pct DESC NULLS FIRST, org_name LIMIT 500
"""


def pr_merge_rate_by_repo(spark: SparkSession, folder: str, min_closed_prs: int = 10) -> DataFrame:
    """Merge rate per repository with more than ten closed PRs."""
    return A.pr_merge_rate_by_repo(_fact(spark, folder, with_payload=True), min_closed_prs)


PR_MERGE_RATE_BY_REPO_SQL = f"""
WITH {FACT_SQL}, {_PR_COUNTS_SQL.format(key="repo_name")}
SELECT repo_name, {_RATE_SQL} AS merge_rate_pct, CAST(closed AS BIGINT) AS total_closed
FROM pr WHERE closed > 10
"""

RANGE_START, RANGE_END = "2024-01-02 06:00", "2024-01-04 18:00"


def top_repos_in_range(
    spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END, n: int = 10
) -> DataFrame:
    """The ``n`` busiest repositories within an inclusive range of hour buckets."""
    return A.top_repos_in_range(_fact(spark, folder, times=bucket_range_times(start, end)), start, end, n)


TOP_REPOS_IN_RANGE_SQL = f"""
WITH {FACT_SQL}
SELECT repo_name, count(*) AS event_count FROM fact
WHERE hour_bucket BETWEEN TIMESTAMP '2024-01-02 06:00:00' AND TIMESTAMP '2024-01-04 18:00:00'
GROUP BY repo_name ORDER BY event_count DESC, repo_name LIMIT 10
"""


def approx_top_repos_in_range(
    spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Heavy-hitter repositories (at least 1% of events) within an hour range."""
    return A.approx_top_repos_in_range(_fact(spark, folder, times=bucket_range_times(start, end)), start, end)


def hourly_event_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour bucket and event type."""
    return A.hourly_event_counts_by_type(_fact(spark, folder))


HOURLY_EVENT_COUNTS_BY_TYPE_SQL = f"""
WITH {FACT_SQL}
SELECT hour_bucket, event_type_name, count(*) AS events FROM fact GROUP BY 1, 2
"""


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active users and events per day."""
    return A.daily_active_users(_fact(spark, folder))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {FACT_SQL}
SELECT CAST(hour_bucket AS DATE) AS day, count(DISTINCT login) AS active_users, count(*) AS events
FROM fact GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day (HyperLogLog sketches)."""
    return A.approx_daily_active_users(_fact(spark, folder, repeats=True))


def payload_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Payload actions per event type, with merged-flag counts."""
    return A.payload_action_counts(_fact(spark, folder, with_payload=True))


PAYLOAD_ACTION_COUNTS_SQL = f"""
WITH {FACT_SQL}
SELECT event_type_name, pr_action, count(*) AS events,
       count(*) FILTER (WHERE pr_merged) AS merged_true,
       count(*) FILTER (WHERE pr_merged IS NULL) AS merged_null
FROM fact GROUP BY 1, 2
"""


def org_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: events, repositories, users and closed pull requests."""
    return A.org_activity(_fact(spark, folder, with_payload=True))


ORG_ACTIVITY_SQL = f"""
WITH {FACT_SQL}
SELECT org_name, count(*) AS events, count(DISTINCT repo_name) AS repos, count(DISTINCT login) AS users,
       count(*) FILTER (WHERE event_type_name = 'PullRequestEvent' AND pr_action = 'closed') AS pr_closed
FROM fact GROUP BY org_name
"""


def empty_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with no events between the first and last observed hour."""
    return A.empty_hours(_fact(spark, folder, repeats=True))


EMPTY_HOURS_SQL = f"""
WITH {FACT_SQL},
hours AS (SELECT DISTINCT hour_bucket FROM fact),
every AS (SELECT unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket FROM hours)
SELECT hour_bucket FROM every WHERE hour_bucket NOT IN (SELECT hour_bucket FROM hours)
"""
