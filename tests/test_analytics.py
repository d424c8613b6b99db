import contextlib
import io

import pytest

from tidemark.jobs import analytics as J

from .helpers import assert_same_rows, duck

CASES = [
    (J.top_repos_running_total, J.TOP_REPOS_RUNNING_TOTAL_SQL, True),
    (J.repo_hourly_running_totals, J.REPO_HOURLY_RUNNING_TOTALS_SQL, False),
    (J.user_tiers, J.USER_TIERS_SQL, True),
    (J.user_tier_assignments, J.USER_TIER_ASSIGNMENTS_SQL, False),
    (J.user_tiers_on_day, J.USER_TIERS_ON_DAY_SQL, True),
    (J.user_tiers_by_day, J.USER_TIERS_BY_DAY_SQL, True),
    (J.pr_merge_rate_top20, J.PR_MERGE_RATE_TOP20_SQL, True),
    (J.pr_merge_rate_by_org, J.PR_MERGE_RATE_BY_ORG_SQL, True),
    (J.pr_merge_rate_by_repo, J.PR_MERGE_RATE_BY_REPO_SQL, False),
    (J.top_repos_in_range, J.TOP_REPOS_IN_RANGE_SQL, True),
    (J.hourly_event_counts_by_type, J.HOURLY_EVENT_COUNTS_BY_TYPE_SQL, False),
    (J.daily_active_users, J.DAILY_ACTIVE_USERS_SQL, False),
    (J.payload_action_counts, J.PAYLOAD_ACTION_COUNTS_SQL, False),
    (J.org_activity, J.ORG_ACTIVITY_SQL, False),
    (J.empty_hours, J.EMPTY_HOURS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql), ordered=ordered)


def test_bucket_range_times_match_bucket_semantics():
    assert J.bucket_range_times("2024-01-02 06:00", "2024-01-04 18:00") == ("2024-01-02 06:00:00", "2024-01-04 19:00:00")
    assert J.bucket_range_times("2024-01-02 06:30", "2024-01-04 18:00") == ("2024-01-02 07:00:00", "2024-01-04 19:00:00")
    assert J.bucket_range_times("2024-01-02 00:00", "2024-01-10") == ("2024-01-02 00:00:00", "2024-01-10 01:00:00")


def test_range_filter_reaches_the_scan(spark, sf_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        J.top_repos_in_range(spark, sf_dir).explain()
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
