"""Edge cases of the analyses on small raw tables built here (all rows made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.star import conflicting_ids, report_conflicts, wide_fact
from tidemark.session import shared_dir
from tidemark.plans import analytics as A
from tidemark.schemas import RAW_EVENTS

T0 = dt.datetime(2024, 1, 8, 0, 10)


def raw(spark, rows):
    out = []
    for i, (etype, login, repo, ts, payload) in enumerate(rows):
        out.append((str(i), etype, login, repo, ts, json.dumps(payload), "2024-01-08-0.json.gz"))
    return spark.createDataFrame(out, RAW_EVENTS)


def pr(org, action, merged=None, has_merged=True):
    body = {"action": action, "pull_request": ({"merged": merged} if has_merged else {})}
    return ("PullRequestEvent", "u", f"{org}/r", T0, body)


def test_merge_rate_threshold_rounding_and_nulls(spark):
    rows = [pr("ten", "closed", True)] * 10 + [pr("eleven", "closed", True)] * 11
    rows += [pr("exact", "closed", True)] * 23 + [pr("exact", "closed", False)] * 136 + [pr("exact", "closed", has_merged=False)]
    rows += [("IssuesEvent", "u", "exact/r", T0, {"action": "closed"})] * 5
    rows += [pr("opened", "opened", False)] * 3
    fact = wide_fact(raw(spark, rows))
    got = {r.org_name: (r.merge_rate_pct, r.total_closed) for r in A.pr_merge_rate_by_org(fact, 10).collect()}
    assert got == {"eleven": (Decimal("100.00"), 11), "exact": (Decimal("14.38"), 160)}
    everything = A.pr_merge_rate_by_org(fact, -1).collect()
    assert everything[0].org_name == "opened" and everything[0].merge_rate_pct is None
    assert everything[0].total_closed == 0


def test_tiers_at_their_boundaries(spark):
    types = ["A", "B", "C", "D", "E"]
    rows = [(types[0], "one", "o/r", T0, {})]
    rows += [(t, "two", "o/r", T0, {}) for t in types[:2]]
    rows += [(t, "four", "o/r", T0, {}) for t in types[:4]]
    rows += [(t, "five", "o/r", T0, {}) for t in types]
    fact = wide_fact(raw(spark, rows), with_payload=False)
    tiers = {r.login: r.tier for r in A.user_tier_assignments(fact).collect()}
    assert tiers == {"one": "single-type", "two": "multi-type", "four": "multi-type", "five": "power user"}
    assert [(r.tier, r.user_count) for r in A.user_tiers(fact).collect()] == [
        ("multi-type", 2), ("power user", 1), ("single-type", 1)
    ]


def test_running_total_carries_over_gaps_and_orgs_are_prefixes(spark):
    h0, h2 = dt.datetime(2024, 1, 8, 0, 5), dt.datetime(2024, 1, 8, 2, 59, 59)
    rows = [("PushEvent", "u", "abc", h0, {}), ("PushEvent", "u", "abc", h0, {}), ("PushEvent", "u", "abc", h2, {})]
    rows += [("PushEvent", "u", "/a", h0, {}), ("PushEvent", "u", "a/b/c", h0, {})]
    fact = wide_fact(raw(spark, rows), with_payload=False)
    got = [(r.repo_name, r.hour_bucket.hour, r.events_this_hour, r.running_total) for r in A.top_repos_running_total(fact, 1).collect()]
    assert got == [("abc", 0, 2, 2), ("abc", 2, 1, 3)]
    orgs = {r.repo_name: r.org_name for r in fact.collect()}
    assert orgs == {"abc": "abc", "/a": "", "a/b/c": "a"}


def test_hour_ranges_apply_to_buckets_and_n_is_clamped(spark):
    times = [dt.datetime(2024, 1, 8, h, m) for h, m in [(0, 40), (1, 0), (2, 59), (3, 0)]]
    rows = [("PushEvent", "u", f"o/r{i}", ts, {}) for i, ts in enumerate(times)]
    fact = wide_fact(raw(spark, rows), with_payload=False)
    names = {r.repo_name for r in A.top_repos_in_range(fact, "2024-01-08 00:30", "2024-01-08 02:00", n=10).collect()}
    assert names == {"o/r1", "o/r2"}
    assert A.top_repos_in_range(fact, "2024-01-08 00:00", "2024-01-08 03:00", n=0).count() == 1
    assert A.clamp_n(1000) == 500


def test_non_boolean_merged_fails_the_fact(spark):
    rows = [("PullRequestEvent", "u", "o/r", T0, {"action": "closed", "pull_request": {"merged": 1}})]
    with pytest.raises(Exception, match="not a boolean"):
        wide_fact(raw(spark, rows)).collect()
    padded = [("PullRequestEvent", "u", "o/r", T0, {"action": "closed", "pull_request": {"merged": " TRUE "}})]
    with pytest.raises(Exception, match="not a boolean"):
        wide_fact(raw(spark, padded)).collect()
    text_ok = [("PullRequestEvent", "u", "o/r", T0, {"action": "closed", "pull_request": {"merged": "true"}})]
    assert wide_fact(raw(spark, text_ok)).first().pr_merged is True


def test_rows_that_share_an_id_are_kept_and_reported(spark):
    rows = raw(spark, [("PushEvent", "u", "o/r", T0, {}), ("PushEvent", "u", "o/r", T0, {"a": 1})]).withColumn("id", F.lit("7"))
    rows = rows.union(rows.limit(1))
    assert wide_fact(rows, with_payload=False).count() == 2
    assert [r.id for r in conflicting_ids(rows).collect()] == ["7"] and report_conflicts(rows) == 1
    assert report_conflicts(rows.limit(1)) == 0


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
