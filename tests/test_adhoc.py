import time

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import adhoc
from tidemark.plans.adhoc import run_select_query, run_side_by_side, screen
from tidemark.sources.tables import read_table

# Request texts made up for the test: whether each may run, and its cleaned text.
REQUESTS = [
    (None, False, None), ("", False, None), ("   ", False, None), (";;", False, None),
    ("select 1;", True, "select 1"), ("SELECT 1 ; ;", True, "SELECT 1 ; "), ("((select 1))", True, "((select 1))"), ("(", False, "("),
    (" SELECT 1 ", True, "SELECT 1"), ("WITH a AS (SELECT 1) SELECT * FROM a", True, "WITH a AS (SELECT 1) SELECT * FROM a"),
    ("SELECT created_at, updated FROM t", True, "SELECT created_at, updated FROM t"), ("SELECT 'drop' AS w", False, "SELECT 'drop' AS w"),
    ("select * from x where y = 'MergeEvent'", True, "select * from x where y = 'MergeEvent'"), ("select_x from t", False, "select_x from t"),
    ("SELECT * FROM t -- grant", False, "SELECT * FROM t -- grant"), ("SELECT\tdelete_flag FROM t", True, "SELECT\tdelete_flag FROM t"),
    ("insert into t values (1)", False, "insert into t values (1)"), ("SELECTED 1", False, "SELECTED 1"),
]


def test_screen_judges_every_request(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(REQUESTS)], "request_id long, sql_text string")
    got = {r.request_id: (r.accepted, r.cleaned_sql) for r in screen(df).collect()}
    assert {i: (REQUESTS[i], g) for i, g in got.items() if g != REQUESTS[i][1:]} == {}


def test_select_is_capped_and_writes_refused(spark, sf_dir):
    adhoc.register_views(spark, sf_dir)
    rows = run_select_query(spark, "SELECT created_at FROM raw_events;")
    assert len(rows) == 500
    before = spark.table("raw_events").count()
    for bad in ["", "DROP TABLE raw_events", "WITH x AS (SELECT 1) INSERT INTO raw_events SELECT 1", "SELECT nope FROM raw_events"]:
        with pytest.raises(ValueError):
            run_select_query(spark, bad)
    assert spark.table("raw_events").count() == before


def test_select_times_out(spark, sf_dir):
    adhoc.register_views(spark, sf_dir)
    slow = "SELECT count(*) FROM range(0, 100000000000) a"
    with pytest.raises(ValueError):
        run_select_query(spark, slow, timeout=2.0)


def test_a_slow_request_delays_and_ends_no_other(spark, sf_dir):
    # a single task, which leaves the other slots free
    slow = "SELECT count(*) FROM range(0, 100000000000, 1, 1) a"
    quick = "SELECT sum(id) AS n FROM range(10)"
    start = time.monotonic()
    found = run_side_by_side(spark, [slow, quick, "DROP TABLE x", quick], timeout=15.0)
    assert isinstance(found[0], ValueError) and isinstance(found[2], ValueError)
    assert [r.n for r in found[1] + found[3]] == [45, 45]
    assert time.monotonic() - start < 60
    # the caller's next job is not cancelled
    assert spark.range(10).count() == 10


def test_adhoc_select_reports_every_request(spark, sf_dir):
    out = adhoc.adhoc_select(spark, sf_dir)
    n = read_table(spark, sf_dir, "sql_requests").count()
    assert out.count() == n
    assert out.where(F.col("row_count") > 500).count() == 0
