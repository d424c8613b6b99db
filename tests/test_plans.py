import contextlib
import io
import re
import tempfile

from pyspark.sql import functions as F

from tidemark.functions.envelope import classify
from tidemark.jobs import analytics, loading
from tidemark.operators import marts as MO
from tidemark.sources.marts import Marts
from tidemark.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_k_is_not_a_full_sort(spark, sf_dir):
    plan = plan_of(analytics.pr_merge_rate_top20(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_no_python_on_the_row_path(spark, sf_dir):
    for df in [
        analytics.top_repos_running_total(spark, sf_dir),
        analytics.pr_merge_rate_by_org(spark, sf_dir),
        analytics.user_tiers(spark, sf_dir),
        loading.parse_envelope(spark, sf_dir),
    ]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_counting_analyses_never_read_payloads(spark, sf_dir):
    plan = plan_of(analytics.user_tiers(spark, sf_dir))
    assert "payload" not in plan


def test_busiest_repositories_scan_the_events_once(spark, sf_dir):
    df = analytics.top_repos_running_total(spark, sf_dir)
    df.collect()
    plan = plan_of(df)  # the final adaptive plan, after execution
    assert "ReusedExchange" in plan or plan.count("FileScan parquet") == 1


def test_published_fact_prunes_days(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_events")
    m = Marts(spark, tempfile.mkdtemp(prefix="tidemark-plan-"))
    MO.rebuild(m, raw)
    fact = m.fact_with_day().where(F.col("day") == "2024-01-04")
    plan = plan_of(fact)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert fact.count() > 0


def test_payloads_are_searched_once_for_exponents(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = plan_of(classify(spark.range(3).selectExpr("concat('{}', id) AS text")))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert len(re.findall(r"Contains\([^()]*, E7\)", plan)) == 1
