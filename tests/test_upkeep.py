import os

import pytest

from tidemark.jobs import analytics, marts, upkeep

from .helpers import assert_same_rows, duck


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cycle_answers_from_the_extended_marts(spark, folder, tmp_path):
    rows = upkeep.refresh_and_analyse(spark, folder).collect()
    fact = marts.incremental_fact_refresh(spark, folder).cache()
    totals = {(r.repo_name, r.hour_bucket): (r.events_this_hour, r.running_total) for r in analytics.A.top_repos_running_total(fact).collect()}
    assert {(r.name, r.hour_bucket): (r.value, r.running_total) for r in rows if r.analysis == "running_totals"} == totals
    tiers = {r.tier: r.user_count for r in analytics.A.user_tiers(fact).collect()}
    assert {r.name: r.value for r in rows if r.analysis == "user_tiers"} == tiers


def test_marts_lag_after_a_load(spark, folder):
    row, = upkeep.mart_freshness(spark, folder).collect()
    newest = duck(folder, "SELECT max(date_trunc('hour', created_at)) FROM raw_events WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL").iloc[0, 0]
    assert row.newest_fact_hour == newest.to_pydatetime()
    assert row.hours_behind == (row.newest_event.replace(minute=0, second=0, microsecond=0) - row.newest_fact_hour).total_seconds() // 3600 > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repaired_store_holds_every_distinct_row_once(spark, data_root, name):
    sql = """WITH d AS (SELECT DISTINCT * FROM raw_events), c AS (SELECT id FROM d GROUP BY id HAVING count(*) > 1)
    SELECT source_file, count(*) AS rows_before, (SELECT count(*) FROM d WHERE d.source_file = r.source_file) AS rows_after,
           (SELECT count(DISTINCT id) FROM d WHERE d.source_file = r.source_file AND id IN (FROM c)) AS conflicting_ids
    FROM raw_events r GROUP BY source_file"""
    folder = os.path.join(data_root, name)
    assert_same_rows(upkeep.deduplicate_raw_store(spark, folder), duck(folder, sql))


def test_callers_query_over_stored_marts(spark, folder):
    want = duck(folder, f"""WITH {analytics.FACT_SQL} SELECT login, count(*) AS events FROM fact GROUP BY login ORDER BY events DESC, login LIMIT 500""")
    assert_same_rows(upkeep.adhoc_select_rows(spark, folder), want, ordered=True)
    with pytest.raises(ValueError):
        upkeep.adhoc_select_rows(spark, folder, "DROP TABLE fact_events")
