"""Reports and single-file jobs, compared with plain SQL or with what the loader's parts say."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.envelope import REASON_GROUPS
from tidemark.jobs import analytics, loading
from tidemark.sources.tables import read_table

from .helpers import duck


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_estimated_users_are_close(spark, sf_dir):
    exact = {r.day: r.active_users for r in analytics.daily_active_users(spark, sf_dir).collect()}
    estimated = {r.day: r.active_users_estimate for r in analytics.approx_daily_active_users(spark, sf_dir).collect()}
    assert estimated.keys() == exact.keys() and len(exact) > 5
    assert all(abs(estimated[day] - n) <= max(1, 0.05 * n) for day, n in exact.items())


def test_heavy_repositories_of_a_range(spark, sf_dir):
    start, end = "2024-01-02 06:00", "2024-01-04 18:00"
    rows = duck(sf_dir, f"""WITH {analytics.FACT_SQL}, c AS (SELECT repo_name, count(*) AS n FROM fact
        WHERE hour_bucket BETWEEN '{start}' AND '{end}' GROUP BY repo_name)
        SELECT repo_name, n FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)""")
    got = {r.repo_name: r.estimated_events for r in analytics.approx_top_repos_in_range(spark, sf_dir, start, end).collect()}
    assert got == dict(zip(rows.repo_name, rows.n.astype(float))) and got


def test_rejected_lines_by_reason_and_by_run(spark, folder):
    rejected = loading.reject_rows(spark, folder).collect()
    by_reason = {(r.source_file, r.reason): r.lines for r in loading.rejects_by_reason(spark, folder).collect()}
    assert sum(by_reason.values()) == len(rejected) > 0
    assert all(n == sum((r.source_file, r.reason) == key for r in rejected) for key, n in by_reason.items())

    group = {fine: coarse for coarse, all_fine in REASON_GROUPS.items() for fine in all_fine}
    runs = duck(folder, """SELECT file_name, CASE WHEN landed_at = date_trunc('hour', landed_at) THEN landed_at
        ELSE date_trunc('hour', landed_at) + INTERVAL 1 HOUR END AS run_at FROM landed_files
        WHERE file_name NOT IN (SELECT filename FROM ingestion_manifest WHERE status = 'completed')""")
    run_of = dict(zip(runs.file_name, runs.run_at))
    want = {}
    for r in rejected:
        if r.source_file in run_of:
            key = run_of[r.source_file].to_pydatetime(), group[r.reason]
            want[key] = want.get(key, 0) + 1
    assert {(r.run_at, r.reason): r.lines for r in loading.quarantine_growth(spark, folder).collect()} == want and want


def test_tallies_sum_up_the_windowed_load(spark, folder):
    row, = loading.load_tallies(spark, folder).collect()
    files = loading.load_archive_window(spark, folder).collect()
    done = [r for r in files if r.succeeded]
    assert (row.files_total, row.files_pending, row.files_succeeded, row.files_failed) == (72, len(files), len(done), len(files) - len(done))
    assert row.files_completed_before == 72 - len(files)
    assert (row.lines_accepted, row.lines_skipped) == (sum(r.accepted for r in done), sum(r.rejected for r in done))


def test_reloading_a_file_adds_only_new_ids(spark, folder):
    name = "2024-01-08-0.json.gz"
    known = {r.id for r in read_table(spark, folder, "raw_events").select("id").collect()}
    lines = loading.parse_envelope(spark, folder).where(F.col("source_file") == name).orderBy("line_no").collect()
    first = {}
    for r in lines:
        if r.id not in known:
            first.setdefault(r.id, r.event_type)
    got = loading.reload_file(spark, folder, name).collect()
    assert {r.id: r.event_type for r in got} == first and len(got) == len(first)
