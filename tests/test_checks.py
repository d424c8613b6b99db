import os

import pytest

from tidemark.jobs import audit, checks, loading, marts

from .helpers import assert_same_rows, duck
from .test_loading import first_wins_by_hand

CASES = [
    (checks.check_row_count, checks.CHECK_ROW_COUNT_SQL),
    (checks.check_completed_files, checks.CHECK_COMPLETED_FILES_SQL),
    (checks.check_duplicate_ids, checks.CHECK_DUPLICATE_IDS_SQL),
    (checks.check_event_types, checks.CHECK_EVENT_TYPES_SQL),
    (checks.check_manifest_counts, checks.CHECK_MANIFEST_COUNTS_SQL),
    (checks.load_health_report, checks.LOAD_HEALTH_REPORT_SQL),
    (audit.landing_reconciliation, audit.LANDING_RECONCILIATION_SQL),
    (audit.missing_landed_files, audit.MISSING_LANDED_FILES_SQL),
    (audit.recovery_worklist, audit.RECOVERY_WORKLIST_SQL),
    (audit.late_events_by_file, audit.LATE_EVENTS_BY_FILE_SQL),
    (loading.pending_files, audit.PENDING_FILES_SQL),
    (marts.dim_time, marts.DIM_TIME_SQL),
    (marts.fact_loss_by_reason, marts.FACT_LOSS_BY_REASON_SQL),
    (marts.partition_raw_by_month, marts.PARTITION_RAW_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_file_load_counts_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = audit.file_load_counts(spark, folder).collect()
    lines = dict(duck(folder, "SELECT file_name, count(*) FROM archive_lines GROUP BY 1").values.tolist())
    for r in rows:
        assert r.blank + r.accepted + r.rejected == lines[r.file_name]
    appended = first_wins_by_hand(spark, folder)
    accepted = sum(r.accepted for r in rows)
    assert accepted - sum(r.repeated_in_load for r in rows) - sum(r.already_stored for r in rows) <= len(appended)


def test_duplicate_resolution_names_the_appended_line(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    appended = first_wins_by_hand(spark, folder)
    for r in audit.duplicate_id_resolution(spark, folder).collect():
        if r.already_stored:
            assert r.id not in appended and r.winner_file is None
        else:
            assert r.lines > 1 and appended[r.id] == (r.winner_file, r.winner_line_no)


def test_surrogate_keys_healthy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for r in marts.check_surrogate_keys(spark, folder).collect():
        assert r.members == r.distinct_keys and r.fact_unmatched == 0
    metrics = {r.metric: r.value for r in marts.post_transform_checks(spark, folder).collect()}
    assert metrics["dangling_fact_keys"] == 0.0
    assert metrics["fact_rows"] + metrics["raw_without_fact"] >= metrics["distinct_raw_ids"]
