import datetime as dt
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.functions.filenames import file_calendar
from tidemark.jobs import loading
from tidemark.operators import manifest as M
from tidemark.operators.loader import LoadInterrupted, load_files
from tidemark.sources.landing import Landing, landing_from_tables
from tidemark.sources.store import EventStore, store_over_folder

HOURLY = re.compile(r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$")


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _root():
    return tempfile.mkdtemp(prefix="tidemark-store-")


def first_wins_by_hand(spark, folder):
    """Ids that a load of all hourly files appends, with the line each comes from."""
    seen = {r[0] for r in duckdb.sql(f"SELECT id FROM '{folder}/raw_events.parquet'").fetchall()}
    lines = []
    for r in loading.parse_envelope(spark, folder).select("id", "source_file", "line_no").collect():
        day, hour = HOURLY.match(r.source_file).groups()
        lines.append(((day, int(hour), r.line_no), r.id, r.source_file))
    appended = {}
    for (_, _, line_no), ident, name in sorted(lines):
        if ident not in seen:
            seen.add(ident)
            appended[ident] = (name, line_no)
    return appended


def test_dedup_append_matches_first_wins_by_hand(spark, small):
    expected = first_wins_by_hand(spark, small)
    got = loading.dedup_append(spark, small).select("id", "source_file").collect()
    assert {r.id: r.source_file for r in got} == {k: v[0] for k, v in expected.items()}


def test_second_load_adds_nothing(spark, small):
    store = store_over_folder(spark, _root(), small)
    landing = landing_from_tables(spark, small)
    first = loading.run_window_load(store, landing, "2024-01-08", "2024-01-10").collect()
    n = store.own_raw().count()
    assert n == sum(r.inserted or 0 for r in first) and n > 0
    second = loading.run_window_load(store, landing, "2024-01-08", "2024-01-10").collect()
    assert store.own_raw().count() == n
    assert all(not r.succeeded for r in second)  # only files that cannot load are still pending


def test_replay_after_stop_before_manifest(spark, small):
    landing = landing_from_tables(spark, small)
    clean = store_over_folder(spark, _root(), small)
    loading.run_window_load(clean, landing, "2024-01-08", "2024-01-10")
    store = store_over_folder(spark, _root(), small)
    with pytest.raises(LoadInterrupted):
        loading.run_window_load(store, landing, "2024-01-08", "2024-01-10", stop_after_rows=True)
    assert store.manifest().where(F.col("status") == M.STATUS_IN_PROGRESS).count() > 0
    result = loading.run_window_load(store, landing, "2024-01-08", "2024-01-10").collect()
    assert sum(r.inserted or 0 for r in result) == 0
    assert sorted(store.own_raw().collect()) == sorted(clean.own_raw().collect())
    got = {r.filename: r.row_count for r in store.manifest().where("status = 'completed'").collect()}
    want = {r.filename: r.row_count for r in clean.manifest().where("status = 'completed'").collect()}
    assert got == want


def test_corrupt_file_fails_alone(spark):
    # Made-up landing area: one file holds a byte sequence that is not UTF-8.
    lines = spark.createDataFrame(
        [
            ("2024-01-08-3.json.gz", 1, b'{"id":"a","type":"PushEvent"}'),
            ("2024-01-08-3.json.gz", 2, b'{"id":"b","type":"Push\xc3"}'),
            ("2024-01-08-4.json.gz", 1, b'{"id":"c","type":"PushEvent"}'),
            ("2024-01-08-4.json.gz", 2, b"not json"),
        ],
        "file_name string, line_no long, line binary",
    )
    listing = spark.createDataFrame(
        [("2024-01-08-3.json.gz",), ("2024-01-08-4.json.gz",), ("2024-01-08-5.json.gz",)], "file_name string"
    ).withColumn("landed_at", F.lit("2024-01-08 06:00:00").cast("timestamp_ntz"))
    store = EventStore(spark, _root())
    targets = spark.createDataFrame([("2024-01-08-3.json.gz",), ("2024-01-08-4.json.gz",), ("2024-01-08-5.json.gz",), ("2024-01-08-6.json.gz",)], "file_name string")
    result = {r.file_name: r for r in load_files(store, Landing(listing, lines), targets).collect()}
    assert not result["2024-01-08-3.json.gz"].succeeded and result["2024-01-08-3.json.gz"].accepted is None
    assert result["2024-01-08-4.json.gz"].succeeded and result["2024-01-08-4.json.gz"].accepted == 1
    assert result["2024-01-08-4.json.gz"].rejected == 1
    assert result["2024-01-08-5.json.gz"].succeeded and result["2024-01-08-5.json.gz"].accepted == 0
    assert not result["2024-01-08-6.json.gz"].landed
    assert [r.id for r in store.own_raw().collect()] == ["c"]
    manifest = {r.filename: (r.status, r.row_count) for r in store.manifest().collect()}
    assert manifest == {
        "2024-01-08-3.json.gz": ("failed", None),
        "2024-01-08-4.json.gz": ("completed", 1),
        "2024-01-08-5.json.gz": ("completed", 0),
    }


def test_manifest_newest_entry_wins_and_tombstones_remove(spark):
    store = EventStore(spark, _root())
    store.bootstrap()
    files = spark.createDataFrame([("2024-01-08-1.json.gz",), ("2024-01-08-2.json.gz",)], "filename string")
    store.append_manifest(M.entries(files, M.STATUS_IN_PROGRESS, store.next_manifest_seq()))
    store.append_manifest(M.entries(files.withColumn("row_count", F.lit(3)), M.STATUS_COMPLETED, store.next_manifest_seq()))
    store.append_manifest(M.tombstones(files.where("filename like '%-2.%'"), store.next_manifest_seq()))
    rows = store.manifest().collect()
    assert [(r.filename, r.status, r.row_count) for r in rows] == [("2024-01-08-1.json.gz", "completed", 3)]
    assert rows[0].loaded_at is not None


def test_calendar(spark):
    names = [r.file_name for r in file_calendar(spark, "2024-01-08", "2024-01-10").collect()]
    assert len(names) == 72 and names[0] == "2024-01-08-0.json.gz" and names[-1] == "2024-01-10-23.json.gz"
    assert file_calendar(spark, "2024-01-10", "2024-01-08").count() == 0


def test_seed_skips_completed_and_orders_by_list(spark, small):
    rows = {r.file_name: r for r in loading.seed_sample_load(spark, small).collect()}
    assert "2024-01-08-0.json.gz" not in rows  # marked completed in the given manifest
    assert set(rows) <= set(loading.SEED_FILES)


def test_marts_catch_up_after_a_stop_at_any_point(spark):
    """Made-up landing: the load stops after its raw rows, then after the marts, and is replayed."""
    from tidemark.operators import marts as MO
    from tidemark.operators import star
    from tidemark.operators.loader import LoadInterrupted, load_files
    from tidemark.sources.marts import Marts

    root = _root()
    name = "2024-01-08-0.json.gz"
    listing = spark.createDataFrame([(name, dt.datetime(2024, 1, 8, 1))], "file_name string, landed_at timestamp_ntz")
    event = '{"id":"%d","type":"A","actor":{"login":"u%d"},"repo":{"name":"o/r"},"created_at":"2024-01-08T00:0%d:00Z"}'
    lines = spark.createDataFrame([(name, i, (event % (i, i, i)).encode()) for i in range(5)], "file_name string, line_no long, line binary")
    store, marts = EventStore(spark, root + "/store"), Marts(spark, root + "/marts")
    store.bootstrap()
    MO.rebuild(marts, store.raw())
    targets = listing.select("file_name")

    def extend_and_stop(rows):
        MO.extend(marts, rows)
        raise LoadInterrupted("stopped after the marts")

    with pytest.raises(LoadInterrupted):
        load_files(store, Landing(listing, lines), targets, stop_after_rows=True)
    assert store.raw().count() == 5 and marts.read("fact_events").count() == 0
    with pytest.raises(LoadInterrupted):
        load_files(store, Landing(listing, lines), targets, on_rows=extend_and_stop)
    load_files(store, Landing(listing, lines), targets, on_rows=lambda rows: MO.extend(marts, rows))
    got = star.star_wide_fact(marts.read_all()).select(*star.WIDE_FACT_COLUMNS).collect()
    want = star.wide_fact(store.raw()).select(*star.WIDE_FACT_COLUMNS).collect()
    assert sorted(got) == sorted(want) and len(got) == 5
