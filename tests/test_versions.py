import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs import upkeep
from tidemark.jobs.loading import run_window_load
from tidemark.operators import marts as MO
from tidemark.operators import star
from tidemark.sources.landing import landing_from_tables
from tidemark.sources.marts import MART_NAMES, Marts
from tidemark.sources.store import store_over_folder
from tidemark.sources.versions import ReplacedMeanwhile, VersionedTables

NUMBERS = T.StructType([T.StructField("n", T.LongType())])


@pytest.fixture
def tables(spark):
    root = tempfile.mkdtemp(prefix="tidemark-versions-")
    spark.range(3).toDF("n").write.parquet(f"{root}/given")
    return VersionedTables(spark, f"{root}/tables", {"numbers": NUMBERS}, {"numbers": f"{root}/given"})


def numbers(df):
    return sorted(r.n for r in df.collect())


def some(spark, *values):
    return {"numbers": spark.createDataFrame([(v,) for v in values], NUMBERS)}


def test_replacing_keeps_old_readers_and_later_rows(spark, tables):
    tables.append(some(spark, 10))
    before = tables.versions()
    reader = tables.read("numbers")
    tables.append(some(spark, 11))
    tables.replace(some(spark, 7, 8), before)
    assert numbers(tables.read("numbers")) == [7, 8, 11]
    assert numbers(reader) == [0, 1, 2, 10]
    with pytest.raises(ReplacedMeanwhile):
        tables.replace(some(spark, 9), before)
    assert numbers(tables.read("numbers")) == [7, 8, 11] == numbers(tables.read("numbers", own=True))


def test_an_uncommitted_write_stays_unseen(spark, tables):
    tables.write(some(spark, 5))
    assert numbers(tables.read("numbers")) == [0, 1, 2] and numbers(tables.read("numbers", own=True)) == []


def test_many_increments_are_one_scan(spark):
    marts = Marts(spark, tempfile.mkdtemp(prefix="tidemark-increments-"))
    raw = "id string, event_type string, actor_login string, repo_name string, created_at timestamp_ntz, payload string, source_file string"
    # made-up events, two a day
    event = lambda i: (str(i), "A", f"u{i}", "o/r", None, "{}", "f")
    for i in range(6):
        rows = spark.createDataFrame([event(2 * i), event(2 * i + 1)], raw).withColumn("created_at", F.lit(f"2024-01-0{i + 1} 05:00").cast("timestamp_ntz"))
        MO.extend(marts, rows)
    for name, rows in marts.read_all().items():
        assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1, name
    assert marts.read("fact_events").count() == 12
    one_day = marts.fact_with_day().where("day = DATE'2024-01-03'")
    assert one_day.count() == 2 and "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().toString()


def test_compaction_changes_no_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = store_over_folder(spark, tempfile.mkdtemp(), folder)
    marts = Marts(spark, tempfile.mkdtemp())
    store.bootstrap()
    MO.rebuild(marts, store.raw())
    landing = landing_from_tables(spark, folder)
    for day in ("2024-01-08", "2024-01-09"):
        run_window_load(store, landing, day, day, on_rows=lambda rows: MO.extend(marts, rows))
    rows = lambda: [sorted(map(str, table.collect())) for table in (store.raw(), *marts.read_all().values())]
    before = rows()
    files = store.tables.compact(["raw_events"]) | marts.compact(MART_NAMES)
    assert rows() == before and all(after <= first for first, after in files.values()) and files["raw_events"][1] < files["raw_events"][0]
    # loads and refreshes go on as before
    run_window_load(store, landing, "2024-01-10", "2024-01-10", on_rows=lambda rows: MO.extend(marts, rows))
    got = star.star_wide_fact(marts.read_all()).select(*star.WIDE_FACT_COLUMNS)
    want = star.wide_fact(store.raw()).select(*star.WIDE_FACT_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_recovery_loads_what_is_on_the_worklist(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.file_name: r for r in upkeep.recover_files(spark, folder).collect()}
    work = {r.file_name: r for r in upkeep.recovery_worklist(spark, folder).collect()}
    assert {name: r.reason for name, r in got.items()} == {name: r.reason for name, r in work.items()}
    for name, r in got.items():
        assert (r.outcome == "not_landed") == (not work[name].landed)
        assert (r.accepted is None) == (r.inserted is None) == (r.outcome != "loaded")
    assert {r.outcome for r in got.values()} == {"loaded", "failed", "not_landed"} and sum(r.inserted or 0 for r in got.values()) > 0
