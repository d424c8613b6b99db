import os
import tempfile

from tidemark.operators.dedup import with_indexed_flag
from tidemark.sources.store import EventStore, store_over_folder


def flags(store, firsts):
    return {r.id: r.already_stored for r in with_indexed_flag(firsts, store.ids).collect()}


def test_index_answers_for_all_stored_rows(spark, data_root):
    root = tempfile.mkdtemp()
    store = store_over_folder(spark, root, os.path.join(data_root, "sf0.001"))
    given = [r.id for r in store.raw().select("id").limit(50).collect()]
    firsts = spark.createDataFrame([(i,) for i in {*given, "new", "newer"}], "id string")
    want = dict.fromkeys(given, True) | {"new": False, "newer": False}
    store.index_ids()
    assert flags(store, firsts) == want
    # rows count from the moment they are stored, indexed or not
    store.append_raw(store.raw().limit(1).selectExpr("'new' AS id", "* EXCEPT (id)"))
    assert flags(store, firsts) == want | {"new": True}
    store.index_ids()
    assert flags(store, firsts) == want | {"new": True} and store.ids.uncovered() == []
    again = EventStore(spark, store.root, base_raw=store.base_raw)
    again.index_ids()
    assert flags(again, firsts) == want | {"new": True}


def test_stored_ids_are_not_shuffled(spark, data_root):
    store = store_over_folder(spark, tempfile.mkdtemp(), os.path.join(data_root, "sf0.001"))
    store.index_ids()
    asked = spark.range(1000).selectExpr("string(id) AS id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.ids.known(asked)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    scan = plan.index("FileScan")
    assert plan.index("Exchange") < scan, "the exchange belongs to the ids that are looked up"
    assert "Range (0, 1000" in plan[plan.index("Exchange"):scan]
