"""Ad-hoc SQL jobs: screening stored requests and running the accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators import star
from tidemark.plans.adhoc import run_side_by_side, screen
from tidemark.sources.tables import read_table


def adhoc_sql_screen(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored request: would the read-only query tool run it, and why not."""
    return screen(read_table(spark, folder, "sql_requests")).select("request_id", "accepted", "cleaned_sql", "reason")


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the store and the marts (built from it) as temporary views."""
    raw = read_table(spark, folder, "raw_events")
    views = {
        "raw_events": raw,
        "ingestion_manifest": read_table(spark, folder, "ingestion_manifest"),
        "dim_time": star.dim_time(raw),
        "dim_users": star.dim_users(raw),
        "dim_repos": star.dim_repos(raw),
        "dim_event_types": star.dim_event_types(raw),
        "fact_events": star.fact_events(raw),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


RESULT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.StringType()),
    T.StructField("error", T.StringType()),
])


def adhoc_select(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored request through the read-only query tool (500 rows, 10 s).

    One row per request: accepted by the screen, whether it ran, the rows it
    returned and their column names, or the error.  The requests are a small log
    of texts; the accepted ones run side by side.
    """
    register_views(spark, folder)
    screened = adhoc_sql_screen(spark, folder).orderBy("request_id").collect()
    accepted = [r for r in screened if r.accepted]
    out = [(r.request_id, False, False, None, None, r.reason) for r in screened if not r.accepted]
    for r, found in zip(accepted, run_side_by_side(spark, [r.cleaned_sql for r in accepted])):
        if isinstance(found, ValueError):
            out.append((r.request_id, True, False, None, None, str(found)))
        else:
            out.append((r.request_id, True, True, len(found), ",".join(found[0].__fields__) if found else None, None))
    return spark.createDataFrame(out, RESULT_SCHEMA)
