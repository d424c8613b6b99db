"""Schemas of the stored tables.

Parquet enforces no keys or NOT NULL, so these only fix column names and types;
the jobs keep keys unique by construction.
"""

from pyspark.sql import types as T

RAW_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

MANIFEST = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
])

# The manifest is stored as an append-only log; the newest entry (highest seq)
# per file is its state.  A null status is a tombstone that removes the entry.
# ``arrival`` tells which copy of the file the entry is about, where arrivals are known.
MANIFEST_LOG = T.StructType(MANIFEST.fields + [T.StructField("seq", T.LongType()), T.StructField("arrival", T.LongType())])

ARCHIVE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

REJECTED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# The quarantine also keeps the load run that met the line.
QUARANTINE = T.StructType(REJECTED_LINES.fields + [T.StructField("run_at", T.TimestampNTZType())])

DIM_TIME = T.StructType([
    T.StructField("time_id", T.LongType()),
    T.StructField("hour_bucket", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

DIM_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("login", T.StringType()),
])

DIM_REPOS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("org_name", T.StringType()),
])

DIM_EVENT_TYPES = T.StructType([
    T.StructField("event_type_id", T.LongType()),
    T.StructField("event_type_name", T.StringType()),
])

FACT_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("pr_action", T.StringType()),
    T.StructField("pr_merged", T.BooleanType()),
])

MART_SCHEMAS = {
    "dim_time": DIM_TIME,
    "dim_users": DIM_USERS,
    "dim_repos": DIM_REPOS,
    "dim_event_types": DIM_EVENT_TYPES,
    "fact_events": FACT_EVENTS,
}
