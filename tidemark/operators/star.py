"""The star schema: four dimensions and the event fact, derived from the raw store.

Surrogate keys are hashes of the natural keys (``time_id`` is hours since the
epoch), so every executor computes the same key independently: the fact carries
its keys without joining the dimensions, and no global numbering moves a
dimension into one task.  Equality with the join formulation is tested.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import hour_bucket, hour_key, name_key, org_of

log = logging.getLogger(__name__)

# Only two payload fields reach the fact; parsing with a pruned schema skips the rest.
PAYLOAD_FIELDS = "action string, pull_request struct<merged: string>"

WIDE_FACT_COLUMNS = [
    "event_id", "event_type_name", "login", "repo_name", "hour_bucket", "org_name", "pr_action", "pr_merged",
]


def merged_flag(text: Column) -> Column:
    """``pull_request.merged`` as a boolean: JSON true/false (or exactly that text), null when
    absent or JSON null.  Any other value fails the job rather than guessing."""
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(text == "true", F.lit(True))
        .when(text == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("payload pull_request.merged is not a boolean: "), text)))
    )


def row_digest(raw: DataFrame) -> Column:
    """Digest of a whole stored row: tells exact repeats from rows that merely share an id."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in raw.columns])


def fact_rows(raw: DataFrame, with_payload: bool = True, repeats: bool = False, keep: list[str] = ()) -> DataFrame:
    """Distinct stored events that the fact keeps, with natural keys.

    Keeps events whose actor, repo and time are all present.  Rows equal in every
    column count once; rows that share an id but differ are all kept.
    ``with_payload=False`` leaves out the two payload fields, so analyses that only
    count events never parse payloads.  ``repeats=True`` keeps exact repeats, which
    saves the shuffle where they cannot change a result (distinct counts).  ``keep``
    names further columns to keep.
    Columns: ``event_id``, ``event_type_name``, ``login``, ``repo_name``,
    ``hour_bucket`` (+ ``pr_action``, ``pr_merged``).
    """
    kept = raw.where(
        F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull() & F.col("created_at").isNotNull()
    )
    cols = [
        F.col("id").alias("event_id"),
        F.col("event_type").alias("event_type_name"),
        F.col("actor_login").alias("login"),
        "repo_name",
        hour_bucket(F.col("created_at")).alias("hour_bucket"),
        *keep,
    ]
    if with_payload:
        fields = F.from_json(F.col("payload"), PAYLOAD_FIELDS)
        cols += [
            fields["action"].alias("pr_action"),
            fields["pull_request"]["merged"].alias("pr_merged_text"),
        ]
    if repeats:
        rows = kept.select(*cols)
    else:
        # Distinct before interpreting the merged flag, so repeated rows are checked once.
        rows = kept.select(*cols, row_digest(raw).alias("_digest")).distinct().drop("_digest")
    if with_payload:
        rows = rows.withColumn("pr_merged", merged_flag(F.col("pr_merged_text"))).drop("pr_merged_text")
    return rows


def wide_fact(raw: DataFrame, with_payload: bool = True, repeats: bool = False, keep: list[str] = ()) -> DataFrame:
    """The fact at event grain with natural keys and ``org_name``.

    This is what every analysis reads.  It equals the stored fact joined to its
    four dimensions.
    """
    return fact_rows(raw, with_payload, repeats, keep).withColumn("org_name", org_of(F.col("repo_name")))


def files_with_copies(raw: DataFrame) -> list[str]:
    """Source files of which some event id is stored more than once: none in a healthy store.

    Reads and shuffles ids only; the answer has 24 names a day at most.
    """
    ids = raw.groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return [r.source_file for r in ids.select("source_file").distinct().collect()]


def counting_fact(raw: DataFrame, with_payload: bool = False) -> DataFrame:
    """The wide fact for counting events: every stored row, with a ``weight`` to add up instead of the rows.

    Rows that are stored more than once are not gathered to leave the copies out.  They
    count as often as they are stored, and one row for each takes its surplus copies off
    again (``weight`` below zero).  Only files that hold repeated ids are read for that,
    so rows are combined where they are read, and no payload is, but for these files.
    """
    fact = wide_fact(raw, with_payload, repeats=True).withColumn("weight", F.lit(1).cast("long"))
    names = files_with_copies(raw)
    if not names:
        return fact
    part = raw.where(F.col("source_file").isin([n for n in names if n is not None]) | (F.col("source_file").isNull() if None in names else F.lit(False)))
    rows = wide_fact(part.withColumn("digest", row_digest(part)), with_payload, repeats=True, keep=["digest"])
    surplus = rows.groupBy(*rows.columns).agg((1 - F.count(F.lit(1))).alias("weight")).where("weight < 0")
    return fact.union(surplus.select(*fact.columns))


def conflicting_ids(raw: DataFrame) -> DataFrame:
    """Event ids that carry differing stored rows.  Digests are combined before the
    shuffle, so an id with very many copies stays small."""
    digest = row_digest(raw)
    return raw.groupBy("id").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).where("a != b").select("id")


def report_conflicts(raw: DataFrame) -> int:
    """Log how many event ids carry differing stored rows, with a few of them; returns the number."""
    found = conflicting_ids(raw).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).first()
    if found.n:
        log.warning("%d event ids carry differing stored rows, from %s to %s", found.n, found.low, found.high)
    return found.n


def dim_time(raw: DataFrame) -> DataFrame:
    """One member per hour in which some stored event happened (no gap filling)."""
    hours = raw.where(F.col("created_at").isNotNull()).select(hour_bucket(F.col("created_at")).alias("hour_bucket"))
    return hours.distinct().select(
        hour_key(F.col("hour_bucket")).alias("time_id"),
        "hour_bucket",
        F.to_date("hour_bucket").alias("day"),
        F.month("hour_bucket").alias("month"),
        F.year("hour_bucket").alias("year"),
    )


def dim_users(raw: DataFrame) -> DataFrame:
    """One member per distinct, exactly compared, non-null actor login."""
    logins = raw.where(F.col("actor_login").isNotNull()).select(F.col("actor_login").alias("login")).distinct()
    return logins.select(name_key(F.col("login")).alias("user_id"), "login")


def dim_repos(raw: DataFrame) -> DataFrame:
    """One member per distinct non-null repo name, with its owner prefix as ``org_name``."""
    names = raw.where(F.col("repo_name").isNotNull()).select("repo_name").distinct()
    return names.select(name_key(F.col("repo_name")).alias("repo_id"), "repo_name", org_of(F.col("repo_name")).alias("org_name"))


def dim_event_types(raw: DataFrame) -> DataFrame:
    """One member per distinct event type name; the set is open."""
    names = raw.where(F.col("event_type").isNotNull()).select(F.col("event_type").alias("event_type_name")).distinct()
    return names.select(name_key(F.col("event_type_name")).alias("event_type_id"), "event_type_name")


def fact_events(raw: DataFrame) -> DataFrame:
    """The event fact with four surrogate keys, ``org_name`` and two payload fields."""
    return wide_fact(raw, with_payload=True).select(
        "event_id",
        name_key(F.col("event_type_name")).alias("event_type_id"),
        name_key(F.col("login")).alias("user_id"),
        name_key(F.col("repo_name")).alias("repo_id"),
        hour_key(F.col("hour_bucket")).alias("time_id"),
        "org_name",
        "pr_action",
        "pr_merged",
    )


def fact_events_by_joins(raw: DataFrame) -> DataFrame:
    """The fact built the classic way, by joining raw rows to the four dimensions.

    Equivalent to :func:`fact_events`; kept as an independent formulation that tests
    compare against.
    """
    fields = F.from_json(F.col("payload"), PAYLOAD_FIELDS)
    base = raw.select(
        "id", "event_type", "actor_login", "repo_name",
        hour_bucket(F.col("created_at")).alias("hour_bucket"),
        fields["action"].alias("pr_action"),
        merged_flag(fields["pull_request"]["merged"]).alias("pr_merged"), row_digest(raw).alias("digest"),
    ).distinct()
    t, u, r, e = dim_time(raw), dim_users(raw), dim_repos(raw), dim_event_types(raw)
    return (
        base.join(e, base.event_type == e.event_type_name)
        .join(u, base.actor_login == u.login)
        .join(r, "repo_name")
        .join(t, "hour_bucket")
        .select(
            F.col("id").alias("event_id"), "event_type_id", "user_id", "repo_id", "time_id",
            "org_name", "pr_action", "pr_merged",
        )
    )


def star_wide_fact(marts: dict[str, DataFrame]) -> DataFrame:
    """Wide fact from stored marts: the fact joined to its four dimensions by key.

    The hour dimension has one row per hour of the archive (8,784 a year at most),
    so it is broadcast.  Users and repositories can be large; their joins are left
    to adaptive execution, which broadcasts what turns out small at run time and
    splits a skewed key (a very busy repository) otherwise.
    """
    f = marts["fact_events"]
    return (
        f.join(marts["dim_event_types"], "event_type_id")
        .join(marts["dim_users"], "user_id")
        .join(marts["dim_repos"].drop("org_name"), "repo_id")
        .join(F.broadcast(marts["dim_time"].select("time_id", "hour_bucket")), "time_id")
        .select(*WIDE_FACT_COLUMNS)
    )
