"""Expressions shared by the analyses: hour buckets, surrogate keys, merge rates, tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contribution tiers by the number of distinct event types a user performed.
TIER_SINGLE = "single-type"
TIER_MULTI = "multi-type"
TIER_POWER = "power user"

PULL_REQUEST_EVENT = "PullRequestEvent"


def hour_bucket(ts: Column) -> Column:
    """Start of the hour of a zoneless timestamp, kept zoneless."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def hour_key(bucket: Column) -> Column:
    """Surrogate key of an hour: whole hours since 1970-01-01 00:00 (UTC wall time)."""
    return F.floor(F.unix_micros(bucket.cast("timestamp")) / F.lit(3_600_000_000)).cast("long")


def name_key(name: Column) -> Column:
    """Surrogate key of a named member: a 64-bit hash of its exact natural key.

    Computed independently on every executor and stable across rebuilds, so the
    fact can carry keys without joining the dimensions.  Uniqueness is checked
    when the marts are published.
    """
    return F.xxhash64(name)


def org_of(repo_name: Column) -> Column:
    """Owner prefix of ``owner/name``: text before the first '/', or the whole name."""
    return F.split_part(repo_name, F.lit("/"), F.lit(1))


def tier_of(distinct_types: Column) -> Column:
    return (
        F.when(distinct_types == 1, F.lit(TIER_SINGLE))
        .when(distinct_types.between(2, 4), F.lit(TIER_MULTI))
        .otherwise(F.lit(TIER_POWER))
    )


def merge_rate_pct(merged: Column, closed: Column) -> Column:
    """``round(100 * merged / closed, 2)`` computed exactly in decimal, half up.

    Null when nothing was closed.  Doubles would round 23/160 to 14.37.
    """
    exact = F.try_divide(merged.cast("decimal(20,0)") * F.lit(100), closed.cast("decimal(20,0)"))
    return F.round(exact, 2).cast("decimal(5,2)")
