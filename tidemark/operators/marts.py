"""Building, validating and incrementally extending the star-schema marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import star
from tidemark.sources.marts import Marts

KEYS = {
    "dim_time": ("time_id", "hour_bucket"),
    "dim_users": ("user_id", "login"),
    "dim_repos": ("repo_id", "repo_name"),
    "dim_event_types": ("event_type_id", "event_type_name"),
}


def build(raw: DataFrame) -> dict[str, DataFrame]:
    """The five marts from the raw store."""
    return {
        "dim_time": star.dim_time(raw),
        "dim_users": star.dim_users(raw),
        "dim_repos": star.dim_repos(raw),
        "dim_event_types": star.dim_event_types(raw),
        "fact_events": star.fact_events(raw),
    }


def key_collisions(dims: dict[str, DataFrame]) -> DataFrame:
    """Derived keys shared by two different members, over all dimensions."""
    parts = []
    for name, (key, natural) in KEYS.items():
        d = dims[name]
        parts.append(
            d.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1").select(
                F.lit(name).alias("dimension"), F.col(key).alias("key"), "members"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild(marts: Marts, raw: DataFrame) -> int:
    """Full refresh: build all five marts, check keys are unique, publish together.

    Ids that carry differing stored rows keep a fact row for each and are reported.
    """
    star.report_conflicts(raw)
    before = marts.versions()
    written = marts.write(build(raw))
    collisions = key_collisions({name: marts.read(name, written) for name in KEYS}).limit(5).collect()
    if collisions:
        raise ValueError(f"surrogate key collision, marts not published: {collisions}")
    return marts.commit(written, before)


def extend(marts: Marts, new_raw: DataFrame) -> int:
    """Add the members and fact rows of appended raw events that the marts lack, keeping existing keys.

    ``new_raw`` may hold events that an interrupted earlier call has already added:
    those whose id the fact has are left out.  Only the fact's days that the new
    events fall on are looked at.
    """
    current = marts.read_all()
    fresh = build(new_raw)
    additions = {}
    for name, (key, natural) in KEYS.items():
        added = fresh[name].join(current[name].select(natural), natural, "left_anti")
        taken = added.join(current[name].select(key), key, "left_semi").limit(5).collect()
        if taken:
            raise ValueError(f"surrogate key collision in {name}, marts not extended: {taken}")
        additions[name] = added
    # the days that occur, one or two for most loads: a late event does not open the days between
    day = F.to_date(F.timestamp_seconds(F.col("time_id") * 3600))
    days = [r.day for r in fresh["fact_events"].select(day.alias("day")).distinct().collect()]
    known = marts.fact_with_day().where(F.col("day").isin(days)).select("event_id")
    additions["fact_events"] = fresh["fact_events"].join(known, "event_id", "left_anti")
    return marts.append(additions)
