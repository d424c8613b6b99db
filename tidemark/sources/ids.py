"""Index of the event ids in a raw store: a table bucketed by id, so a load looks its ids up without shuffling the stored ones.

The index says which versions of the raw rows it covers.  Rows appended since then are
read themselves until :meth:`IdIndex.update` takes them in, so a stop between storing
rows and indexing them loses and doubles nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import list_files, read_json, write_json
from tidemark.sources.versions import VersionedTables

# Ids in a bucket when the index is created: some ten megabytes, with room to grow a hundredfold.
IDS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8


class IdIndex:
    """Index kept in the folder ``root`` of the ``raw_events`` that ``tables`` hold."""

    def __init__(self, spark: SparkSession, root: str, tables: VersionedTables):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.name = None
        states = self.states()
        if states:
            self.open(states[0]["buckets"])

    def states(self) -> list[dict]:
        return [read_json(path) for path, name, _ in list_files(f"{self.root}/_covered") if name.endswith(".json")]

    def open(self, buckets: int) -> None:
        """Give the indexed files a table name in this session; their buckets are known by the table only."""
        self.buckets = buckets
        self.name = f"tidemark_ids_{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {self.name} (id STRING) USING parquet CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS LOCATION '{self.root}/ids'")

    def uncovered(self) -> list[str]:
        covered = {version for state in self.states() for version in state["versions"]}
        return [version for version in self.tables.versions()["raw_events"] if version not in covered]

    def update(self) -> None:
        """Take in the ids of all raw rows that are not indexed yet."""
        versions = self.uncovered()
        if self.name is not None and not versions:
            return
        ids = self.tables.read("raw_events", {"raw_events": versions}).select("id").where("id IS NOT NULL").distinct()
        if self.name is None:
            self.open(max(LEAST_BUCKETS, -(-ids.count() // IDS_PER_BUCKET)))
        ids.repartition(self.buckets, "id").sortWithinPartitions("id").write.insertInto(self.name)
        write_json(f"{self.root}/_covered", f"{uuid.uuid4().hex}.json", {"buckets": self.buckets, "versions": versions})

    def known(self, ids: DataFrame) -> DataFrame:
        """Those of the given distinct ids that the store holds.

        Only the given ids are shuffled, into the index's buckets.
        """
        asked = ids.select("id").repartition(self.buckets, "id")
        found = asked.join(self.spark.table(self.name), "id", "left_semi")
        versions = self.uncovered()
        if versions:
            recent = self.tables.read("raw_events", {"raw_events": versions}).select("id")
            found = found.union(ids.select("id").join(recent, "id", "left_semi")).distinct()
        return found
