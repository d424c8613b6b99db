"""Published marts: the five star-schema tables, switched all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import MART_SCHEMAS
from tidemark.sources.versions import VersionedTables

MART_NAMES = ["dim_time", "dim_users", "dim_repos", "dim_event_types", "fact_events"]
DAY = T.StructField("day", T.DateType())


class Marts(VersionedTables):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, MART_SCHEMAS)

    def partition_fields(self, name: str) -> list[T.StructField]:
        return [DAY] if name == "fact_events" else []

    def write_table(self, name: str, rows: DataFrame, path: str) -> None:
        """Write a mart; the fact by the day of its hour key, sorted by event type and repository.

        Day filters then prune folders and the common filters skip row groups.  A
        rebalance by day before the write gives each task few days (not every task a
        file for every day), and adaptive execution splits a very large day over
        several tasks.
        """
        if name != "fact_events":
            return super().write_table(name, rows, path)
        day = F.to_date(F.timestamp_seconds(F.col("time_id") * F.lit(3600)))
        by_day = rows.withColumn("day", day).hint("rebalance", "day").sortWithinPartitions("day", "event_type_id", "repo_id")
        by_day.write.partitionBy("day").parquet(path)

    def read_all(self, versions: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        versions = versions or self.versions()
        return {name: self.read(name, versions) for name in MART_NAMES}

    def fact_with_day(self) -> DataFrame:
        """The fact with the day that its files are partitioned by."""
        return self.read("fact_events", extra=[DAY])

    def counts(self) -> DataFrame:
        """Rows per published mart."""
        parts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                 for name, rows in self.read_all().items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
