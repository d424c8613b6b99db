"""The event store: plain Parquet folders for the raw layer, the manifest log,
quarantined lines and published marts.

A store may sit on top of existing tables (``base_raw``, ``base_manifest``): they
are read as they are and never rewritten; new rows go into the store's own
folders.  Writers append whole Spark jobs, raw rows before manifest entries, so a
stop between the two leaves the file pending and its replay adds no row twice.
Raw rows are kept as versions (:mod:`tidemark.sources.versions`), so they can be
repaired or compacted while others read them.  One load at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tidemark import schemas
from tidemark.operators import manifest as M
from tidemark.session import configure
from tidemark.sources.ids import IdIndex
from tidemark.sources.tables import table_path
from tidemark.sources.versions import VersionedTables


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except AnalysisException:
        return False


@dataclass
class EventStore:
    spark: SparkSession
    root: str
    base_raw: str | None = None
    base_manifest: str | None = None

    def __post_init__(self):
        configure(self.spark)
        self.root = self.root.rstrip("/")
        given = {"raw_events": self.base_raw} if self.base_raw else {}
        self.ids: IdIndex | None = None
        self.tables = VersionedTables(self.spark, f"{self.root}/raw", {"raw_events": schemas.RAW_EVENTS}, given)

    # Locations -------------------------------------------------------------
    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/manifest_log"

    @property
    def rejected_dir(self) -> str:
        return f"{self.root}/rejected_lines"

    def staging_dir(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    # Bootstrap -------------------------------------------------------------
    def bootstrap(self) -> list[str]:
        """Create the store's tables that do not exist yet; existing ones are kept."""
        created = []
        for path, schema in (
            (self.manifest_dir, schemas.MANIFEST_LOG),
            (self.rejected_dir, schemas.QUARANTINE),
        ):
            if not path_exists(self.spark, path):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(path)
                created.append(path)
        return created

    # Reads -----------------------------------------------------------------
    def _read(self, path: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def own_raw(self) -> DataFrame:
        """The rows written to this store, without those of a table it was laid over."""
        return self.tables.read("raw_events", own=True)

    def raw(self) -> DataFrame:
        return self.tables.read("raw_events")

    def manifest_log(self) -> DataFrame:
        own = self._read(self.manifest_dir, schemas.MANIFEST_LOG)
        if self.base_manifest:
            return M.as_log(self._read(self.base_manifest, schemas.MANIFEST), 0).unionByName(own)
        return own

    def manifest(self) -> DataFrame:
        return M.latest(self.manifest_log()).select(*schemas.MANIFEST.fieldNames())

    def next_manifest_seq(self) -> int:
        """A number above all in the manifest log, so that no writer's clock decides which entry is the newest."""
        return (self._read(self.manifest_dir, schemas.MANIFEST_LOG).agg({"seq": "max"}).first()[0] or 0) + 1

    def rejected(self) -> DataFrame:
        return self._read(self.rejected_dir, schemas.QUARANTINE)

    # Writes ----------------------------------------------------------------
    def index_ids(self) -> None:
        """Index the stored ids, or take new ones into the index; loads of this store then look ids up in it.

        Worth it for a store that takes many loads.
        """
        self.ids = self.ids or IdIndex(self.spark, f"{self.root}/id-index", self.tables)
        self.ids.update()

    def append_raw(self, rows: DataFrame) -> None:
        self.tables.append({"raw_events": rows})

    def append_manifest(self, log_entries: DataFrame) -> None:
        log_entries.select(*schemas.MANIFEST_LOG.fieldNames()).write.mode("append").parquet(self.manifest_dir)

    def append_rejected(self, rows: DataFrame) -> None:
        rows.select(*schemas.QUARANTINE.fieldNames()).write.mode("append").parquet(self.rejected_dir)

    def write_staging(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once and read it back, cutting its lineage.

        Later steps (appends, counts, manifest entries) then see one fixed result,
        not a lazy plan that would re-read the store they are changing.
        """
        path = self.staging_dir(label)
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def store_over_folder(spark: SparkSession, root: str, folder: str) -> EventStore:
    """A store at ``root`` whose existing raw events and manifest are the tables of ``folder``."""
    return EventStore(
        spark, root, base_raw=table_path(folder, "raw_events"), base_manifest=table_path(folder, "ingestion_manifest")
    )
