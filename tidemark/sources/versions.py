"""Tables kept as a set of written folders, changed by commits that readers see whole.

A writer puts its rows into new folders and then adds one small file to the commit log:
which folders join a table and which leave it.  Readers take the folders of the commits
they find, so they see the old or the new tables and never a mix, and what they read
stays in place.  An interrupted write leaves no commit.  Appending writers do not get in
each other's way; of two that replace the same folders the first wins, and the later
commit is void.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.files import list_files, read_json, write_json

VERSION = T.StructField("version", T.StringType())


def together(steps: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs side by side; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(step) for step in steps]:
            step.result()


class ReplacedMeanwhile(RuntimeError):
    """Another writer has replaced the same rows first; nothing was changed."""


class VersionedTables:
    """``schemas`` names the tables; ``given`` holds the paths of tables that were there before, which are only read."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], given: dict[str, str] | None = None):
        self.spark, self.root, self.schemas, self.given = spark, root.rstrip("/"), schemas, given or {}

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def state(self) -> tuple[int, dict[str, list[str]], set[str]]:
        """Number of the last commit, the folders of every table (a given table is its path), and the commits that count."""
        held = {name: [self.given[name]] if name in self.given else [] for name in self.schemas}
        number, valid = 0, set()
        for name in sorted(name for _, name, _ in list_files(self.commits_dir) if name.endswith(".json")):
            commit = read_json(f"{self.commits_dir}/{name}")
            number = int(name.split("-")[0])
            if all(folder in held[table] for table, folders in commit["drop"].items() for folder in folders):
                valid.add(name)
                for table in {*commit["drop"], *commit["add"]}:
                    kept = [f for f in held[table] if f not in commit["drop"].get(table, [])]
                    held[table] = kept + commit["add"].get(table, [])
        return number, held, valid

    def versions(self) -> dict[str, list[str]]:
        return self.state()[1]

    def read(self, name: str, versions: dict[str, list[str]] | None = None, *, own: bool = False, extra: list[T.StructField] = ()) -> DataFrame:
        """A table, as it is now or at given ``versions``: one scan, however many folders it has.

        ``own`` leaves out the given table; ``extra`` are partition columns to keep.
        """
        schema = self.schemas[name]
        columns = schema.fieldNames() + [field.name for field in extra]
        folders = (versions or self.versions())[name]
        written = [f"{self.root}/{name}/version={f}" for f in folders if f != self.given.get(name)]
        if written:
            reader = self.spark.read.schema(T.StructType([*schema.fields, VERSION, *self.partition_fields(name)]))
            rows = reader.option("basePath", f"{self.root}/{name}").parquet(*written).select(*columns)
        else:
            rows = self.spark.createDataFrame([], T.StructType([*schema.fields, *extra]))
        if name in self.given and self.given[name] in folders and not own:
            before = self.spark.read.schema(schema).parquet(self.given[name])
            rows = before.unionByName(rows) if written else before
        return rows

    def partition_fields(self, name: str) -> list[T.StructField]:
        """Partition columns below a table's version folders."""
        return []

    def write_table(self, name: str, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def write(self, tables: dict[str, DataFrame]) -> dict[str, list[str]]:
        """Write rows into new folders that no reader sees yet; returns them as the versions to commit."""
        version = uuid.uuid4().hex[:12]
        together([
            lambda name=name, rows=rows: self.write_table(
                name, rows.select(*self.schemas[name].fieldNames()), f"{self.root}/{name}/version={version}")
            for name, rows in tables.items()])
        return {name: [version] for name in tables}

    def commit(self, written: dict[str, list[str]], replaced: dict[str, list[str]] | None = None) -> int:
        """Make written folders part of their tables, in place of the ``replaced`` ones; returns the commit's number."""
        number = self.state()[0] + 1
        name = f"{number:09d}-{uuid.uuid4().hex[:12]}.json"
        write_json(self.commits_dir, name, {"add": written, "drop": replaced or {}})
        if replaced and name not in self.state()[2]:
            raise ReplacedMeanwhile(f"commit {name} came after one that replaced the same folders")
        return number

    def append(self, tables: dict[str, DataFrame]) -> int:
        return self.commit(self.write(tables))

    def replace(self, tables: dict[str, DataFrame], versions: dict[str, list[str]]) -> int:
        """Put new rows in place of those that the tables had at ``versions``; rows appended since then stay."""
        return self.commit(self.write(tables), {name: versions[name] for name in tables})

    def compact(self, names: list[str]) -> dict[str, tuple[int, int]]:
        """Merge the small files of tables without changing a row; returns the number of files before and after.

        Files get the size that adaptive execution advises.  A table that this would not
        leave in fewer files stays as it is.
        """
        versions = self.versions()
        files, fewer = {}, {}
        for name in names:
            rows = self.read(name, versions, extra=self.partition_fields(name))
            before = len(rows.inputFiles())
            written = self.write({name: rows.hint("rebalance")})
            after = len(self.read(name, written).inputFiles())
            files[name] = before, min(before, after)
            if after < before:
                fewer |= written
        if fewer:
            self.commit(fewer, {name: versions[name] for name in fewer})
        return files
