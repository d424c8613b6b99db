"""The landing area: which archive files landed, and their lines.

Two shapes feed the same loader:

* stored tables: a listing (``file_name``, ``landed_at``) and a lines table
  (``file_name``, ``line_no``, ``line`` bytes), one row per physical line;
* gzip NDJSON files in a folder.  A gzip file cannot be split, so each is unpacked by
  one task, in bounded pieces, and its lines are written once; validation then runs on
  all cores.  Lines are kept as bytes so that invalid UTF-8 is detected per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tidemark.session import new_run_dir
from tidemark.sources.files import file_system, list_files
from tidemark.sources.tables import read_table

# Starts the one line that stands for a damaged file.  These bytes are never valid UTF-8,
# so the file fails whole; the rest of the line says why.
DAMAGED = b"\xff\xfe"
PIECE_BYTES = 1 << 22


@dataclass
class Landing:
    listing: DataFrame
    lines: DataFrame

    def lines_of(self, names: list[str]) -> DataFrame:
        """The lines of the named files; the names reach the scan as a filter."""
        return self.lines.where(F.col("file_name").isin(names))


def spread(lines: DataFrame) -> DataFrame:
    """Spread a lines table over all cores when its scan yields fewer splits than cores.

    Line validation is CPU-bound; a small table stored as a few row groups would
    otherwise be parsed by a few tasks.  A large archive scans into many splits
    and is left as it is, with no shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``archive_lines`` table of a folder, ready for validation."""
    return spread(read_table(spark, folder, "archive_lines"))


def landing_from_tables(spark: SparkSession, folder: str) -> Landing:
    """Landing area held as the ``landed_files`` and ``archive_lines`` tables of a folder."""
    return Landing(read_table(spark, folder, "landed_files"), lines_table(spark, folder))


def unpacked(path: str) -> Iterator[bytes]:
    """The text of a gzip file in bounded pieces; several members in a row are one text, and no bytes are an empty one."""
    system, at = file_system(path)
    member, members = None, 0
    with system.open_input_stream(at, compression=None) as stream:
        while data := stream.read(PIECE_BYTES):
            while data:
                if member is None:
                    # zeros may fill a file up after a member
                    data = data.lstrip(b"\0") if members else data
                    if not data:
                        break
                    member, members = zlib.decompressobj(16 + zlib.MAX_WBITS), members + 1
                yield member.decompress(data, PIECE_BYTES)
                data = member.unconsumed_tail
                if member.eof:
                    data, member = member.unused_data, None
        # the last pieces may still be held back
        while member and not member.eof:
            more = member.decompress(b"", PIECE_BYTES)
            if not more:
                raise EOFError("the file ends before its compressed text does")
            yield more


def text_lines(pieces: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Cut a text that comes in pieces at its line ends (LF, CR or both), a list of lines for each piece."""
    rest = b""
    for piece in pieces:
        # a CR at the end may belong to a LF that follows
        lines = (rest + piece).splitlines(keepends=True)
        rest = lines.pop() if lines and not lines[-1].endswith(b"\n") else b""
        yield [line.rstrip(b"\r\n") for line in lines]
    yield rest.splitlines()


LINES = "file_name string, line_no long, line binary"


def unpack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbered lines of gzip files, given by path and name; a damaged file ends in a line that says so."""
    for batch in batches:
        for path, name in zip(batch.column("path").to_pylist(), batch.column("file_name").to_pylist()):
            first = 0

            def numbered(lines: list[bytes]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(lines), pa.string()), pa.array(range(first, first + len(lines)), pa.int64()), pa.array(lines, pa.binary())],
                    names=["file_name", "line_no", "line"])

            try:
                for lines in text_lines(unpacked(path)):
                    yield numbered(lines)
                    first += len(lines)
            except (zlib.error, EOFError) as fault:
                yield numbered([DAMAGED + str(fault).encode()])


@dataclass
class GzipLanding(Landing):
    """Landing area of gzip files; only those that are asked for are unpacked, each time into a new table."""

    paths: dict[str, str] = field(default_factory=dict)

    def lines_of(self, names: list[str]) -> DataFrame:
        spark = self.listing.sparkSession
        wanted = [(i, self.paths[name], name) for i, name in enumerate(sorted(set(names) & set(self.paths)))]
        files = spark.createDataFrame(wanted, "i int, path string, file_name string")
        each = files.repartitionById(max(1, len(wanted)), F.col("i")).select("path", "file_name")
        target = new_run_dir(spark, "unpacked-lines")
        each.mapInArrow(unpack_lines, LINES).write.parquet(target)
        return spread(spark.read.schema(LINES).parquet(target))


def landing_from_files(spark: SparkSession, folder: str, names: list[str] | None = None) -> GzipLanding:
    """Landing area of the gzip NDJSON files in ``folder``, or those of the given names, as they are now.

    ``folder`` is a path that the driver and all executors can open, or a URI of a shared
    file system.  File names and times pass through the driver, 24 a day; contents do not.
    """
    files = [f for f in list_files(folder) if names is None or f[1] in names]
    listing = spark.createDataFrame([(name, written // 1000) for _, name, written in files], "file_name string, micros long")
    listing = listing.select("file_name", F.timestamp_micros("micros").cast("timestamp_ntz").alias("landed_at"))
    return GzipLanding(listing, spark.createDataFrame([], LINES), {name: path for path, name, _ in files})


class LandingFolder(DataSource):
    """Stream of the copies of files that land in a folder (option ``path``).

    A copy is a file's name and the time at which it was written, so a file that is
    replaced under its name arrives again; Spark's own file source offers a name once.
    Copies have to be put in place with the time of their arrival.
    """

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "file_name string, written long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return LandedCopies(self.options["path"])


class LandedCopies(SimpleDataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"written": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        found = list(self.readBetweenOffsets(start, {"written": float("inf")}))
        return iter(found), {"written": found[-1][1]} if found else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(name, written) for _, name, written in list_files(self.folder) if start["written"] < written <= end["written"]])
