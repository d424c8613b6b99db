"""Texts on their way through a shuffle, where they take most of the disk: only those that are wanted, and compressed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys are told apart by so many places before their texts are moved.
PLACES = 1 << 22


def likely_in(rows: DataFrame, wanted: DataFrame, key: str = "doc") -> DataFrame:
    """The rows whose key is in ``wanted``, and a few others that share a place with one of those."""
    place = F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int").alias("place")
    return rows.select("*", place).join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi").drop("place")


@F.arrow_udf(T.BinaryType())
def compressed(column: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if text is None else pack(text.encode()) for text in column.to_pylist()], pa.binary())


def restored_texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of compressed ones, inside a task."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (None if data is None else unpack(data).decode() for data in column.to_pylist())


@F.arrow_udf(T.StringType())
def restored(column: pa.Array) -> pa.Array:
    return pa.array(restored_texts(column), pa.string())


def pack(text):
    """A text column in compressed form; null stays null."""
    return compressed.asNondeterministic()(text)


def unpack(data):
    """The text of a compressed column."""
    return restored.asNondeterministic()(data)
