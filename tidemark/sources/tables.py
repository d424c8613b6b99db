"""Reading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of files).  Readers apply the known schema, so a scan
reads only the columns a plan uses and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.session import configure

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "raw_events": schemas.RAW_EVENTS,
    "ingestion_manifest": schemas.MANIFEST,
    "archive_lines": schemas.ARCHIVE_LINES,
    "landed_files": schemas.LANDED_FILES,
    "sql_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("sql_text", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a warehouse folder with its declared schema."""
    configure(spark)
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
