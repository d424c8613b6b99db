"""Reading corpus tables, and the shared way the operators write and reread intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure, new_run_dir

# Rows per Arrow batch handed to a Python worker.  Texts may be long, so batches
# are kept small; the operators cut them further by bytes.
ARROW_ROWS = 1000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table (``<folder>/<name>.parquet``)."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the text operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it reread.

    Cuts the lineage: later stages reread files that any executor can reach, so the
    shuffles of this write are of no more use and leave the disks with its end.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, modulus: int):
    """Stable fold of a row: crc32 of the key as text, modulo the number of folds (null keys: fold 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(modulus)), F.lit(0))
