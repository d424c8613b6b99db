"""First-id-wins de-duplication of accepted events against the raw store.

An accepted line is new when no stored event has its id and no earlier accepted
line has it.  "Earlier" is an explicit order (arrival, file hour, line number),
never the arbitrary row ``dropDuplicates`` keeps.

Skew: one id may have very many copies.  The winner of each id is therefore an
aggregation (``min`` of the ordered position, combined on every executor before
the shuffle, so each task sends at most one candidate per id), and the winners
are joined back on the full line position (id, file, line number), which spreads
the copies of a hot id over all tasks instead of gathering them in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.ids import IdIndex

ORDER = ["arrival", "file_hour", "line_no"]


def stored_ids(raw: DataFrame) -> DataFrame:
    """Distinct ids of the raw store; only the ``id`` column is read."""
    return raw.select("id").where(F.col("id").isNotNull()).distinct()


def first_positions(accepted: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per accepted id: ``lines`` (accepted lines with it) and the winning
    line (``winner_file``, ``winner_line_no``)."""
    cols = [c for c in (order or ORDER) if c in accepted.columns and c != "line_no"]
    first = F.min(F.struct(*[F.col(c) for c in cols], F.col("line_no"), F.col("source_file")))
    winners = accepted.groupBy("id").agg(first.alias("_first"), F.count(F.lit(1)).alias("lines"))
    return winners.select(
        "id",
        "lines",
        F.col("_first.source_file").alias("winner_file"),
        F.col("_first.line_no").alias("winner_line_no"),
    )


def with_stored_flag(firsts: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``already_stored`` to one-row-per-id winners.

    Only stored ids of the batch matter.  Where the batch's ids are small in bytes,
    Spark ships them to the scan of the stored ids; otherwise both are shuffled by id.
    """
    known = stored_ids(raw.select("id").join(firsts.select("id"), "id", "left_semi")).withColumn("_stored", F.lit(True))
    return firsts.join(known, "id", "left").withColumn(
        "already_stored", F.coalesce(F.col("_stored"), F.lit(False))
    ).drop("_stored")


def with_indexed_flag(firsts: DataFrame, index: IdIndex) -> DataFrame:
    """As :func:`with_stored_flag`, from an index of the stored ids, which are then not shuffled."""
    known = index.known(firsts).withColumn("already_stored", F.lit(True))
    return firsts.join(known, "id", "left").withColumn("already_stored", F.coalesce("already_stored", F.lit(False)))


def resolve(accepted: DataFrame, raw: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per accepted id: ``lines`` (accepted lines with it), the winning line
    (``winner_file``, ``winner_line_no``) and ``already_stored``."""
    return with_stored_flag(first_positions(accepted, order), raw)


def stored_lines_per_file(accepted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per file: accepted lines whose id the store already holds.

    Counted per (id, file) pair first, so a hot id contributes one row per file.
    """
    pairs = accepted.groupBy("id", "source_file").agg(F.count(F.lit(1)).alias("n"))
    stored = resolved.where("already_stored").select("id")
    return pairs.join(stored, "id", "left_semi").groupBy("source_file").agg(
        F.sum("n").cast("long").alias("already_stored")
    )
