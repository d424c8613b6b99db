"""Removing byte strings that an earlier document already has, by a depth-limited radix sort of suffixes.

Two documents share a string of 50 bytes when two of their suffixes agree that far,
so suffixes are sorted by their first 50 bytes only, in two most-significant-digit
passes.  The first digit is 20 bytes; each stretch of 50 bytes is stood for by the one
place in it whose digit has the least hash, which equal stretches have in common.
Neighbouring stretches mostly share that place, so they are sorted as one run, by the
digit and then by all the run's bytes.  A run that an earlier document has too is
repeated as a whole.  Of the others, only those whose digit also stands in a different
run can hold repeated stretches: the second pass sorts these stretches one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import read_corpus, written
from tidemark.llm.text_arrays import slices, span_hashes, window_hashes

DEPTH = 50
DIGIT = 20
# Bytes looked at together; a place among them fits into the low bits of a hash.
CHUNK_BITS = 20
PLACE = np.uint64((1 << CHUNK_BITS) - 1)
# Arrow batches of sorted rows looked at together.
BATCHES = 64


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def places_of(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of stretches of each run; both travel as one number."""
    spans = spans.to_numpy()
    return spans >> CHUNK_BITS, spans & int(PLACE)


def runs(offsets: np.ndarray, raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring stretches of ``DEPTH`` bytes inside a text with one digit: text number, start, number of stretches, hash of the digit and of all their bytes."""
    step = (1 << CHUNK_BITS) - DEPTH + 1
    for at in range(0, len(raw) - DEPTH + 1, step):
        part = raw[at:at + step + DEPTH - 1]
        digits = window_hashes(part, DIGIT)
        least = least_of_each(digits & ~PLACE | np.arange(len(digits), dtype=np.uint64), DEPTH - DIGIT + 1)
        # of each text: its stretches that start in this part
        first, last = (np.clip(x - at, 0, len(least)) for x in (offsets[:-1], offsets[1:] - DEPTH + 1))
        inside = np.maximum(last - first, 0)
        text_of, start = np.repeat(np.arange(len(inside)), inside), spread(first, inside)
        if not len(start):
            continue
        digit = digits[(least[start] & PLACE).astype(np.int64)]
        new = np.flatnonzero(np.concatenate([[True], (digit[1:] != digit[:-1]) | (text_of[1:] != text_of[:-1])]))
        size = np.diff(np.append(new, len(start)))
        yield text_of[new], start[new] + at, size, digit[new], span_hashes(part, start[new], start[new] + size + DEPTH - 1)


def found_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text."""
    for batch in batches:
        doc, text_key = (batch.column(c).to_numpy() for c in ("doc", "text_key"))
        for first, _, offsets, raw in slices(batch.column("text")):
            for text_of, start, size, digit, whole in runs(offsets, raw):
                yield pa.RecordBatch.from_pydict({
                    "digit": digit.view(np.int64), "whole": whole.view(np.int64), "doc": doc[first + text_of], "text_key": text_key[first + text_of],
                    "span": start - offsets[text_of] << CHUNK_BITS | size})


def sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    for some in batched(batches, BATCHES):
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


def settled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by digit, bytes and document, those an earlier document has, and those still ``open``.

    All runs of a digit are in one partition.  The first document's copy of a run is
    open when the digit also stands in a different run.
    """
    last_digit = last_whole = owner = None
    several, waiting = False, []
    for batch in sorted_parts(batches):
        digit, whole, doc = (batch.column(c).to_numpy() for c in ("digit", "whole", "doc"))
        new_digit = np.concatenate([[digit[0] != last_digit], digit[1:] != digit[:-1]])
        new_run = new_digit | np.concatenate([[whole[0] != last_whole], whole[1:] != whole[:-1]])
        first = np.concatenate([[doc[0] if owner is None else owner], doc[new_run]])[np.cumsum(new_run)]
        # number 0 is the digit that goes on from the batch before
        number = np.cumsum(new_digit)
        differs = np.bincount(number[new_run & ~new_digit], minlength=number[-1] + 1) > 0
        differs[0] |= several
        if differs[0]:
            yield from waiting
        if differs[0] or number[-1]:
            waiting = []
        later, open_ = doc > first, differs[number]
        columns = [batch.column(c) for c in ("doc", "text_key", "span")]
        rows = pa.RecordBatch.from_arrays([*columns, pa.array(~later)], names=["doc", "text_key", "span", "open"])
        yield rows.filter(pa.array(later | open_))
        if not differs[-1]:
            # a different run of the last digit may still come
            waiting.append(rows.filter(pa.array(~later & (number == number[-1]))))
        last_digit, last_whole, owner, several = digit[-1], whole[-1], first[-1], bool(differs[-1])


def open_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of the open runs given for each text, with a hash of its bytes."""
    for batch in batches:
        doc, text_key = (batch.column(c).to_numpy() for c in ("doc", "text_key"))
        for first, last, offsets, raw in slices(batch.column("text")):
            found = batch.column("spans").slice(first, last - first)
            text_of = np.repeat(np.arange(last - first), found.value_lengths().to_numpy())
            start, size = places_of(found.flatten())
            start += offsets[text_of]
            # runs of about a chunk's bytes together
            taken = size + DEPTH - 1
            for some in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(taken) >> CHUNK_BITS)) + 1):
                places, owner = spread(start[some], taken[some]), np.repeat(text_of[some], size[some])
                inside = spread(np.cumsum(taken[some]) - taken[some], size[some])
                keys = span_hashes(raw[places], inside, inside + DEPTH)
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64), "doc": doc[first + owner], "text_key": text_key[first + owner],
                    "span": places[inside] - offsets[owner] << CHUNK_BITS | 1})


def after_the_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by key and document, those whose key an earlier document has; all rows of a key are in one partition."""
    last, owner = None, None
    for batch in sorted_parts(batches):
        key, doc = batch.column("key").to_numpy(), batch.column("doc").to_numpy()
        new = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
        first = np.concatenate([[doc[0] if owner is None else owner], doc[new]])[np.cumsum(new)]
        yield batch.select(["doc", "text_key", "span"]).filter(pa.array(doc > first))
        last, owner = key[-1], first[-1]


@F.arrow_udf(T.StructType([
    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
    T.StructField("sha256", T.StringType()), T.StructField("kept", T.BinaryType())]))
def without_stretches(column: pa.Array, repeated: pa.Array) -> pa.Array:
    """A text's bytes outside the given runs of stretches."""
    out = []
    for text, found in zip(column.to_pylist(), repeated):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        change = np.zeros(len(data) + 1, dtype=np.int32)
        if found.is_valid:
            start, size = places_of(found.values)
            np.add.at(change, start, 1)
            np.add.at(change, start + size + DEPTH - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        kept = data[~gone].tobytes()
        out.append({"n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                    "sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("sha256", pa.string()), ("kept", pa.binary())]))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Texts (``doc, text_key``) with the ``spans`` of stretches that a document with a smaller id has."""
    found = texts.select("doc", "text_key", "text").mapInArrow(found_runs, "digit long, whole long, doc long, text_key long, span long")
    in_order = found.repartition("digit").sortWithinPartitions("digit", "whole", "doc")
    settled = written(in_order.mapInArrow(settled_runs, "doc long, text_key long, span long, open boolean"), "runs")
    together = lambda rows: rows.groupBy("doc", "text_key").agg(F.collect_list("span").alias("spans"))
    undecided = texts.join(together(settled.where("open")), ["doc", "text_key"])
    stretches = undecided.select("doc", "text_key", "text", "spans").mapInArrow(open_stretches, "key long, doc long, text_key long, span long")
    in_order = stretches.repartition("key").sortWithinPartitions("key", "doc")
    single = written(in_order.mapInArrow(after_the_first, "doc long, text_key long, span long"), "repeated")
    return together(settled.where("NOT open").drop("open").union(single))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the remaining
    bytes; a removed string may begin inside a character).  Strings are looked for in
    the texts as given, not in what is left of them.  Null texts count as empty.  A
    document without an id loses nothing and takes nothing from others; rows with the
    same id take nothing from each other.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    repeated = repeated_stretches(keyed.where("doc IS NOT NULL").drop("doc_id"))
    joined = keyed.join(repeated, ["doc", "text_key"], "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                         without_stretches.asNondeterministic()("text", "spans").alias("left")).select(
        "doc_id", "n_bytes", "left.n_removed", "left.n_spans", F.col("left.sha256").alias("kept_sha256"), "left.kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return remove_repeated_passages(read_corpus(spark, folder, "documents")).drop("kept")
