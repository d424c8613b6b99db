"""Document fingerprints from Lempel-Ziv phrases.

The LZ78 parse cuts a text into phrases, each a phrase met before plus one
character.  Texts that would compress well together share many phrases, so a
minimum-hash signature of the phrase set tells their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import signatures
from tidemark.llm.tables import read_corpus, written
from tidemark.llm.text_arrays import SLICE_BYTES, mix, span_hashes, text_buffers


# Signature components of a fingerprint.
COMPONENTS = 128


def extend(phrases: set[str], current: str, text: str) -> str:
    """Parse on through ``text``: adds its phrases and returns the unfinished one."""
    for char in text:
        current += char
        if current not in phrases:
            phrases.add(current)
            current = ""
    return current


def parse_with_edit(text: str, kept: int, tail: str) -> tuple[set[str], set[str]]:
    """Phrase sets of a text and of its first ``kept`` characters followed by ``tail``.

    Both texts begin alike, so that part is parsed once.
    """
    phrases: set[str] = set()
    current = extend(phrases, "", text[:kept])
    edited = set(phrases)
    extend(phrases, current, text[kept:])
    extend(edited, current, tail)
    return phrases, edited


def signed(phrase_sets: list[set[str]]) -> np.ndarray:
    """One row of 16-bit signature components per phrase set; equal sets have equal rows."""
    offsets, raw = text_buffers(pa.array([p for s in phrase_sets for p in s], pa.large_string()))
    hashes = span_hashes(raw[:offsets[-1]], offsets[:-1], offsets[1:]) >> np.uint64(16)
    sizes = np.array([len(s) for s in phrase_sets])
    found = signatures(len(sizes), np.repeat(np.arange(len(sizes)), sizes), hashes, np.ones(len(hashes), dtype=np.int64), COMPONENTS)
    return (mix(found.view(np.uint64)) >> np.uint64(48)).astype(">u2")


def edited_text(text: str, following: str) -> tuple[int, str]:
    """How many characters stay, and the start of the following text that replaces the second half."""
    half = len(text) // 2
    return len(text) - half, following[:half]


def compare(texts: list[str], following: list[str]) -> dict[str, list]:
    """Fingerprint columns of texts, each with the text that follows it."""
    sets: list[set[str]] = []
    shas = []
    for text, after in zip(texts, following):
        kept, tail = edited_text(text, after)
        sets += parse_with_edit(text, kept, tail)
        shas.append(hashlib.sha256((text[:kept] + tail).encode()).hexdigest())
    # where texts come in their order, a following text is the next text and needs no parse of its own
    place = {}
    for i, text in enumerate(texts):
        place.setdefault(text, 2 * i)
    for after in following:
        if after not in place:
            place[after] = len(sets)
            phrases: set[str] = set()
            extend(phrases, "", after)
            sets.append(phrases)
    rows = signed(sets)
    own, edited = rows[0:2 * len(texts):2], rows[1:2 * len(texts):2]
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": shas,
        "fingerprint": [r.tobytes() for r in own],
        "edited_fingerprint": [r.tobytes() for r in edited],
        "near_edited": (own == edited).mean(axis=1).tolist(),
        "near_next": (own == rows[[place[a] for a in following]]).mean(axis=1).tolist(),
    }


COLUMNS = ("n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")
ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()),
    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("part", pa.int32()), ("end", pa.int32()), ("text", pa.string()),
])


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint one ordered partition.

    Its last row has no follower here, and the partition before lacks this one's
    first row: both come out with their text instead (``end`` 0 for the first, 1 for the last).
    """
    part = TaskContext.get().partitionId()
    ids: list[int | None] = []
    texts: list[str] = []
    started = False

    def edge(end: int, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "text": text, "part": part, "end": end}], ARROW)

    def block() -> pa.RecordBatch:
        found = compare(texts[:-1], texts[1:])
        empty = [None] * (len(texts) - 1)
        return pa.RecordBatch.from_pydict({"doc_id": ids[:-1], **found, "part": empty, "end": empty, "text": empty}, ARROW)

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not started:
                started = True
                yield edge(0, doc_id, text)
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size > SLICE_BYTES and len(texts) > 1:
                yield block()
                ids, texts = ids[-1:], texts[-1:]
                size = len(texts[0])
    if len(texts) > 1:
        yield block()
    if texts:
        yield edge(1, ids[-1], texts[-1])


def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = compare(batch.column("text").to_pylist(), batch.column("following").to_pylist())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found}, pa.schema(list(ARROW)[:7]))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and the document after it.

    Documents follow each other by falling doc_id (then text), and the first follows
    the last.  The edited text has the second half replaced by the start of the next
    document.  ``near_edited`` and ``near_next`` are the shares of equal signature
    components.  Null texts count as empty; two empty texts are alike, an empty one
    and any other are not.

    The documents are dealt out in ranges of doc_id and read in order, so a text
    meets its follower in the same task.  The last text of each range is joined with
    the first one of the next range afterwards.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    last_id = F.desc_nulls_last("doc_id")
    ranges = texts.repartitionByRange(last_id).sortWithinPartitions(last_id, F.asc("text"))
    found = written(ranges.mapInArrow(walk, f"doc_id long, {COLUMNS}, part int, end int, text string"), "fingerprints")
    inner = found.where("end IS NULL").drop("part", "end", "text")
    first = found.where("end = 0").select("part", F.col("text").alias("following"))
    # the window sees one number for each range that holds documents
    in_order = Window.orderBy("part")
    least = first.agg(F.min("part")).scalar()
    next_part = first.select("part").select(F.col("part").alias("before"), F.coalesce(F.lead("part").over(in_order), least).alias("part"))
    last = found.where("end = 1").select("doc_id", "text", F.col("part").alias("before")).join(next_part, "before").join(first, "part")
    every = inner.union(last.select("doc_id", "text", "following").mapInArrow(compare_ends, f"doc_id long, {COLUMNS}"))
    return every.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return fingerprint_neighbours(read_corpus(spark, folder, "documents"))
