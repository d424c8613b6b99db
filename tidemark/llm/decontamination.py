"""Finding benchmark passages in a corpus with a Wu-Manber search over words.

A benchmark item leaks when ten of its consecutive words stand in a document; an
item of fewer words leaks when all of them do.  The search is Wu and Manber's: the
last two words under the search position look up how far it may jump, only a zero
leads to the bucket of passages that end in those two words, and a direct
comparison of the text confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus
from tidemark.llm.text_arrays import BASE, Words, slices

WINDOW = 10
# Entries of a shift table; blocks that share an entry share the smaller jump.
TABLE_BITS = 18
# Bytes of benchmark text searched for in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20

HITS = "struct<hits:array<int>,items:array<string>,n_words:bigint>"


@dataclass
class PatternGroup:
    """All passages of one length: the jump table and the passages by their last block."""

    length: int
    shift: np.ndarray
    buckets: dict[int, dict[bytes, list[str]]] = field(default_factory=lambda: defaultdict(dict))


def blocks(hashes: np.ndarray) -> np.ndarray:
    """Hash of each pair of neighbouring words; entry i ends at word i + 1."""
    return hashes[:-1] * BASE + hashes[1:]


def slot(block: np.ndarray) -> np.ndarray:
    return (block >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def pattern_groups(ids: list[str], texts: list[str], window: int = WINDOW) -> list[PatternGroup]:
    """Cut benchmark items into passages and build one jump table per passage length."""
    groups: dict[int, PatternGroup] = {}
    for first, _, offsets, raw in slices(pa.array(texts, pa.string())):
        words = Words(offsets, raw)
        for item in range(len(offsets) - 1):
            lo, hi = words.bounds[item], words.bounds[item + 1]
            length = min(window, hi - lo)
            if not length:
                continue
            if length not in groups:
                jump = max(1, length - 1)
                groups[length] = PatternGroup(length, np.full(1 << TABLE_BITS, jump, dtype=np.uint8))
            group = groups[length]
            for start in range(lo, hi - length + 1):
                hashes = words.hashes[start:start + length]
                passage = b" ".join(words.text(i) for i in range(start, start + length))
                if length > 1:
                    ends = blocks(hashes)
                    jumps = np.arange(length - 2, -1, -1).astype(np.uint8)
                    np.minimum.at(group.shift, slot(ends), jumps)
                    last = int(ends[-1])
                else:
                    last = int(hashes[0])
                owners = group.buckets[last].setdefault(passage, [])
                if not owners or owners[-1] != ids[first + item]:
                    owners.append(ids[first + item])
    return list(groups.values())


def occurrences(words: Words, group: PatternGroup) -> Iterator[tuple[int, list[str]]]:
    """First word and owners of every passage of the group that occurs in the texts."""
    length, hashes = group.length, words.hashes
    if len(hashes) < length:
        return
    if length == 1:
        ends = hashes
        stops = np.flatnonzero(np.isin(hashes, np.array(list(group.buckets), dtype=np.uint64)))
    else:
        # entry i of the blocks ends at word i + 1; the search position is a passage's last word
        ends = np.concatenate([hashes[:1], blocks(hashes)])
        jumps = group.shift[slot(ends)].tobytes()
        stops, at, n = [], length - 1, len(jumps)
        while at < n:
            jump = jumps[at]
            if jump:
                at += jump
            else:
                stops.append(at)
                at += 1
    text_of = words.text_of
    for last in stops:
        bucket = group.buckets.get(int(ends[last]))
        start = last - length + 1
        if bucket and text_of[start] == text_of[last]:
            owners = bucket.get(b" ".join(words.text(i) for i in range(start, last + 1)))
            if owners:
                yield int(start), owners


def search(column: pa.Array, groups: list[PatternGroup]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """Per text: its number of words, which of them lie in a passage, and the items found."""
    for _, _, offsets, raw in slices(column):
        words = Words(offsets, raw)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for group in groups:
            for start, owners in occurrences(words, group):
                change[start] += 1
                change[start + group.length] -= 1
                found[int(words.text_of[start])].update(owners)
        hit = np.cumsum(change[:-1]) > 0
        for row in range(len(offsets) - 1):
            lo, hi = words.bounds[row], words.bounds[row + 1]
            yield int(hi - lo), np.flatnonzero(hit[lo:hi]), found.get(row, set())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  item: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``_leak`` (hit word positions, items found, number of words) to every document.

    The benchmark is handed to the tasks in blocks of at most ``block_bytes`` of
    text (a single longer item is a block of its own); every block is searched for
    in the whole corpus without a shuffle.  Null and empty texts have no words and
    no hits, null items match nothing, repeated items count once, and an item whose
    id is null is reported under an empty id.
    """
    spark = docs.sparkSession
    out = docs.withColumn("_leak", F.lit(None).cast(HITS))
    schema = out.schema
    texts = text

    def searcher(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = shared.value
            for batch in batches:
                before = batch.column("_leak").to_pylist()
                after = []
                for (n, hits, items), old in zip(search(batch.column(texts), groups), before):
                    if old:
                        hits, items = np.union1d(hits, old["hits"]), items | set(old["items"])
                    after.append({"hits": [int(x) for x in hits], "items": sorted(items), "n_words": n})
                at = batch.schema.get_field_index("_leak")
                yield batch.set_column(at, "_leak", pa.array(after, LEAK_TYPE))
        return run

    for ids, passages in benchmark_blocks(benchmark, item, block_bytes):
        out = out.mapInArrow(searcher(spark.sparkContext.broadcast(pattern_groups(ids, passages, window))), schema)
    return out


LEAK_TYPE = pa.struct([("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("n_words", pa.int64())])


def benchmark_blocks(benchmark: DataFrame, item: str, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Read the benchmark block by block; at least one block, even if it is empty."""
    ids: list[str] = []
    texts: list[str] = []
    size, sent = 0, False
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.col("text").alias("passage"))
    for row in rows.where(F.col("passage").isNotNull()).toLocalIterator():
        if texts and size + len(row.passage) > block_bytes:
            yield ids, texts
            ids, texts, size, sent = [], [], 0, True
        ids.append(row.id)
        texts.append(row.passage)
        size += len(row.passage)
    if texts or not sent:
        yield ids, texts


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words inside benchmark passages and the items they come from."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, window)
    return found.select(
        "doc_id",
        F.col("_leak.n_words").alias("n_words"),
        F.size("_leak.hits").cast("long").alias("n_hit"),
        F.size("_leak.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_leak.items").cast("binary"), 256).alias("items_sha256"),
        (F.size("_leak.hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the documents in which no benchmark passage occurs, with their own columns."""
    found = find_passages(docs, benchmark, window)
    return found.where(F.size("_leak.hits") == 0).drop("_leak")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report every document's overlap with the benchmark items."""
    return contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
