"""Documents linked by the Jaccard similarity of their word n-grams, found with parity sketches.

XOR-ing one bit per n-gram into a sketch makes the Hamming distance of two sketches at
most the size of the sets' symmetric difference.  Similar sets of about one size differ
in few n-grams, so of more blocks than that at least one is equal in both sketches.
Sketches are long and nearly empty, so a block is known by the XOR of its bits' hashes.

Blocks are ordered by how many n-grams they hold, and only as many as two similar sets
may differ in, and one more, become keys: a common passage seldom fills one of those.
A set that fills too few blocks gets further keys from other sketches.  Documents that
share a key are candidates, and the exact overlap decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.llm.group_links import linked_groups
from tidemark.llm.near_duplicates import shingle_counts
from tidemark.llm.tables import read_corpus, written
from tidemark.llm.text_arrays import BASE, MIX_1, TOKEN_BYTE, Words, mix, slices

WORDS = 4
SIMILARITY = 0.85
# Largest sizes of the bands in which sets are compared; each is about half as large again as the one before.
BANDS = [5]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 3 // 2)
BANDS = np.array(BANDS)


def shingle_sets(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: text number, 48-bit hash, and 1 for each."""
    text_of, shingles, counts = shingle_counts(Words(offsets, raw, TOKEN_BYTE), WORDS)
    return text_of, shingles, np.ones_like(counts)


def most_different(band: np.ndarray, similarity: float) -> np.ndarray:
    """In how many n-grams two similar sets may differ, the smaller one being of the given band."""
    return np.floor(BANDS[band] * ((1 - similarity) / similarity) + 1e-9).astype(np.int64)


def block_keys(texts: int, text_of: np.ndarray, shingles: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketches' blocks, as text number and key; two texts' similar sets share one at least."""
    bounds = np.searchsorted(text_of, np.arange(texts + 1))
    size = np.diff(bounds)
    filled = np.flatnonzero(size)
    # a set meets smaller ones in their band and larger ones in its own
    low = np.searchsorted(BANDS, np.ceil(size[filled] * similarity - 1e-9))
    high = np.searchsorted(BANDS, size[filled])
    text = np.repeat(filled, high - low + 1)
    band = np.repeat(low, high - low + 1) + np.arange(len(text)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
    owners, keys, draw = [], [], 0
    while len(text):
        n, differ = size[text], most_different(band, similarity)
        blocks = np.where(differ > 0, differ + differ // 4 + 2, 1)
        first_block = np.cumsum(blocks) - blocks
        member = np.repeat(np.arange(len(text)), n)
        picked = shingles[np.repeat(bounds[text] - (np.cumsum(n) - n), n) + np.arange(len(member))]
        seed = mix(band.astype(np.uint64) * BASE + np.uint64(draw))
        bits = mix(picked * BASE + seed[member])
        place = first_block[member] + ((bits >> np.uint64(32)) % blocks[member].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place)
        place, bits = place[order], mix(bits[order] + MIX_1)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        parity = np.bitwise_xor.reduceat(bits, starts)
        held = np.diff(starts, append=len(place))
        owner = np.searchsorted(first_block, place[starts], side="right") - 1
        key = mix(parity + seed[owner] + (place[starts] - first_block[owner]).astype(np.uint64) * BASE)
        order = np.lexsort((key, -held, owner))
        per_member = np.bincount(owner, minlength=len(text))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(per_member) - per_member, per_member)
        first = order[rank <= differ[owner[order]]]
        owners.append(text[owner[first]])
        keys.append(key[first])
        # too few blocks hold anything: all that do could differ
        again = per_member <= differ
        text, band, draw = text[again], band[again], draw + 1
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


@F.arrow_udf(T.ArrayType(T.LongType()))
def sketch_keys(column: pa.Array) -> pa.Array:
    """The keys of each text's sketches; none for a text without words."""
    parts = []
    for first, last, offsets, raw in slices(column):
        text_of, shingles, _ = shingle_sets(offsets, raw)
        owner, key = block_keys(last - first, text_of, shingles)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(last - first + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[order].view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(T.LongType())
def set_size(column: pa.Array) -> pa.Array:
    """Number of distinct n-grams of each text."""
    out = [np.bincount(shingle_sets(offsets, raw)[0], minlength=last - first) for first, last, offsets, raw in slices(column)]
    return pa.array(np.concatenate(out) if out else [], pa.int64())


def linked_documents(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct sequences of four words (a shorter text is one
    sequence), with A-Z in lower case; words stand between white space.  Documents are
    linked when their sets' Jaccard similarity is 0.85 or more, and ``component_id`` is
    the least doc_id that links lead to, the document's own included.  A null text or
    one without words has an empty set and no links.  One row is returned for each row;
    rows that repeat a doc_id count as one document in links, and a null doc_id has none.
    """
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("doc_id").isNotNull()
    texts = docs.where(has_words).select(F.col("doc_id").cast("long").alias("node"), "text")
    digests = written(texts.select("node", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    copies = written(digests.join(firsts, "digest").where("node != first").groupBy("node").agg(F.min("first").alias("first")), "copies")

    # a key holds a document at most once, of the dozens of keys that a document has
    keyed = texts.select(F.explode(sketch_keys.asNondeterministic()("text")).alias("bucket"), "node")
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1").drop("n")
    shared = written(shared, "shared-keys").join(copies, "node", "left").select("bucket", F.coalesce("first", "node").alias("node")).distinct()
    several = shared.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = written(shared.join(several.select("bucket"), "bucket"), "members")
    compared = written(texts.join(members.select("node").distinct(), "node").groupBy("node").agg(F.min("text").alias("text")), "texts")
    found = linked_groups(members, compared, shingle_sets, SIMILARITY)

    sized = docs.select("doc_id", F.col("doc_id").cast("long").alias("node"), set_size.asNondeterministic()("text").alias("n_shingles"))
    named = sized.join(copies, "node", "left").withColumn("node", F.coalesce("first", "node")).join(found, "node", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of word n-grams, and the group it is linked to."""
    return linked_documents(read_corpus(spark, folder, "documents"))
