"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles.  Signatures come from
BagMinHash: every shingle owns Poisson processes over dyadic ranges of weight, a
document sees the points below its shingle's count, and each signature component
keeps the earliest point dealt to it, so two documents agree in a component with
the probability of their weighted Jaccard similarity.  Documents that agree in a
whole band of components are candidates, and the exact multiset overlap decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.group_links import linked_groups
from tidemark.llm.packing import likely_in
from tidemark.llm.tables import read_corpus, written
from tidemark.llm.text_arrays import BASE, MIX_1, MIX_2, Words, mix, shingle_hashes, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 256
# 25 bands of 5 components: a pair at similarity 0.8 is missed once in 20,000.
BANDS, BAND_SIZE = 25, 5

LOW_48 = np.uint64((1 << 48) - 1)


def shingle_counts(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, 48-bit hash and count, sorted by both.

    A text of fewer words than a shingle is one shingle; a text without words has none.
    """
    keys = []
    if len(words) >= size:
        hashes = shingle_hashes(words.hashes, size)
        text_of = words.text_of[:len(hashes)]
        whole = text_of == words.text_of[size - 1:]
        keys.append(text_of[whole].astype(np.uint64) << np.uint64(48) | hashes[whole] >> np.uint64(16))
    lengths = np.diff(words.bounds)
    for text in np.flatnonzero((lengths > 0) & (lengths < size)):
        lo, hi = words.bounds[text:text + 2]
        keys.append(np.uint64(text) << np.uint64(48) | shingle_hashes(words.hashes[lo:hi], int(hi - lo)) >> np.uint64(16))
    keys, counts = np.unique(np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & LOW_48, counts


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def signatures(texts: int, text_of: np.ndarray, shingles: np.ndarray, counts: np.ndarray, components: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signature of each text: the earliest point of every component (infinite without shingles)."""
    out = np.full(texts * components, np.inf)
    latest = np.full(texts, np.inf)
    # one process per shingle and dyadic weight range [0, 1), [1, 2), [2, 4), ... below its count
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else counts
    which = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    seed = mix(shingles[which] * BASE + level.astype(np.uint64))
    owner, count, time = text_of[which], counts[which], np.zeros(len(which))
    while len(seed):
        seed = seed + MIX_1
        draw = mix(seed)
        time = time - np.log(uniform(draw)) / width
        active = time < latest[owner]
        seed, owner, count, time, low, width, draw = (x[active] for x in (seed, owner, count, time, low, width, draw))
        dealt = mix(draw ^ MIX_2)
        seen = low + uniform(dealt) * width <= count
        component = (dealt & np.uint64(components - 1)).astype(np.int64)
        np.minimum.at(out, owner[seen] * components + component[seen], time[seen])
        latest = out.reshape(texts, components).max(axis=1)
    return out.reshape(texts, components)


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(column: pa.Array) -> pa.Array:
    """One key per band of a text's signature; a text without words has none."""
    keys, sizes = [], []
    for first, last, offsets, raw in slices(column):
        signature = signatures(last - first, *shingle_counts(Words(offsets, raw)))
        filled = np.isfinite(signature[:, 0])
        bits = signature.view(np.uint64)[filled, :BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
        for i in range(BAND_SIZE):
            key = mix(key * BASE + bits[:, :, i])
        keys.append(key.ravel().view(np.int64))
        sizes.append(np.where(filled, BANDS, 0))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys) if keys else [], pa.int64()))


def counted(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return shingle_counts(Words(offsets, raw))


def text_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """Components of the links between texts (``node, text``), as ``node, component``.

    Rows may repeat a text; after the signatures only one of them goes on.
    """
    signed = nodes.select("node", band_keys.asNondeterministic()("text").alias("keys"))
    one_each = written(signed.groupBy("node").agg(F.first("keys").alias("keys")), "signatures")
    keyed = one_each.select("node", F.explode("keys").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = written(keyed.join(shared, "bucket"), "members")
    # most texts share no bucket, and stay where they are
    wanted = members.select("node").distinct()
    texts = written(likely_in(nodes, wanted, "node").join(wanted, "node").dropDuplicates(["node"]), "texts")
    return linked_groups(members, texts, counted, similarity)


def text_node():
    """Id of a text: equal texts, and only they, share it."""
    return F.unhex(F.md5(F.col("text").cast("binary")))


def text_classes(docs: DataFrame, ids: DataFrame, similarity: float) -> DataFrame:
    """The class of every distinct text: ``node, part``."""
    nodes = docs.where("text IS NOT NULL").select(text_node().alias("node"), "text")
    found = text_links(nodes, similarity)
    distinct = ids.where("node IS NOT NULL").select("node").distinct()
    return distinct.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("part"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id``.

    ``class_id`` is the least doc_id of the class.  Documents are in one class when a
    chain of links joins them: equal texts, or shingle multisets with a weighted
    Jaccard similarity of at least ``similarity``.  A null text is in no class but
    its own; texts without words only match equal texts.
    """
    ids = written(docs.select("doc_id", text_node().alias("node")), "text-ids")
    firsts = ids.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    parts = firsts.join(text_classes(docs, ids, similarity), "node")
    named = parts.join(parts.groupBy("part").agg(F.min("first").alias("class_id")), "part").select("node", "class_id")
    return ids.join(named, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the least doc_id, with its own columns.

    Of rows that repeat that doc_id one stays.  Documents without a text stay.
    """
    ids = written(docs.select("doc_id", text_node().alias("node")), "text-ids")
    repeats = ids.where("node IS NOT NULL").groupBy("node", "doc_id").agg(F.count("*").alias("rows"))
    classes = text_classes(docs, ids, similarity)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "node", "rows")
    keep = repeats.join(classes, "node").groupBy("part").agg(F.min(rank).alias("kept")).select("kept.doc_id", "kept.node", "kept.rows")
    marked = docs.select(F.struct("*").alias("doc"), text_node().alias("node"))
    same = marked["node"].eqNullSafe(keep["node"]) & marked["doc.doc_id"].eqNullSafe(keep["doc_id"])
    kept = marked.join(keep, same).select("doc", keep["node"], "rows")
    once = kept.where("rows = 1").select("doc.*")
    repeated = kept.where("rows > 1").dropDuplicates(["node"]).select("doc.*")
    return once.union(repeated).union(docs.where("text IS NULL"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, folder, "documents"))
