"""Links between texts that share buckets, without comparing all pairs of a bucket.

Whatever put texts into buckets, two that are alike enough share one.  Most members of a
large bucket are edited copies of one text, so each text is first compared with the most
central one it meets; links inside a group say nothing new.  Members of different groups
are left.  Words that only one of them has bound how alike it can be to any other, and
the Hamming distance of two parity sketches is at most the number of words in which they
differ; that settles nearly all of those pairs, and the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import components
from tidemark.llm.tables import written
from tidemark.llm.text_arrays import BASE, SLICE_BYTES, mix, slices

# Turns in which the members of a bucket are compared with one of them, before the exact rest.
HUB_TURNS = 1
# Sizes of texts are looked up in steps of this ratio.
SIZE_STEP = 1.02
# Bits of a text's parity sketch.
SKETCH_BITS = 1024

SHINGLES = T.ArrayType(T.StructType([T.StructField("shingle", T.LongType()), T.StructField("n", T.LongType())]))


def aligned(a: pa.Array, b: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Cut two string columns at the same rows into parts of bounded size."""
    sizes = np.cumsum([len(x) + len(y) for x, y in zip(a.to_pylist(), b.to_pylist())])
    first = 0
    while first < len(a):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + 2 * SLICE_BYTES)))
        yield a.slice(first, last - first), b.slice(first, last - first)
        first = last


def similarity_of(counted):
    """Column function: weighted Jaccard similarity of two texts.

    ``counted(offsets, raw)`` gives text number, 48-bit hash and count of the shingles of a run of texts.
    """
    @F.arrow_udf(T.DoubleType())
    def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in aligned(a, b):
            keys, counts, totals = [], [], []
            for column in (left, right):
                (_, _, offsets, raw), = slices(column, 1 << 62)
                text_of, shingles, n = counted(offsets, raw)
                keys.append(text_of.astype(np.uint64) << np.uint64(48) | shingles)
                counts.append(n)
                totals.append(np.bincount(text_of, weights=n, minlength=len(column)))
            _, at, bt = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)
            shared = np.bincount((keys[0][at] >> np.uint64(48)).astype(np.int64), weights=np.minimum(counts[0][at], counts[1][bt]), minlength=len(left))
            out.append(shared / np.maximum(totals[0] + totals[1] - shared, 1.0))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())
    return overlap.asNondeterministic()


def shingles_of(counted):
    """Column function: a text's shingles with their counts."""
    @F.arrow_udf(SHINGLES)
    def listed(column: pa.Array) -> pa.Array:
        parts = []
        for first, last, offsets, raw in slices(column):
            text_of, shingles, n = counted(offsets, raw)
            ends = np.searchsorted(text_of, np.arange(last - first + 1))
            rows = pa.StructArray.from_arrays([pa.array(shingles.astype(np.int64)), pa.array(n.astype(np.int64))], names=["shingle", "n"])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))
    return listed.asNondeterministic()


def parity_of(counted):
    """Column function: a text's parity sketch, to which every shingle adds one bit for each time it occurs."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def sketch(column: pa.Array) -> pa.Array:
        parts = []
        for first, last, offsets, raw in slices(column):
            text_of, shingles, n = counted(offsets, raw)
            time = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            bits = mix(np.repeat(shingles, n) * BASE + time.astype(np.uint64)) % np.uint64(SKETCH_BITS)
            at = np.repeat(text_of, n) * SKETCH_BITS + bits.astype(np.int64)
            parity = np.bincount(at, minlength=(last - first) * SKETCH_BITS) & 1
            parts.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
        words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(words))
    return sketch.asNondeterministic()


def verified(pairs: DataFrame, texts: DataFrame, counted, similarity: float) -> DataFrame:
    """Test pairs ``node, hub`` of text ids against the texts; adds whether each is a link."""
    left = texts.select("node", F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("hub"), F.col("text").alias("text_b"))
    both = pairs.join(left, "node").join(right, "hub")
    return both.select("node", "hub", (similarity_of(counted)("text_a", "text_b") >= similarity).alias("linked"))


def bucket_hubs(members: DataFrame) -> DataFrame:
    """Pairs ``node, hub`` of the members of a bucket that holds several groups with the most
    central one of them, a text without a group before others; with how ``central`` it is."""
    alone = F.col("part") == F.col("node")
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct(alone.alias("alone"), "central", "node", "part")).alias("hub"), F.min("part").alias("low"), F.max("part").alias("high"))
    hubs = hubs.where("low != high").select(
        "bucket", F.col("hub.node").alias("hub"), F.col("hub.part").alias("hub_part"), F.col("hub.central").alias("hub_central"))
    pairs = members.join(hubs, "bucket").where("part != hub_part")
    return pairs.select("node", "hub", F.col("hub_central").alias("central"))


def grouped(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with the group (``part``) they are known to belong to: where their links lead in three steps.

    A text without links to follow is a group of its own.
    """
    up = links.where("linked").groupBy("node").agg(F.min("hub").alias("up"))
    part = up
    for _ in range(2):
        part = part.join(up.select(F.col("node").alias("up"), F.col("up").alias("further")), "up", "left").select(
            "node", F.coalesce("further", "up").alias("up"))
    return buckets.join(written(part, "groups"), "node", "left").select("bucket", "node", "central", F.coalesce("up", "node").alias("part"))


def own_shares(texts: DataFrame, counted) -> DataFrame:
    """The ``size`` of every text, counted in shingles, how many of them no other of the texts has (``own``), and its ``sketch``."""
    listed = texts.select("node", shingles_of(counted)("text").alias("shingles"))
    sizes = listed.select("node", F.aggregate("shingles", F.lit(0).cast("long"), lambda total, s: total + s.n).alias("size"))
    once = listed.select("node", F.inline("shingles")).groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("node").alias("node"), F.min("n").alias("n")).where("texts = 1")
    own = once.groupBy("node").agg(F.sum("n").alias("own"))
    sketches = texts.select("node", parity_of(counted)("text").alias("sketch"))
    return sizes.join(own, "node", "left").join(sketches, "node").select("node", "size", F.coalesce("own", F.lit(0)).alias("own"), "sketch")


def pairs_left(members: DataFrame, texts: DataFrame, counted, similarity: float) -> DataFrame:
    """Pairs ``node, hub`` of bucket members in different groups that may still be alike enough."""
    sizes = members.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts"))
    mixed = written(members.join(largest.where("parts > 1").select("bucket", F.col("most.part").alias("largest")), "bucket"), "mixed")
    involved = texts.join(mixed.select("node").distinct(), "node", "left_semi")
    shares = written(own_shares(involved, counted), "own-shares")

    step = float(np.log(SIZE_STEP))
    sized = mixed.join(shares, "node").withColumn("shared", F.col("size") - F.col("own"))
    # a text of this size has at most ``shared`` shingles in common with another, which bounds the other's size
    most = F.col("shared") * ((1 + similarity) / similarity) - F.col("size")
    least = F.col("size") * similarity
    minor = sized.where((F.col("part") != F.col("largest")) & (most >= least * 0.999)).select(
        "bucket", F.col("node").alias("hub"), F.col("part").alias("hub_part"), F.col("size").alias("hub_size"), F.col("shared").alias("hub_shared"), F.col("sketch").alias("hub_sketch"),
        F.explode(F.sequence(F.floor(F.log(least) / step - 0.01), F.floor(F.log(most) / step + 0.01))).alias("steps"))
    others = sized.withColumn("steps", F.floor(F.log("size") / step))
    # two members outside the largest group meet from both sides, so one order of them is enough
    once = (F.col("part") == F.col("largest")) | (F.col("node") > F.col("hub"))
    common = F.least("shared", "hub_shared")
    total = F.col("size") + F.col("hub_size")
    alike = common >= (total - common) * (similarity - 1e-9)
    differ = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    alike = alike & (differ <= total * ((1 - similarity) / (1 + similarity)) + 1e-6)
    met = (others["bucket"] == minor["bucket"]) & (others["steps"] == minor["steps"]) & (F.col("part") != F.col("hub_part")) & once & alike
    return others.join(minor, met).select("node", "hub").distinct()


def linked_groups(members: DataFrame, texts: DataFrame, counted, similarity: float) -> DataFrame:
    """Components of the links between texts, as ``node, component``; see :func:`tidemark.llm.components.components`.

    ``members`` lists the texts (``node``) of every ``bucket`` that has several, each
    once; ``texts`` holds the ``text`` of every listed node.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    central = members.join(sizes, "bucket").groupBy("node").agg(F.sum("n").alias("central"))
    buckets = written(members.join(central, "node"), "buckets")
    members = buckets.withColumn("part", F.col("node"))
    first = bucket_hubs(members).groupBy("node").agg(F.max(F.struct("central", "hub")).alias("most")).select("node", F.col("most.hub").alias("hub"))
    links = written(verified(first, texts, counted, similarity), "links")
    for _ in range(HUB_TURNS):
        members = grouped(buckets, links)
        further = bucket_hubs(members).select("node", "hub").distinct().join(links, ["node", "hub"], "left_anti")
        links = links.union(written(verified(further, texts, counted, similarity), "links"))
    rest = pairs_left(grouped(buckets, links), texts, counted, similarity).join(links, ["node", "hub"], "left_anti")
    links = links.union(written(verified(rest, texts, counted, similarity), "links"))
    return components(links.where("linked").select("node", "hub"))
