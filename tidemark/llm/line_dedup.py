"""Removing lines that repeat an earlier line of the corpus, up to one changed word.

Deletion neighbourhood: a line's variants are the line itself and the line with any
one word left out, each held as a hash.  Lines that share a variant differ in at
most one inserted, deleted or replaced word once the word-level edit distance is
checked, and the earliest of them stays.  A pair that close also shares its first
or its last half, so only lines with a shared half have their variants written out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.packing import likely_in, pack, restored_texts, unpack
from tidemark.llm.tables import read_corpus, written
from tidemark.llm.text_arrays import BASE, Words, mix, slices

# Lines of fewer words repeat by chance and are left alone.
MIN_WORDS = 5
# One changed word counts as a repetition from this many words on.
NEAR_WORDS = 10

UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Lines:
    """The lines of a run of texts as ranges of words, and hashes of their parts."""

    def __init__(self, offsets: np.ndarray, raw: np.ndarray):
        self.words = words = Words(offsets, raw)
        breaks = np.flatnonzero(raw == 10)
        starts = np.union1d(offsets[:-1], breaks + 1)
        # a text that ends in a line break has no line after it in this list, and an empty text none at all
        starts = starts[starts < len(raw)] if len(raw) else starts[:0]
        self.text_of = np.searchsorted(offsets, starts, side="right") - 1
        first_line = np.searchsorted(self.text_of, np.arange(len(offsets) - 1))
        self.number = np.arange(len(starts)) - first_line[self.text_of]
        bounds = np.searchsorted(words.starts, np.append(starts, len(raw)))
        self.first, self.last = bounds[:-1], bounds[1:]
        n = len(words)
        self.up = powers_of(BASE, n + 2)
        self.down = powers_of(UNBASE, n + 2)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words.hashes * self.up[:n], out=self.sums[1:])

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to ``last``, the same wherever they stand."""
        return (self.sums[last] - self.sums[first]) * self.down[first]

    def whole(self) -> np.ndarray:
        return mix(self.part(self.first, self.last))

    def halves(self) -> np.ndarray:
        """Four keys per line, of which lines one word apart share at least one.

        For either possible length of the longer of two such lines: its first half,
        or the rest after it.
        """
        length, out = self.last - self.first, []
        for longer in (length, length + 1):
            half = longer // 2
            tag = longer.astype(np.uint64) * np.uint64(2)
            out.append(mix(self.part(self.first, np.minimum(self.first + half, self.last)) + mix(tag)))
            out.append(mix(self.part(np.maximum(self.last - (longer - half), self.first), self.last) + mix(tag + np.uint64(1))))
        return np.stack(out, axis=1)

    def without(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of each line without its word number ``at``."""
        first, last = self.first[line], self.last[line]
        before = self.sums[first + at] - self.sums[first]
        after = (self.sums[last] - self.sums[first + at + 1]) * UNBASE
        return mix((before + after) * self.down[first])


def powers_of(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


LINE_KEYS = T.ArrayType(T.StructType([
    T.StructField("line", T.IntegerType()), T.StructField("words", T.IntegerType()),
    T.StructField("whole", T.LongType()), T.StructField("halves", T.ArrayType(T.LongType())),
]))


def lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


@F.arrow_udf(LINE_KEYS)
def line_keys(column: pa.Array) -> pa.Array:
    """For every line of enough words: its number, length, whole hash and half keys."""
    parts = []
    for first, last, offsets, raw in slices(column):
        lines = Lines(offsets, raw)
        length = lines.last - lines.first
        long = np.flatnonzero(length >= MIN_WORDS)
        near = length[long] >= NEAR_WORDS
        halves = lists(np.where(near, 4, 0), pa.array(lines.halves()[long][near].ravel().view(np.int64)))
        rows = pa.StructArray.from_arrays(
            [pa.array(lines.number[long], pa.int32()), pa.array(length[long], pa.int32()), pa.array(lines.whole()[long].view(np.int64)), halves],
            names=["line", "words", "whole", "halves"])
        parts.append(lists(np.bincount(lines.text_of[long], minlength=last - first), rows))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([])))


@F.arrow_udf(T.ArrayType(T.LongType()))
def short_lines(column: pa.Array) -> pa.Array:
    """Whole hashes of each text's lines that have words, but too few to be compared."""
    parts = []
    for first, last, offsets, raw in slices(column):
        lines = Lines(offsets, raw)
        length = lines.last - lines.first
        short = np.flatnonzero((length > 0) & (length < MIN_WORDS))
        parts.append(lists(np.bincount(lines.text_of[short], minlength=last - first), pa.array(lines.whole()[short].view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def chosen_lines(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """The words of the wanted lines of each text, lower-case and one space apart."""
    wanted, out = wanted.to_pylist(), []
    for first, last, offsets, raw in slices(column):
        lines = Lines(offsets, raw)
        heads = np.searchsorted(lines.text_of, np.arange(last - first))
        for text in range(last - first):
            found = [heads[text] + n for n in wanted[first + text]]
            out.append([b" ".join(lines.words.text(w) for w in range(lines.first[i], lines.last[i])).decode() for i in found])
    return pa.array(out, pa.list_(pa.string()))


VARIANTS = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("variant", T.LongType())]))


@F.arrow_udf(VARIANTS)
def line_variants(column: pa.Array) -> pa.Array:
    """Every variant of a line; ``at`` is the place of the word left out, -1 for the line itself."""
    parts = []
    for _, _, offsets, raw in slices(column):
        lines = Lines(offsets, raw)
        length = lines.last - lines.first
        at = np.arange(int((length + 1).sum())) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1) - 1
        line = np.repeat(np.arange(len(length)), length + 1)
        hashes = np.where(at < 0, lines.whole()[line], lines.without(line, np.maximum(at, 0)))
        rows = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))], names=["at", "variant"])
        parts.append(lists(length + 1, rows))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([])))


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WITHOUT = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("n_lines", T.IntegerType()), T.StructField("n_removed", T.IntegerType()),
    T.StructField("emptied", T.BooleanType())])


@F.arrow_udf(WITHOUT)
def without_lines(packed: pa.Array, gone: pa.Array) -> pa.Array:
    """Compressed texts without the numbered lines."""
    out = []
    for text, numbers in zip(restored_texts(packed), gone.to_pylist()):
        lines = [] if text is None else text.split("\n")
        found = {"text": text, "n_lines": len(lines), "n_removed": 0, "emptied": False}
        if numbers:
            numbers = set(numbers)
            kept = [line for i, line in enumerate(lines) if i not in numbers]
            own = any(len(WORD.findall(line)) >= MIN_WORDS for line in kept)
            found |= {"text": "\n".join(kept), "n_removed": len(numbers), "emptied": not own}
        out.append(found)
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32()), ("emptied", pa.bool_())]))


def one_word_apart(a: str, b: str):
    """Whether two lines differ in at most one inserted, deleted or replaced word."""
    x, y = F.split(a, " "), F.split(b, " ")
    longer = F.greatest(F.size(x), F.size(y))

    def shared(x, y):
        equal = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
        first = F.array_position(equal, False)
        return F.when(first == 0, F.size(equal)).otherwise(first - 1)

    return (F.abs(F.size(x) - F.size(y)) <= 1) & (shared(x, y) + shared(F.reverse(x), F.reverse(y)) >= longer - 1)


def document():
    """A document is known by its id and text; rows that repeat both are treated alike."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one (by doc_id, then line): ``doc``, and their numbers ``gone``."""
    docs = docs.where("text IS NOT NULL").select(document().alias("doc"), "text")
    keys = written(docs.select("doc", F.inline(line_keys.asNondeterministic()("text"))), "lines")
    place = F.struct("doc", "line")
    wholes = written(keys.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")), "wholes")
    near = near_repeats(docs, wholes)
    marked = wholes.join(near, "whole", "left").where("n > 1 OR near").select("whole", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = keys.select("doc", "line", "whole").join(marked, "whole").where(F.col("near") | (place != F.col("first")))
    # written, so that the shuffles behind it leave the disks before whole texts are moved
    return written(gone.groupBy("doc").agg(F.collect_list("line").alias("gone")), "repeated-lines")


def near_repeats(docs: DataFrame, wholes: DataFrame) -> DataFrame:
    """Distinct lines that come one changed word after an earlier line: ``whole, near`` (always true)."""
    halves = wholes.select("whole", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high").select("half")
    # few lines share a half; once that is known, the others need not be moved again
    shared = written(shared, "shared-halves")
    close = halves.join(shared, "half").select("whole").distinct()
    firsts = wholes.join(close, "whole").select("first.doc", F.struct("first.line", "whole").alias("line"))
    wanted = written(firsts.groupBy("doc").agg(F.collect_list("line").alias("lines")), "wanted-lines")
    found = likely_in(docs, wanted).select("doc", pack("text").alias("packed")).join(wanted, "doc").dropDuplicates(["doc"])
    texts = chosen_lines.asNondeterministic()(unpack("packed"), F.col("lines.line"))
    lines = found.select("doc", F.explode(F.arrays_zip("lines", texts.alias("words"))).alias("x"))
    lines = written(lines.select(F.struct("doc", "x.lines.line").alias("place"), "x.lines.whole", "x.words"), "close-lines")

    rows = written(lines.select("place", F.inline(line_variants.asNondeterministic()("words"))), "variants")
    earliest = rows.groupBy("variant", "at").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = earliest.groupBy("variant").agg(
        F.min("first").alias("any"), F.min(F.when(F.col("at") == -1, F.col("first"))).alias("itself"), F.sum("n").alias("n"))
    groups = groups.where("n > 1").drop("n")
    # Equal variants with the same word left out come from a replaced word.  A variant equal to a
    # whole line comes from an inserted word; the whole line is then near every line of the group.
    partner = earliest.join(groups, "variant").select(
        "variant", "at", F.when(F.col("at") == -1, F.col("any")).otherwise(F.least("first", "itself")).alias("partner"))
    pairs = rows.join(partner, ["variant", "at"]).where("partner < place").groupBy("place").agg(F.min("partner").alias("partner"))
    left = lines.select("place", "whole", "words")
    right = lines.select(F.col("place").alias("partner"), F.col("words").alias("earlier"))
    tested = pairs.join(left, "place").join(right, "partner")
    return tested.where(one_word_apart("words", "earlier")).select("whole", F.lit(True).alias("near"))


def with_new_short_lines(docs: DataFrame) -> DataFrame:
    """Documents with a short line that no earlier document has: ``doc, new`` (always true)."""
    lines = docs.where("text IS NOT NULL").select(document().alias("doc"), F.explode(short_lines.asNondeterministic()("text")).alias("whole"))
    return lines.groupBy("whole").agg(F.min("doc").alias("doc")).select("doc").distinct().withColumn("new", F.lit(True))


def deduplicate_lines(docs: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """Every document's other columns as ``row`` with ``found``: its ``text`` without repeated lines, ``n_lines``, ``n_removed``, ``emptied``.

    A line is removed when an earlier line of the corpus (by doc_id, then place)
    has the same words, or, from ``NEAR_WORDS`` words on, all but one inserted,
    deleted or replaced word.  Case and punctuation do not count.  Lines of fewer
    than ``MIN_WORDS`` words stay.  ``emptied`` says that a text lost all its longer
    lines.  Null texts stay null, with no lines.  ``gone`` are the repeated lines, where
    they are known already; its further columns are passed on.
    """
    gone = repeated_lines(docs) if gone is None else gone
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    marked = docs.select(others.alias("row"), document().alias("doc"), pack("text").alias("packed"))
    more = [c for c in gone.columns if c not in ("doc", "gone")]
    joined = marked.join(gone, "doc", "left")
    return joined.select("row", *more, without_lines.asNondeterministic()("packed", "gone").alias("found"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated lines from the texts; documents that have nothing of their own left go.

    A document that loses all its longer lines stays for the sake of a short line that
    no earlier document has.

    Returns the documents' own columns, with ``n_chars`` (where there is one) counted anew.
    """
    fresh = {"text": F.col("found.text")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length("found.text").cast(docs.schema["n_chars"].dataType)
    gone = repeated_lines(docs).join(with_new_short_lines(docs), "doc", "left")
    kept = deduplicate_lines(docs, gone).where(~F.col("found.emptied") | F.col("new"))
    return kept.select(*[(fresh[c] if c in fresh else F.col("row")[c]).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line."""
    found = deduplicate_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "found.text", "found.n_lines", "found.n_removed")
