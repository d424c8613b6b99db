"""Language identification with hyperdimensional letter profiles.

Every letter gets a random vector of +1 and -1.  A letter trigram is the
elementwise product (binding) of its letters' vectors, each rotated by its place;
a text is the sum (bundle) of its trigrams; a language is the sum of its texts.
A text has the language whose prototype points most nearly the same way (cosine).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import fold, read_corpus
from tidemark.llm.text_arrays import MIX_1, mix, slices

DIMENSIONS = 1024
UNKNOWN = "und"
# More distinct language values than this are taken for a mistaken column.
MAX_LANGUAGES = 1000
# A text is unlike every learned language when it scores under this share of what the training texts
# of its length reach, not counting the lowest of them.
FLOOR_SHARE = 0.5
LOW_END = 0.01
# Bytes of text profiled at once, and trigrams turned into vectors at once.
PROFILE_BYTES = 1 << 19
TRIGRAM_BLOCK = 4096
# Length given to each text's vector before it joins its language's sum: integers add up the same in any order.
UNIT = 1 << 20


@cache
def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter; a letter's vector depends on its code point alone."""
    blocks = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(letters.astype(np.uint64)[:, None] * MIX_1 + mix(blocks + np.uint64(1)))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All letter trigrams (as rows of three code points in one integer) and the text of each.

    Runs of anything but letters count as one gap, and a trigram has a letter in
    its middle, so every letter of a text makes one.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    text_of = np.concatenate([[0], text_of])
    is_letter = letter_table()[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]  # the first of each run of other characters stands for the gap
    keep[0] = True
    codes, text_of, is_letter = np.where(is_letter, codes, 0)[keep], text_of[keep], is_letter[keep]
    middle = np.flatnonzero(is_letter)
    grams = (codes[middle - 1] << 42) | (codes[middle] << 21) | codes[middle + 1]
    return grams, text_of[middle]


def profiles(texts: list[str | None]) -> np.ndarray:
    """The bundled trigram vector of each text."""
    grams, text_of = trigrams(texts)
    distinct, which = np.unique(grams, return_inverse=True)
    counts = np.bincount(text_of * len(distinct) + which, minlength=len(texts) * len(distinct))
    counts = counts.reshape(len(texts), len(distinct)).astype(np.float32)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    mask = (1 << 21) - 1
    for at in range(0, len(distinct), TRIGRAM_BLOCK):
        block = distinct[at:at + TRIGRAM_BLOCK]
        letters, places = np.unique([block >> 42, (block >> 21) & mask, block & mask], return_inverse=True)
        vectors = letter_vectors(letters)
        first, second, third = places.reshape(3, -1)
        bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
        out += counts[:, at:at + TRIGRAM_BLOCK] @ bound.astype(np.float32)
    return out


def profiled(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first, last, _, _ in slices(column, PROFILE_BYTES):
        yield first, last, profiles(column.slice(first, last - first).to_pylist())


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed unit vectors of one partition's texts by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, last, vectors in profiled(batch.column("text")):
            scaled = np.rint(unit(vectors) * UNIT).astype(np.int64)
            for lang in set(langs[first:last]):
                sums[lang] = sums.get(lang, 0) + scaled[langs[first:last] == lang].sum(axis=0)
        if len(sums) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} distinct languages in the training rows")
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "at": np.arange(DIMENSIONS), "total": total})


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One prototype per value of ``lang``, learned from all rows that have a language and a text.

    The result is one vector per language, at most ``MAX_LANGUAGES`` of them.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sums = rows.mapInArrow(language_sums, "lang string, at long, total long")
    totals = sums.groupBy("lang", "at").agg(F.sum("total").alias("total")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda x: x["total"]).alias("vector"))
    found = totals.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct languages in the training rows")
    return {r.lang: np.array(r.vector, dtype=np.float64) for r in found if any(r.vector)}


def identified(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of a text and its cosine with that language's prototype, as a struct ``lang, score``.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when no language was learned.  Of equally near languages the first
    by name is taken.
    """
    names = sorted(prototypes)
    matrix = unit(np.array([prototypes[n] for n in names])).astype(np.float32) if names else None

    @F.arrow_udf("lang string, score double")
    def classify(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, _, vectors in profiled(column):
            known = vectors.any(axis=1) if names else np.zeros(len(vectors), dtype=bool)
            near = unit(vectors) @ matrix.T if names else np.zeros((len(vectors), 1))
            best = near.argmax(axis=1)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores.append(np.where(known, np.clip(near.max(axis=1), 0.0, 1.0), 0.0))
        score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], names=["lang", "score"])

    return classify.asNondeterministic()(text)


def length_class(text: Column) -> Column:
    """Texts of one class differ in length by a factor of two at most; short texts score lower than long ones."""
    return F.floor(F.log2(F.length(text) + 1)).cast("int")


def learn_floors(labelled: DataFrame, prototypes: dict[str, np.ndarray]) -> dict[int, float]:
    """The least score of a text in a learned language, by length class.

    It lies well below what the training texts score themselves: at ``FLOOR_SHARE`` of
    the score that all but ``LOW_END`` of them reach.
    """
    if not prototypes:
        return {}
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    scores = rows.select(length_class(F.col("text")).alias("length"), identified(F.col("text"), prototypes).alias("guess")).where(F.col("guess.lang") != UNKNOWN)
    low = scores.groupBy("length").agg(F.percentile_approx("guess.score", LOW_END).alias("score"))
    return {r["length"]: r["score"] * FLOOR_SHARE for r in low.collect()}


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], floors: dict[int, float] | None = None) -> DataFrame:
    """Keep the documents whose language is recognised, with their own columns.

    A document goes when it has no letter, or when its score is below the floor of its
    length class.  Where no language was learned, every document with a letter stays.
    """
    if not prototypes:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    columns = [docs[c] for c in docs.columns]
    found = docs.select(F.struct(*columns).alias("doc"), length_class(docs["text"]).alias("length"), identified(docs["text"], prototypes).alias("guess"))
    floor = F.lit(0.0)
    for length, score in (floors or {}).items():
        floor = F.when(F.col("length") == length, score).otherwise(floor)
    return found.where((F.col("guess.lang") != UNKNOWN) & (F.col("guess.score") >= floor)).select("doc.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    prototypes = learn_prototypes(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), prototypes).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
