"""Toxicity scoring that first undoes disguised spelling (noisy-channel decoding).

Writers hide insults with look-alike characters (``1d10t``), stretched letters
(``stuuupid``) and spaced letters (``i d i o t``).  Each such passage is a lattice
of possible readings; Viterbi decoding picks the likeliest under a letter model of
the corpus.  A logistic model over letter fragments scores the text together with
the restored words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import fold, read_corpus, written
from tidemark.llm.text_arrays import LOWER, MIX_1, WORD_BYTE, slices

# Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
# Log10 costs of the channel: reading a character as another letter, leaving out a
# repeated one, and keeping a character that is no letter.
SUBSTITUTE, LEAVE_OUT, KEEP_ODD = -0.3, -0.9, -2.5

# A passage that may be disguised: letters mixed with look-alikes, a letter three
# times in a row, or three and more single letters with one character between them.
DISGUISED = re.compile(
    r"(?<![^\W_])(?:[^\W_][ .*_-]){2,}[^\W_](?![^\W_])"
    r"|(?=[^\s]*(?:[a-z][0-9@$€£|+!]+[a-z]|[0-9@$€£|+!][a-z]|[a-z][0-9@$€£]|([a-z])\1\1))[a-z0-9@$€£|+!]++"
)
# A cheap necessary sign of the above, so that most texts skip the search.
SUSPECT = re.compile(r"[a-z][0-9@$€£|+!]|[0-9@$€£|+!][a-z]|([a-z])\1\1|(?<![^\W_])[^\W_][ .*_-][^\W_][ .*_-][^\W_](?![^\W_])")

# Letter model: symbol 0 is a word's edge, 1 to 26 the letters, 27 any other character.
SYMBOLS = 28
FRAGMENT = 5
# Fragments the classifier looks at, and labelled rows it is fitted on.
MAX_FEATURES = 512
FIT_ROWS = 30_000
REMEMBERED = 50_000


def symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27


SYMBOL_OF_BYTE = np.full(256, 27, dtype=np.int32)
SYMBOL_OF_BYTE[:128] = 0
SYMBOL_OF_BYTE[97:123] = np.arange(1, 27)


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter trigram counts of one partition's texts."""
    total = np.zeros(SYMBOLS**3, dtype=np.int64)
    for batch in batches:
        for _, _, _, raw in slices(batch.column("text")):
            s = np.concatenate([[0, 0], SYMBOL_OF_BYTE[LOWER[raw]], [0]])
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})


def learn_letters(texts: DataFrame) -> np.ndarray:
    """Log10 probability of each symbol after two others, from all given texts (a table of fixed size)."""
    rows = texts.select("text").mapInArrow(letter_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for r in rows:
        counts[r.gram] = r.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 1.0
    lower = pairs / pairs.sum(axis=1, keepdims=True)
    smoothed = counts + 5.0 * lower[None]
    return np.log10(smoothed / smoothed.sum(axis=2, keepdims=True))


def readings(char: str, repeated: bool) -> list[tuple[str, float]]:
    """What a character may have been before it was disguised, with the channel's cost."""
    if char in " .*_-":
        return [(" ", 0.0), ("", 0.0)]
    options = [(letter, SUBSTITUTE) for letter in LOOK_ALIKES.get(char, "")]
    options.append((char, 0.0 if char.isalpha() else KEEP_ODD))
    if repeated:
        options.append(("", LEAVE_OUT))
    return options


def restore(passage: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised passage (Viterbi over its character lattice)."""
    states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for at, char in enumerate(passage):
        # only letters stretched to three and more may be left out; plain doubles stay
        run = passage[max(0, at - 2):at + 3]
        options = readings(char, at > 0 and passage[at - 1] == char and char * 3 in run)
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in states.items():
            for letter, cost in options:
                if letter:
                    c = 0 if letter == " " else symbol(letter)
                    state, reached = (b, c), (score + cost + model[a, b, c], text + letter)
                else:
                    state, reached = (a, b), (score + cost, text)
                if state not in following or reached > following[state]:
                    following[state] = reached
        states = following
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in states.items())[1]


class Restorer:
    """Finds and restores disguised passages; remembers the short ones it has met lately."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def __call__(self, text: str) -> str:
        """The restored passages of a lower-case text, each between spaces."""
        if not SUSPECT.search(text):
            return ""
        found = []
        for match in DISGUISED.finditer(text):
            passage = match.group()
            word = self.known.get(passage)
            if word is None:
                word = restore(passage, self.model)
                if len(passage) < 40:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[passage] = word
            found.append(word)
        return " ".join(found)


def fragments(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of five bytes of words and their edges, as an integer, and the text each stands in."""
    data = np.where(WORD_BYTE[raw], LOWER[raw], 32).astype(np.int64)
    n = len(data) - FRAGMENT + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    grams = np.zeros(n, dtype=np.int64)
    for i in range(FRAGMENT):
        grams = (grams << 8) | data[i:i + n]
    inner = np.flatnonzero((data[1:1 + n] != 32) & (data[2:2 + n] != 32) & (data[3:3 + n] != 32))
    text_of = np.searchsorted(offsets, inner, side="right") - 1
    whole = inner + FRAGMENT <= offsets[text_of + 1]
    return grams[inner[whole]], text_of[whole]


def document_fragments(column: pa.Array, restorer: Restorer) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: their number, and the fragments of each text with its restored words."""
    for first, last, _, _ in slices(column):
        texts = [(t or "").lower() for t in column.slice(first, last - first).to_pylist()]
        full = pa.array([f" {t} {restorer(t)} " for t in texts], pa.large_string())
        done = 0
        for a, b, offsets, raw in slices(full, 1 << 62):
            grams, text_of = fragments(offsets, raw)
            yield b - a, grams, text_of + a - done
            done += b - a


def count_fragments(model: np.ndarray):
    """Per slice of labelled texts: in how many toxic and other texts each fragment stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), dtype=np.int64)
            at = 0
            for n, grams, text_of in document_fragments(batch.column("text"), restorer):
                order = np.lexsort((text_of, grams))
                grams, text_of = grams[order], text_of[order]
                new = np.ones(len(grams), dtype=bool)
                new[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
                grams, flags = grams[new], toxic[at:at + n][text_of[new]]
                at += n
                if len(grams):
                    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                    bad = np.add.reduceat(flags, starts)
                    yield pa.RecordBatch.from_pydict({
                        "gram": grams[starts], "bad": bad, "good": np.diff(np.append(starts, len(grams))) - bad})
    return run


@dataclass
class Classifier:
    """A logistic model over fragments, and the letter model its texts are restored with."""

    letters: np.ndarray
    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.table = np.zeros(1 << 16, dtype=bool)
        self.table[self.slot(self.grams)] = True

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return ((grams.astype(np.uint64) * MIX_1) >> np.uint64(48)).astype(np.int64)

    def present(self, grams: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, feature) pairs among fragments."""
        if not len(self.grams):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        near = np.flatnonzero(self.table[self.slot(grams)])
        at = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
        hit = self.grams[at] == grams[near]
        pairs = np.unique(text_of[near[hit]] * len(self.grams) + at[hit])
        return pairs // len(self.grams), pairs % len(self.grams)


def fit(features: list[list[int]], toxic: np.ndarray, width: int, penalty: float = 0.3, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps; returns weights and bias."""
    x = np.zeros((len(features), width + 1), dtype=np.float32)
    for row, found in zip(x, features):
        row[found] = 1.0
    x[:, width] = 1.0
    ridge = np.full(width + 1, penalty)
    ridge[width] = 1e-3
    w = np.zeros(width + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + ridge * w
        curvature = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:width], float(w[width])


def learn(texts: DataFrame, labels: DataFrame, max_features: int = MAX_FEATURES, fit_rows: int = FIT_ROWS) -> Classifier:
    """Learn from ``doc_id, text`` rows and the labels ``doc_id, toxic`` of some of them.

    The letter model covers all texts.  The classifier is fitted on about
    ``fit_rows`` labels, chosen by a hash of their doc_id; so few fit into every
    task, and no text is shuffled to find them.  Its features are the
    ``max_features`` fragments that tell the classes of those rows apart best.
    """
    letters = learn_letters(texts.where(F.col("text").isNotNull()))
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n_labels = max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_labels)) < fit_rows)
    rows = written(texts.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled")
    totals = rows.groupBy("toxic").count().collect()
    n_bad = sum(r["count"] for r in totals if r.toxic)
    n_good = sum(r["count"] for r in totals if not r.toxic)
    if not n_bad or not n_good:
        return Classifier(letters, np.zeros(0, dtype=np.int64), np.zeros(0), 20.0 if n_bad else -20.0)
    counts = rows.mapInArrow(count_fragments(letters), "gram long, bad long, good long").groupBy("gram").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    all_rows = n_bad + n_good
    seen = F.col("bad") + F.col("good")
    gap = (F.col("bad") * F.lit(float(n_good)) - F.col("good") * F.lit(float(n_bad)))
    spread = F.lit(float(n_bad)) * F.lit(float(n_good)) * seen * (F.lit(float(all_rows)) - seen + 1)
    best = counts.orderBy((gap * gap / spread).desc(), "gram").limit(max_features).collect()
    grams = np.array(sorted(r.gram for r in best), dtype=np.int64)
    model = Classifier(letters, grams, np.zeros(len(grams)), 0.0)

    @F.arrow_udf("array<int>")
    def features(column: pa.Array) -> pa.Array:
        restorer, out = Restorer(model.letters), []
        for n, found, text_of in document_fragments(column, restorer):
            rows_, at = model.present(found, text_of)
            out += [x.tolist() for x in np.split(at, np.searchsorted(rows_, np.arange(1, n)))]
        return pa.array(out, pa.list_(pa.int32()))

    sample = rows.select(features.asNondeterministic()("text").alias("found"), "toxic").collect()
    model.weights, model.bias = fit([r.found for r in sample], np.array([r.toxic for r in sample], dtype=np.float64), len(grams))
    return model


def toxicity(text: Column, model: Classifier) -> Column:
    """Probability that a text is toxic; null and empty texts have no fragments and get the model's base rate."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        restorer, out = Restorer(model.letters), []
        for n, grams, text_of in document_fragments(column, restorer):
            rows, at = model.present(grams, text_of)
            total = np.bincount(rows, weights=model.weights[at], minlength=n) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from learning."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    training = docs.where(~held_out)
    labels = read_corpus(spark, folder, "labels").select("doc_id", "toxic")
    model = learn(training, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
