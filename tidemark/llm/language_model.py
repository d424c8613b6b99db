"""Language-model scores from a weighted backoff automaton over words.

The one or two words before a word are a state, and every word seen after them is an
arc.  An arc's count loses a little; what the arcs of a state lose goes to the state of
one word less, which also takes over where an arc is missing.  Last comes the word
alone, scored by its frequency.  What is taken off there goes to unseen words, which
count as one, and to all seen words by their spelling, a letter n-gram model.

Texts are kept as numbers: a word is its rank, or its hash if it is rare.  Their pairs
and triples are sent, packed, to the part of the cluster that counts the arcs of their
state.  Only counts come back, which then become the probabilities of a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import fold, read_corpus, written
from tidemark.llm.text_arrays import BASE, TOKEN_BYTE, Words, mix, slices, span_hashes

# Letters of context, and contexts whose arcs travel with every task: the most frequent ones.  The rest is joined.
CONTEXT = 5
MAX_STATES = 30_000
# Words whose values travel with every task: the most frequent ones.  The rest is joined.
COMMON = 500_000
# Numbers of what is no word: a missing second word of context, and the start of a text.  Ranks follow, rare words have the top bit.
NONE, START, RANKS = 0, 1, 2
RARE = np.uint64(1 << 63)
# A word with this share of all tokens is frequent.  Arcs of states of such words only are spread over all parts.
FREQUENT = 1 / 1000
# Tokens of the corpus for each part of the arcs, and how many turns the parts take: only one turn's pairs and triples are on the disks.
PART_TOKENS = 500_000
TURNS = 4
SPACE, END = 32, 10
# A text starts after this many end marks and a space.
LEAD = CONTEXT
# Characters that the automaton reads in one stretch; stretches run side by side.
STRETCH = 64
# Distinct n-grams a task holds before it hands them on.
HELD = 4_000_000


class Stream:
    """The tokens of a run of texts, lower-case, each followed by a space; an end mark is every text's last token."""

    def __init__(self, offsets: np.ndarray, raw: np.ndarray):
        words = Words(offsets, raw, TOKEN_BYTE)
        texts = len(offsets) - 1
        lengths = words.ends - words.starts
        # a text takes its lead (end marks and a space), its words, and an end mark with a space
        before = np.concatenate([[0], np.cumsum(lengths + 1)])
        ahead = words.text_of * (LEAD + 3) + LEAD + 1
        starts = before[:-1] + ahead
        self.chars = np.full(int(before[-1]) + texts * (LEAD + 3), SPACE, dtype=np.uint8)
        inside = np.repeat(starts - words.starts, lengths)
        source = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(words.starts, lengths)
        self.chars[source + inside] = words.data[source]
        heads = before[words.bounds[:-1]] + np.arange(texts) * (LEAD + 3)
        ends = before[words.bounds[1:]] + np.arange(texts) * (LEAD + 3) + LEAD + 1
        for i in range(LEAD):
            self.chars[heads + i] = END
        self.chars[ends] = END
        # tokens in the order of the stream
        self.starts = np.concatenate([starts, ends])
        order = np.argsort(self.starts, kind="stable")
        self.starts = self.starts[order]
        self.text_of = np.concatenate([words.text_of, np.arange(texts)])[order]
        self.hashes = np.concatenate([words.hashes, np.full(texts, END_HASH)])[order]
        self.sizes = np.concatenate([lengths, np.ones(texts, dtype=np.int64)])[order] + 1


# The end of a text is a token like any other.
END_HASH = span_hashes(np.array([END], dtype=np.uint8), np.array([0]), np.array([1]))[0]


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal keys."""
    every, which = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)


def counted(take) -> object:
    """A task that counts the keys ``take`` finds in each run of texts and hands them on in parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, _, offsets, raw in slices(batch.column("text")):
                found, n = np.unique(take(Stream(offsets, raw)), return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > HELD:
                    found, n = merged(keys, counts)
                    if len(found) > HELD // 2:
                        yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n": n})
                        keys, counts, held = [], [], 0
                    else:
                        keys, counts, held = [found], [n], len(found)
        if keys:
            found, n = merged(keys, counts)
            yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n": n})
    return run


def letters_of(stream: Stream, tokens: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Where the characters of these tokens stand, each token with the space after it."""
    starts, sizes = stream.starts[tokens], stream.sizes[tokens]
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def grams_at(stream: Stream, at: np.ndarray) -> np.ndarray:
    """Each of these characters with the ``CONTEXT`` characters before it, packed into one integer."""
    grams = np.zeros(len(at), dtype=np.uint64)
    for back in range(CONTEXT, -1, -1):
        grams = grams << np.uint64(8) | stream.chars[at - back].astype(np.uint64)
    return grams


def letter_grams(stream: Stream) -> np.ndarray:
    """Every scored character with those before it."""
    return grams_at(stream, letters_of(stream))


def count(texts: DataFrame, take) -> DataFrame:
    return texts.select("text").mapInArrow(counted(take), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Automaton:
    """Backoff automaton over characters: where each arc leads and its log10 probability."""

    symbol: np.ndarray  # class of each byte
    width: int  # number of classes
    leads_to: np.ndarray
    cost: np.ndarray
    whole: np.ndarray  # whether a state is a context of full length with all its arcs
    grams: DataFrame | None = None  # counts of all n-grams, also those of contexts that are no states

    @classmethod
    def learn(cls, texts: DataFrame, max_states: int = MAX_STATES) -> Automaton:
        """Count letter n-grams in all texts and build the states of the ``max_states`` most frequent contexts."""
        grams = written(count(texts, letter_grams), "letter-grams")
        masks = [(1 << 8 * (length + 1)) - 1 for length in range(CONTEXT + 1)]
        shorter = grams.select("n", F.posexplode(F.array(*[F.col("key").bitwiseAND(F.lit(m)) for m in masks])).alias("length", "gram"))
        shorter = written(shorter.groupBy("length", "gram").agg(F.sum("n").alias("n")), "backoff-grams")
        contexts = shorter.groupBy("length", F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("total"))
        kept = contexts.orderBy(F.desc("total"), "length", "context").limit(max_states)
        arcs = shorter.withColumn("context", F.shiftright("gram", 8)).join(F.broadcast(kept.drop("total")), ["length", "context"])
        built = cls.build(arcs.select("length", "context", F.col("gram").bitwiseAND(F.lit(255)).alias("next"), "n").toArrow())
        built.grams = shorter
        return built

    @classmethod
    def build(cls, arcs: pa.Table) -> Automaton:
        length, context, following, n = (arcs.column(c).to_numpy().astype(np.int64) for c in ("length", "context", "next", "n"))
        order = np.lexsort((context, length))
        length, context, following, n = length[order], context[order], following[order], n[order]
        seen = np.unique(following[length == 0])
        symbol = np.zeros(256, dtype=np.int64)  # class 0: bytes never seen
        symbol[seen] = np.arange(1, len(seen) + 1)
        arcs_of: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        cuts = np.flatnonzero(np.diff(length) | np.diff(context)) + 1
        for at in np.split(np.arange(len(n)), cuts) if len(n) else []:
            arcs_of[int(length[at[0]]), int(context[at[0]])] = (symbol[following[at]], n[at])
        # every state's shorter contexts must be states too
        states = {(0, 0)}
        for size, value in arcs_of:
            for start in range(size + 1):
                for end in range(start, size + 1):
                    states.add((end - start, (value >> 8 * (size - end)) & ((1 << 8 * (end - start)) - 1)))
        number = {state: i for i, state in enumerate(sorted(states))}
        width = len(seen) + 1
        leads_to = np.zeros((len(number), width), dtype=np.int32)
        chance = np.zeros((len(number), width))
        chance[0] = 1.0 / 257
        for (size, value), i in number.items():
            if size:
                shorter = number[size - 1, value & ((1 << 8 * (size - 1)) - 1)]
                leads_to[i], chance[i] = leads_to[shorter], chance[shorter]
            if size < CONTEXT:
                for byte in seen:
                    longer = number.get((size + 1, value << 8 | int(byte)))
                    if longer is not None:
                        leads_to[i, symbol[byte]] = longer
            if (size, value) in arcs_of:
                to, times = arcs_of[size, value]
                chance[i] *= len(to)
                chance[i, to] += times
                chance[i] /= times.sum() + len(to)
        whole = np.array([state[0] == CONTEXT and state in arcs_of for state in number])
        return cls(symbol, width, leads_to.ravel(), np.log10(chance).astype(np.float32).ravel(), whole)

    def read(self, chars: np.ndarray) -> np.ndarray:
        """Log10 probability of every character after those before it, as far back as there are states."""
        return self.walk(chars)[0]

    def walk(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities that ``read`` gives, and whether each comes from a context of full length.

        A state depends on the last ``CONTEXT`` characters only, so stretches of the
        text are read side by side, each from that many characters ahead.
        """
        width = self.width
        rows = -(-len(chars) // STRETCH)
        padded = np.full(rows * STRETCH + CONTEXT, END, dtype=np.uint8)
        padded[CONTEXT:CONTEXT + len(chars)] = chars
        symbols = self.symbol[padded]
        out = np.zeros((STRETCH, rows), dtype=np.float32)
        whole = np.zeros((STRETCH, rows), dtype=bool)
        state = np.zeros(rows, dtype=np.int64)
        heads = np.arange(rows) * STRETCH
        for step in range(STRETCH + CONTEXT):
            arc = state * width + symbols[heads + step]
            if step >= CONTEXT:
                out[step - CONTEXT] = self.cost[arc]
                whole[step - CONTEXT] = self.whole[state]
            state = self.leads_to[arc].astype(np.int64)
        return out.T.ravel()[:len(chars)], whole.T.ravel()[:len(chars)]

    def chances(self) -> DataFrame:
        """The probability of every counted n-gram of full length: ``gram, chance``."""
        chances = None
        for length in range(CONTEXT + 1):
            # up to two letters there are few contexts, and each has many n-grams
            small = F.broadcast if length <= 2 else lambda table: table
            level = self.grams.where(F.col("length") == length).select("gram", "n", F.shiftright("gram", 8).alias("context"))
            totals = level.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("types"))
            rows = level.join(small(totals), "context").withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)))
            if chances is None:
                rows = rows.withColumn("shorter", F.lit(1.0 / 257))
            else:
                rows = rows.join(small(chances.toDF("suffix", "shorter")), "suffix")
            chances = rows.select("gram", ((F.col("n") + F.col("types") * F.col("shorter")) / (F.col("total") + F.col("types"))).alias("chance"))
        return chances


def found_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of each run of texts, with their letters and counts."""
    for batch in batches:
        for _, _, offsets, raw in slices(batch.column("text")):
            stream = Stream(offsets, raw)
            keys, at, n = np.unique(stream.hashes, return_index=True, return_counts=True)
            ends = np.cumsum(stream.sizes[at])
            # the space after each word is left out
            letters = np.delete(stream.chars[letters_of(stream, at)], ends - 1)
            bounds = np.concatenate([[0], ends - np.arange(1, len(at) + 1)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(letters))
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "word": words, "n": n})


def discount_of(once: int, twice: int) -> float:
    """What every count loses: the usual estimate from what was seen once and twice."""
    return once / (once + 2 * twice) if once else 0.5


def summed_up(counts) -> DataFrame:
    """Of a table or grouped table with counts ``n``: their sum, how many there are, and how many are one and two."""
    return counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))


def spelled_words(words: DataFrame, spelling: Automaton) -> DataFrame:
    """Add ``spelled``, the log10 probability of each word's letters and the space after it.

    The words are distinct, and those the spelling was learned from.  Letters after
    frequent contexts are read in the tasks; the others meet their probabilities in
    a join.
    """
    states = replace(spelling, grams=None)  # tasks take no tables

    @F.arrow_udf("spelled double, rare array<bigint>")
    def spell(column: pa.Array) -> pa.Array:
        parts = []
        for first, last, offsets, raw in slices(column):
            stream = Stream(offsets, raw)
            word = np.searchsorted(stream.text_of, np.arange(last - first))
            at, owner = letters_of(stream, word), np.repeat(np.arange(last - first), stream.sizes[word])
            cost, whole = (x[at] for x in states.walk(stream.chars))
            rare = np.bincount(owner[~whole], minlength=last - first)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(owner[whole], weights=cost[whole], minlength=last - first).astype(np.float64)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(grams_at(stream, at[~whole]).view(np.int64))),
            ], names=["spelled", "rare"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("spelled", pa.float64()), ("rare", pa.list_(pa.int64()))]))

    read = written(words.withColumn("part", spell.asNondeterministic()("word")), "spelled-words")
    rare = read.select("word", F.explode("part.rare").alias("gram")).join(spelling.chances(), "gram")
    rare = rare.groupBy("word").agg(F.sum(F.log10("chance")).alias("more"))
    return read.join(rare, "word", "left").select(*words.columns, (F.col("part.spelled") + F.coalesce("more", F.lit(0.0))).alias("spelled"))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, in the order of the keys, and which of them every entry is."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


@dataclass
class Lexicon:
    """The common words by rank: hashes in order with their ranks, and of each rank its count and probability."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    frequent: int  # so many ranks are frequent words

    @classmethod
    def of(cls, words: DataFrame, common: int, tokens: int) -> Lexicon:
        top = words.orderBy(F.desc("n"), "key").limit(common).toArrow()
        hashes, counts = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy()
        # rows may come in any order
        ranked = np.lexsort((hashes, -counts))
        hashes, counts = hashes[ranked], counts[ranked]
        order = np.argsort(hashes)
        return cls(hashes[order], order.astype(np.int32), counts, top.column("chance").to_numpy()[ranked], int((counts >= tokens * FREQUENT).sum()))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        # a run of texts has few distinct words, and in order they are found sooner
        first, which = grouped(hashes)
        hashes = hashes[first]
        out = hashes | RARE
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            out[known] = self.ranks[at[known]].astype(np.uint64) + np.uint64(RANKS)
        return out[which]


LARGE = (1 << 32) - 1


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers, compressed byte by byte: small numbers take little room, large ones follow at the end."""
    rows = np.concatenate(columns).astype(np.uint64, copy=False)
    small = np.minimum(rows, np.uint64(LARGE)).astype(np.uint32)
    planes = np.ascontiguousarray(small.view(np.uint8).reshape(-1, 4).T)
    head = np.array([len(rows)], dtype=np.uint64)
    return zstandard.ZstdCompressor(level=1).compress(b"".join([head.tobytes(), planes.tobytes(), rows[small == LARGE].tobytes()]))


def unpacked(data: bytes, columns: int) -> np.ndarray:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    end = 8 + 4 * int(data[:8].view(np.uint64)[0])
    small = np.ascontiguousarray(data[8:end].reshape(4, -1).T).view(np.uint32).ravel()
    rows = small.astype(np.uint64)
    rows[small == LARGE] = np.frombuffer(data[end:].tobytes(), dtype=np.uint64)
    return rows.reshape(columns, -1)


def gram_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the states of pairs and triples (three rows of word numbers), and of the whole."""
    states = mix(mix(grams[0]) * BASE + grams[1])
    return states, mix(states * BASE + grams[2])


class Grams:
    """The distinct pairs and triples in a run of texts, in the order of the parts that count their states (of one turn, or all)."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, frequent: int, parts: int, turn: int | None = None):
        first = np.zeros(len(words), dtype=bool)
        first[np.cumsum(sizes) - sizes] = True
        before = np.where(first, np.uint64(START), np.roll(words, 1))
        self.later = later = np.flatnonzero(~first)  # tokens with two before them
        # pairs, then triples; hashes as in gram_keys, where NONE adds nothing
        single = mix(before)
        states = np.concatenate([single, mix(single[later - 1] * BASE + before[later])])
        keys = mix(states * BASE + np.concatenate([words, words[later]]))
        common = before < frequent + RANKS
        spread = np.concatenate([common, common[later] & common[later - 1]])
        part = (np.where(spread, keys, states) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        if turn is None:
            own = np.arange(len(keys))
        else:
            own = np.flatnonzero((part >= turn * parts // TURNS) & (part < (turn + 1) * parts // TURNS))
            keys, part = keys[own], part[own]
        at, which = grouped(keys)
        order = np.argsort(part[at], kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        at = at[order]
        self.which = place[which]  # of each token's pair, then of each later token's triple
        self.counts = np.bincount(self.which, minlength=len(at))
        self.bounds = np.searchsorted(part[at], np.arange(parts + 1, dtype=np.uint64))
        at = own[at]
        self.states, self.spread = states[at], spread[at]
        triple = at >= len(words)
        token = np.concatenate([np.arange(len(words)), later])[at]
        self.grams = np.stack([np.where(triple, before[token - 1], np.uint64(NONE)), before[token], words[token]])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def numbered(docs: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Runs of texts as word numbers, each run one row with its documents and its rare words."""
    texts = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, offsets, raw in slices(batch.column("text")):
                stream = Stream(offsets, raw)
                words = lexicon.value.numbers(stream.hashes)
                rare = np.unique(words[words >= RARE])
                doc = batch.column("doc").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(doc)], pa.int32()), doc), pa.array([packed(words)], pa.binary()),
                    pa.array([packed(np.bincount(stream.text_of))], pa.binary()), pa.array([rare.view(np.int64)], pa.list_(pa.int64()))],
                    ["docs", "words", "sizes", "rare"])

    schema = T.StructType().add("docs", T.ArrayType(texts.schema["doc"].dataType)).add("words", "binary").add("sizes", "binary").add("rare", T.ArrayType(T.LongType()))
    return texts.mapInArrow(run, schema)


def dealt_grams(frequent: int, parts: int, turn: int):
    """A task that sends the pairs and triples of numbered texts to their parts, with their counts if the texts are learned from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, learned, words, sizes in rows_of(batches):
            found = Grams(unpacked(words, 1)[0], unpacked(sizes, 1)[0].astype(np.int64), frequent, parts, turn)
            counts = found.counts if learned else np.zeros_like(found.counts)
            dealt = np.flatnonzero(np.diff(found.bounds))
            rows = [slice(found.bounds[part], found.bounds[part + 1]) for part in dealt]
            yield pa.RecordBatch.from_arrays([
                pa.array(dealt, pa.int32()), pa.array([run_id] * len(rows), pa.int64()),
                pa.array([packed(*found.grams[:, at], counts[at]) for at in rows], pa.binary())], ["part", "run", "grams"])
    return run


SPREAD = pa.list_(pa.struct([("state", pa.int64()), ("total", pa.int64()), ("types", pa.int64())]))
COUNTED = "part int, run long, answer binary, times array<long>, spread array<struct<state: long, total: long, types: long>>"


def counted_arcs(frequent: int):
    """A task that adds up the arcs of each of its parts and answers every run of texts.

    An answer has the count of each pair and triple, and the total and number of arcs of
    its state.  Each part also tells how many of its pairs and triples were seen once
    and twice, and what it has of the states that are spread over all parts.
    """
    def count_part(part: int, runs: list[int], held: list[bytes]) -> Iterator[pa.RecordBatch]:
        rows = [unpacked(grams, 4) for grams in held]
        ends = np.cumsum([r.shape[1] for r in rows])
        rows = np.concatenate(rows, axis=1)
        states, keys = gram_keys(rows)
        at, which = grouped(keys)
        n = np.bincount(which, weights=rows[3]).astype(np.int64)
        first, state = grouped(states)
        totals = np.bincount(state, weights=rows[3]).astype(np.int64)
        types = np.bincount(state[at[n > 0]], minlength=len(first))
        answer = np.stack([n[which], totals[state], types[state]])
        size = rows[0, at] != NONE
        times = [int(((n == k) & (size == triple)).sum()) for triple in (False, True) for k in (1, 2)]
        wide = (rows[:2, first] < frequent + RANKS).all(axis=0) & (totals > 0)
        spread = [{"state": s, "total": t, "types": k} for s, t, k in zip(states[first[wide]].view(np.int64).tolist(), totals[wide].tolist(), types[wide].tolist())]
        answers = [packed(*answer[:, end - r:end]) for end, r in zip(ends, np.diff(ends, prepend=0))]
        none = [None] * len(runs)
        yield pa.RecordBatch.from_arrays([
            pa.array([part] * (len(runs) + 1), pa.int32()), pa.array([*runs, None], pa.int64()), pa.array([*answers, None], pa.binary()),
            pa.array([*none, times], pa.list_(pa.int64())), pa.array([*none, spread], SPREAD)], ["part", "run", "answer", "times", "spread"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs, held = None, [], []
        for part, run_id, grams in rows_of(batches):
            if part != current and held:
                yield from count_part(current, runs, held)
                runs, held = [], []
            current = part
            runs.append(run_id)
            held.append(grams)
        if held:
            yield from count_part(current, runs, held)
    return run


@dataclass
class Model:
    """Word probabilities, and the numbered texts whose pairs and triples are the arcs."""

    words: DataFrame  # key, n, chance
    lexicon: Broadcast  # a Lexicon, sent to every executor once
    tokens: int
    distinct: int
    unseen: float  # probability of an unseen word
    runs: DataFrame

    @classmethod
    def learn(cls, docs: DataFrame, common: int = COMMON) -> Model:
        texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
        words = texts.mapInArrow(found_words, "key long, word string, n long").groupBy("key", "word").agg(F.sum("n").alias("n"))
        words = written(words, "word-counts")
        seen = summed_up(words).first()
        tokens = seen.tokens or 0
        discount, unseen, by_spelling = chances(tokens, seen.distinct, seen.once, seen.twice)
        # frequency is in the counts already, so spelling is learned from every word once
        words = spelled_words(words, Automaton.learn(words.select(F.col("word").alias("text"))))
        chance = (F.col("n") - discount) / F.lit(float(max(tokens, 1))) + by_spelling * F.pow(F.lit(10.0), F.col("spelled"))
        words = written(words.select("key", "n", chance.alias("chance")), "word-chances")
        lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon.of(words, common, tokens))
        return cls(words, lexicon, tokens, seen.distinct, unseen, numbered(docs, lexicon))


def chances(tokens: int, distinct: int, once: int, twice: int) -> tuple[float, float, float]:
    """The discount of every word's count, the probability of an unseen word, and the weight of spelling for seen ones.

    Of what the discount frees, unseen words get the share that words seen once have
    of all words.
    """
    if not tokens:
        return 0.0, 1.0, 0.0
    discount = discount_of(once, twice)
    freed = discount * distinct / tokens
    unseen = max(once, 1) / (distinct + 1)
    return discount, freed * unseen, freed * (1 - unseen)


def looked_up(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of the wanted keys, 0 where there is none; ``keys`` are in order."""
    if not len(keys):
        return [np.zeros(len(wanted), dtype=v.dtype) for v in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return [np.where(known, v[at], 0) for v in values]


SCORES = ("n_tokens", "n_known", "base_score", "score")


def scored_runs(model: Model, parts: int, discounts: tuple[float, float], wide: Broadcast):
    """A task that turns the counts found for a run of texts into the scores of its documents."""
    common_words, unseen = model.lexicon, model.unseen
    floor = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))

    def backed_off(counts: np.ndarray, discount: float, shorter: np.ndarray) -> np.ndarray:
        n, total, types = counts
        return np.where(total > 0, (np.maximum(n - discount, 0) + discount * types * shorter) / np.maximum(total, 1), shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, spread = common_words.value, wide.value
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                words, sizes = (unpacked(row.column(c)[0].as_py(), 1)[0] for c in ("words", "sizes"))
                sizes = sizes.astype(np.int64)
                grams = Grams(words, sizes, lexicon.frequent, parts)
                counts = np.zeros((3, len(grams.counts)))
                for answer in row.column("answers")[0].as_py():
                    counts[:, grams.bounds[answer["part"]]:grams.bounds[answer["part"] + 1]] = unpacked(answer["answer"], 3)
                counts[1:, grams.spread] = looked_up(spread[0], grams.states[grams.spread], *spread[1:])
                known = row.column("known").flatten()
                key, n, chance = (known.field(c).to_numpy(zero_copy_only=False) for c in ("key", "n", "chance"))
                order = np.argsort(key.view(np.uint64))
                n, chance = looked_up(key.view(np.uint64)[order], words, n[order], chance[order])
                common = words < RARE
                at = (words[common] - np.uint64(RANKS)).astype(np.int64)
                n[common], chance[common] = lexicon.counts[at], lexicon.chances[at]
                chance[n == 0] = unseen
                chance = backed_off(counts[:, grams.which[:len(words)]], discounts[0], chance)
                chance[grams.later] = backed_off(counts[:, grams.which[len(words):]], discounts[1], chance[grams.later])
                total = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
                scores = sizes, total((n > 0).astype(np.int64)), total(np.log10(n + 0.5) - floor), total(np.log10(chance))
                yield pa.RecordBatch.from_arrays([row.column("docs").flatten(), *map(pa.array, scores)], ["doc", *SCORES])
    return run


def score_texts(docs: DataFrame, model: Model, learned_too: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every document.

    ``base_score`` adds up smoothed word frequencies, ``score`` the model's log10
    probabilities; both count the end of the text as a token.  Null texts count as
    empty.  With ``learned_too`` the documents that the model was learned from, which
    need the same columns, are scored and returned as well.
    """
    frequent, parts = model.lexicon.value.frequent, model.tokens // PART_TOKENS + 1
    new = numbered(docs, model.lexicon)
    doc = new.schema["docs"].dataType.elementType
    learned = model.runs if learned_too else model.runs.withColumn("docs", F.lit(None).cast(new.schema["docs"].dataType))
    runs = learned.withColumn("learned", F.lit(True)).union(new.withColumn("learned", F.lit(False)))
    runs = written(runs.withColumn("run", F.monotonically_increasing_id()), "numbered-texts")
    answers = None
    for turn in range(TURNS):
        dealt = runs.select("run", "learned", "words", "sizes").mapInArrow(dealt_grams(frequent, parts, turn), "part int, run long, grams binary")
        placed = dealt.repartitionById(parts // TURNS + 1, F.col("part") - turn * parts // TURNS).sortWithinPartitions("part")
        more = written(placed.mapInArrow(counted_arcs(frequent), COUNTED), "arc-counts")
        answers = more if answers is None else answers.union(more)
    times = answers.agg(*[F.coalesce(F.sum(F.col("times")[i]), F.lit(0)) for i in range(4)]).first()
    spread = answers.select(F.inline("spread")).groupBy("state").agg(F.sum("total").alias("total"), F.sum("types").alias("types")).toArrow()
    spread = np.stack([spread.column(c).to_numpy().view(np.uint64) for c in ("state", "total", "types")])
    spread = docs.sparkSession.sparkContext.broadcast(spread[:, np.argsort(spread[0])])

    wanted = runs if learned_too else runs.where("NOT learned")
    answers = answers.where("run IS NOT NULL")
    words = model.words.select(F.col("key").bitwiseOR(F.lit(-1 << 63)).alias("key"), "n", "chance")
    schema = T.StructType().add("doc", doc).add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    score = scored_runs(model, parts, (discount_of(*times[:2]), discount_of(*times[2:])), spread)
    scores = None
    for turn in range(TURNS):
        mine = F.pmod(F.hash("run"), F.lit(TURNS)) == turn
        texts = wanted.where(mine)
        counts = answers.where(mine).groupBy("run").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))
        known = texts.select("run", F.explode("rare").alias("key")).join(words, "key").groupBy("run").agg(F.collect_list(F.struct("key", "n", "chance")).alias("known"))
        found = texts.select("run", "docs", "words", "sizes").join(counts, "run").join(known, "run", "left")
        more = written(found.mapInArrow(score, schema), "text-scores")
        scores = more if scores is None else scores.union(more)
    return scores.select("doc.*", *SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from learning."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 1)
    model = Model.learn(docs.where(~F.col("held_out")))
    return score_texts(docs.where("held_out"), model, learned_too=True).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
