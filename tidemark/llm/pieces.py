"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair encoding merges the best-scored neighbouring pieces first, from an agenda
of candidates; the new words of a run of texts are merged side by side.  With dropout every candidate is skipped when a keyed hash of it says
so, which gives other, equally valid segmentations of the same text; the same seed
gives the same ones again.  Decoding returns the exact text for any of them.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus
from tidemark.llm.text_arrays import mix

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
DROPOUT = 0.1
# Segmentations a word can take under one seed; each document draws one of them.
VARIANTS = 4
REMEMBERED = 100_000
# Texts whose new words are merged side by side.
TOGETHER = 250
# Words up to these lengths are merged with others of about their length, longer ones alone.
WIDTHS = (5, 8, 12, 20, 40)
NO_MERGE = 1 << 40
SKIP_SLOTS = 1 << 16
PART_BITS = 24
NO_PART = (1 << PART_BITS) - 1
# Stands for a literal space symbol among the units of a text.
LITERAL = ""


@dataclass
class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with their ids and order of merging, small enough for every task."""

    ids: dict[str, int]
    ranks: dict[str, int]
    bytes_: list[int]
    decoded: list[bytes]
    piece_ids: np.ndarray | None = None  # by rank
    numbers: np.ndarray | None = None  # of every character as a part
    pairs: np.ndarray | None = None  # two parts that make a piece, and its rank
    pair_ranks: np.ndarray | None = None
    spanned: np.ndarray | None = None  # two characters that stand side by side in a piece

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        vocabulary, scores = cls({}, {}, [0] * 256, []), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            text = piece.replace(SPACE, " ").encode()
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                vocabulary.bytes_[value], text = i, bytes([value])
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                text = b""
            else:
                vocabulary.ids[piece], scores[piece] = i, model.get_score(i)
            vocabulary.decoded.append(text)
        vocabulary.ranks = {piece: rank for rank, piece in enumerate(sorted(scores, key=lambda p: -scores[p]))}
        vocabulary.number_parts()
        return vocabulary

    def number_parts(self) -> None:
        """List which parts make a piece; a part is a piece, numbered by rank, or a character that is none, numbered after them."""
        self.piece_ids = np.array([self.ids[piece] for piece in self.ranks], dtype=np.int32)
        self.numbers = len(self.ranks) + np.arange(0x110000, dtype=np.int32)
        for piece, rank in self.ranks.items():
            if len(piece) == 1:
                self.numbers[ord(piece)] = rank
        made, spanned = {}, set()
        for piece, rank in self.ranks.items():
            for i in range(1, len(piece)):
                left, right = self.number(piece[:i]), self.number(piece[i:])
                if left is not None and right is not None:
                    made[left << PART_BITS | right] = rank
                spanned.add(self.number(piece[i - 1]) << PART_BITS | self.number(piece[i]))
        self.pairs = np.array(sorted(made), dtype=np.int64)
        self.pair_ranks = np.array([made[pair] for pair in sorted(made)], dtype=np.int64)
        self.spanned = np.array(sorted(spanned), dtype=np.int64)

    def number(self, part: str) -> int | None:
        return int(self.numbers[ord(part)]) if len(part) == 1 else self.ranks.get(part)


def places(table: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of parts stand in a sorted table, and whether they do."""
    keys = left << PART_BITS | right
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Encoder:
    """Encodes texts; remembers the segmentations of words it has met lately."""

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        self.vocabulary = vocabulary
        # the keyed hash of a candidate merge looks up here whether it is left out
        key = mix(np.array([seed], dtype=np.int64).view(np.uint64))
        self.skip = mix(np.arange(SKIP_SLOTS, dtype=np.uint64) + key) < np.uint64(min(dropout, 1 - 2**-53) * 2**64)
        # ids are kept as bytes, which joins them fast
        self.known: list[dict[str, bytes]] = [{} for _ in range(VARIANTS)]
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that neighbouring parts make together."""
        at, found = places(self.vocabulary.pairs, left, right)
        return np.where(found, self.vocabulary.pair_ranks[at], NO_MERGE)

    def merge_short(self, parts: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Merge the parts of many words side by side, each best rank first, the leftmost of equals.

        A row holds the parts of a word, and ends in at least one ``NO_PART``.  The
        agenda of a word is the row of its neighbours' ranks.
        """
        columns = np.arange(parts.shape[1])
        agenda = self.rank(parts[:, :-1], parts[:, 1:])
        merged, rows = np.empty_like(parts), np.arange(len(parts))
        while len(rows):
            at = agenda.argmin(axis=1)
            best = agenda[np.arange(len(rows)), at]
            more = best < NO_MERGE
            if not more.all():
                merged[rows[~more]] = parts[~more]
                rows, parts, agenda, variants, at, best = (x[more] for x in (rows, parts, agenda, variants, at, best))
            skipped = self.skip[(best * 1031 + at * 8209 + variants * 40503) % SKIP_SLOTS]
            agenda[skipped, at[skipped]] = NO_MERGE
            row, at = np.flatnonzero(~skipped), at[~skipped]
            parts[row, at] = best[~skipped]
            # what stands after the merged pair moves up by one
            moved = columns[:-1] + (columns[:-1] > at[:, None])
            parts[row, :-1] = parts[row[:, None], moved]
            agenda[row, :-1] = agenda[row[:, None], moved[:, :-1]]
            agenda[row, at] = self.rank(parts[row, at], parts[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            agenda[row, at - 1] = self.rank(parts[row, at - 1], parts[row, at])
        return merged

    def merge_long(self, parts: list[str], variant: int) -> list[str]:
        """The same for one text with a heap as agenda, where it is too long to search again after every merge."""
        rank, skip, n = self.vocabulary.ranks.get, self.skip, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank(a + b, NO_MERGE), i, i + 1, len(a) + len(b)) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(agenda)
        while agenda:
            best, left, right, length = heapq.heappop(agenda)
            if best == NO_MERGE:
                break
            # a candidate is stale once either side has been merged with another piece
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != length:
                continue
            if skip[(best * 1031 + left * 8209 + variant * 40503) % SKIP_SLOTS]:
                continue
            parts[left], parts[right] = parts[left] + parts[right], ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            for a, b in ((left, after[left]), (before[left], left)):
                if a >= 0 and b < n:
                    heapq.heappush(agenda, (rank(parts[a] + parts[b], NO_MERGE), a, b, len(parts[a]) + len(parts[b])))
        return [p for p in parts if p]

    def merged(self, chars: np.ndarray, starts: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """The parts that remain of each word, from its start on; ``NO_PART`` fills the rest of its place.

        Words are cut further wherever no piece of the vocabulary spans two characters.
        """
        parts = self.vocabulary.numbers[chars].astype(np.int64)
        opens = np.ones(len(parts), dtype=bool)
        opens[1:] = ~places(self.vocabulary.spanned, parts[:-1], parts[1:])[1]
        opens[starts] = True
        heads = np.flatnonzero(opens)
        sizes = np.diff(heads, append=len(parts))
        variants = variants[np.searchsorted(starts, heads, side="right") - 1]
        for shortest, longest in zip((1, *WIDTHS), WIDTHS):
            group = np.flatnonzero((sizes > shortest) & (sizes <= longest))
            if len(group):
                columns = np.arange(longest + 1)
                inside = columns < sizes[group, None]
                places_of = (heads[group, None] + columns)[inside]
                rows = np.full(inside.shape, NO_PART, dtype=np.int64)
                rows[inside] = parts[places_of]
                parts[places_of] = self.merge_short(rows, variants[group])[inside]
        for i in np.flatnonzero(sizes > WIDTHS[-1]):
            place = slice(heads[i], heads[i] + sizes[i])
            left = [self.vocabulary.number(p) for p in self.merge_long(list(chars[place].tobytes().decode("utf-32-le")), int(variants[i]))]
            parts[place] = left + [NO_PART] * (sizes[i] - len(left))
        return parts

    def learn(self, wanted: list[set[str]]) -> None:
        """Remember the ids of the wanted units of each variant; characters without a piece are spelled in bytes."""
        units = list(chain.from_iterable(wanted))
        if not units:
            return
        ends = np.cumsum([len(unit) for unit in units])
        chars = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32)
        parts = self.merged(chars, np.append(0, ends[:-1]), np.repeat(np.arange(len(wanted)), [len(w) for w in wanted]))
        pieces = len(self.vocabulary.ranks)
        there = parts != NO_PART
        bare = there & (parts >= pieces)
        letters = (parts[bare] - pieces).astype(np.uint32)
        times = there.astype(np.int64)
        times[bare] += (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        ids = np.repeat(self.vocabulary.piece_ids[np.where(there & ~bare, parts, 0)], times)
        ids[np.repeat(bare, times)] = np.array(self.vocabulary.bytes_)[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        stops, data, first = (np.cumsum(times)[ends - 1] * ids.itemsize).tolist(), ids.tobytes(), 0
        known = chain.from_iterable(repeat(known, len(w)) for known, w in zip(self.known, wanted))
        for table, unit, stop in zip(known, units, stops):
            table[unit] = data[first:stop]
            first = stop

    def encode(self, texts: list[str], variants: list[int]) -> list[np.ndarray]:
        """Encode texts, each under its variant."""
        for known in self.known:
            if len(known) >= REMEMBERED:
                known.clear()
            # a literal space symbol would decode as a space, so it is spelled in bytes
            known[LITERAL] = np.array([self.vocabulary.bytes_[b] for b in SPACE.encode()], dtype=np.int32).tobytes()
        rows, wanted = [], [set() for _ in self.known]
        for text, variant in zip(texts, variants):
            units = []
            for i, part in enumerate((" " + text).split(SPACE) if text else []):
                units += [LITERAL] * (i > 0) + self.units.findall(part.replace(" ", SPACE))
            rows.append(units)
            wanted[variant].update(units)
        wanted = [units.difference(known) for units, known in zip(wanted, self.known)]
        self.learn(wanted)
        out = [np.frombuffer(b"".join(map(self.known[variant].__getitem__, units)), dtype=np.int32) for units, variant in zip(rows, variants)]
        for known, units in zip(self.known, wanted):
            for unit in units:
                if len(unit) > 32:  # seldom met again
                    del known[unit]
        return out

    def __call__(self, text: str, variant: int) -> list[int]:
        return self.encode([text], [variant])[0].tolist()


def encoded(text: Column, key: Column, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Piece ids of a text; ``key`` (any column) draws the segmentation.  A null text stays null, an empty one has no pieces."""
    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, dropout, seed)
        for column, variants in texts:
            offsets, parts = [0], [np.zeros(0, dtype=np.int32)]
            texts, variants = column.to_pylist(), variants.to_pylist()
            for first in range(0, len(texts), TOGETHER):
                for ids in encoder.encode(texts[first:first + TOGETHER], variants[first:first + TOGETHER]):
                    parts.append(ids)
                    offsets.append(offsets[-1] + len(ids))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts)), mask=column.is_null())

    return encode.asNondeterministic()(text, F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(VARIANTS)).cast("int"))


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for; null for null."""
    data = np.frombuffer(b"".join(vocabulary.decoded), dtype=np.uint8)
    lengths = np.array([len(text) for text in vocabulary.decoded])
    heads = np.cumsum(lengths) - lengths

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = column.flatten().to_numpy(zero_copy_only=False)
        counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts, sizes = heads[pieces], lengths[pieces]
        # every text was encoded after a space
        first = (np.cumsum(counts) - counts)[counts > 0]
        starts[first] += 1
        sizes[first] -= 1
        ends = np.append(0, np.cumsum(sizes))
        raw = data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        offsets = ends[np.append(0, np.cumsum(counts))]
        texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)])
        return pc.if_else(column.is_valid(), texts, None).cast(pa.large_string()).cast(pa.string())

    return decode.asNondeterministic()(ids)


def tokenized(docs: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Documents with their piece ids added as ``token_ids``, in place of any column of that name."""
    return docs.withColumn("token_ids", encoded(F.col("text"), F.col("doc_id"), vocabulary, dropout, seed))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with merge-dropout, decode it again and report whether the text came back."""
    vocabulary = Vocabulary.load()
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    pieces = tokenized(docs, vocabulary)
    return pieces.select(
        "doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"),
        decoded(F.col("token_ids"), vocabulary).eqNullSafe(F.col("text")).alias("round_trip"))
