"""Finding runs, stretches of words that repeat with a period, and collapsing each to one period.

Every suffix of the words read so far is a path from a state of the suffix automaton
up its links to the root.  Appending a word recolours that path with its position, as
the access operation of a link-cut tree does, so a segment of one old colour holds the
suffixes that last ended there.  Where the longest of them is at least as long as the
distance between the two ends, it overlaps itself: a square, whose start cannot move
further left.  The same run is met again with each word until its period breaks.

Preferred paths are kept on the heavy paths of the finished link tree, one stack of
segments each: a word visits few heavy paths, and a segment it passes leaves for good.
Only stretches whose words keep coming back are read by the automaton; the others can
hold no run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_arrays import TOKEN_BYTE, Words, mix, shingle_hashes, slices, span_hashes

# A run holds at least this many words and periods.
MIN_WORDS, MIN_PERIODS = 6, 4
# Words in the sequences by which longer periods are looked for; shorter periods are looked at one by one.
GRAM = 4


class Automaton:
    """Suffix automaton of a sequence; ``ends[i]`` is the state of all of it up to place i."""

    def __init__(self, sequence: list):
        self.link, self.length, arcs, self.ends = [-1], [0], [{}], []
        link, length, last = self.link, self.length, 0
        for word in sequence:
            new = len(length)
            length.append(length[last] + 1)
            arcs.append({})
            at = last
            while at >= 0 and word not in arcs[at]:
                arcs[at][word] = new
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                next_ = arcs[at][word]
                if length[next_] == length[at] + 1:
                    link.append(next_)
                else:
                    link.append(new + 1)
                    length.append(length[at] + 1)
                    arcs.append(arcs[next_].copy())
                    link.append(link[next_])
                    link[next_] = new + 1
                    while at >= 0 and arcs[at].get(word) == next_:
                        arcs[at][word] = new + 1
                        at = link[at]
            self.ends.append(new)
            last = new

    def heavy_tops(self) -> list[int]:
        """For every state the uppermost one of its heavy path in the link tree."""
        link = self.link
        order = np.argsort(self.length, kind="stable")[1:].tolist()
        weight = [1] * len(link)
        for state in reversed(order):
            weight[link[state]] += weight[state]
        heavy = [0] * len(link)
        for state in order:
            above = link[state]
            if not heavy[above] or weight[state] > weight[heavy[above]]:
                heavy[above] = state
        top = list(range(len(link)))
        for state in order:
            if heavy[link[state]] == state:
                top[state] = top[link[state]]
        return top


def runs(sequence: list, periods: int = MIN_PERIODS) -> dict[tuple[int, int], int]:
    """The runs of at least ``periods`` (two or more) periods in a sequence: (start, smallest period) to end."""
    automaton = Automaton(sequence)
    link, length, top = automaton.link, automaton.length, automaton.heavy_tops()
    # segments of each heavy path, the one nearest to the root last: length of its lowest state, colour
    segments: dict[int, list[tuple[int, int]]] = {}
    found = {}
    for place, state in enumerate(automaton.ends):
        colour = -1
        while state > 0:
            path, depth = top[state], length[state]
            stack = segments.setdefault(path, [])
            passed = []
            while stack and stack[-1][0] <= depth:
                passed.append(stack.pop())
            if stack and not (passed and passed[-1][0] == depth):
                passed.append((depth, stack[-1][1]))
            # the lowest segment of a colour holds its longest suffix
            for longest, ended in reversed(passed):
                if ended != colour:
                    colour, period = ended, place - ended
                    if longest >= (periods - 1) * period:
                        found[place + 1 - longest - period, period] = place + 1
            stack.append((depth, place))
            state = link[path]
    return found


def true_stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the stretches in which all flags are set."""
    edges = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def repeat_distances(keys: np.ndarray) -> np.ndarray:
    """How far back each key last stood; the number of keys where it never did."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    back = np.full(len(keys), len(keys))
    back[order[same + 1]] = order[same + 1] - order[same]
    return back


def open_ranges(words: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint ranges of words, given by their hashes, such that every run lies inside one of them."""
    first, end = [], []
    for period in range(1, GRAM):
        a, b = true_stretches(words[period:] == words[:-period])
        long = b - a >= max(MIN_WORDS, MIN_PERIODS * period) - period
        first.append(a[long])
        end.append(b[long] + period)
    # a run of a longer period repeats sequences of GRAM words, each at most a period after it last stood
    back = repeat_distances(shingle_hashes(words, GRAM))
    near = back < len(back)
    while True:
        a, b = true_stretches(near)
        longest = (b - a + GRAM - 1) // (MIN_PERIODS - 1)
        bound = np.zeros(len(near), dtype=np.int64)
        bound[near] = np.repeat(np.where(longest >= GRAM, longest, 0), b - a)
        still = near & (back <= bound)
        if still.sum() == near.sum():
            break
        near = still
    first.append(np.maximum(a - longest, 0))
    end.append(b + GRAM - 1)
    first, end = np.concatenate(first), np.concatenate(end)
    out = []
    for i in np.argsort(first, kind="stable"):
        if out and first[i] < out[-1][1]:
            out[-1][1] = max(out[-1][1], int(end[i]))
        else:
            out.append([int(first[i]), int(end[i])])
    return [tuple(x) for x in out]


def text_runs(tokens: list[bytes], ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Runs of a text as (start, length, period), in that order of start and period."""
    out = []
    for first, end in ranges:
        for (start, period), stop in runs(tokens[first:end]).items():
            if stop - start >= MIN_WORDS:
                out.append((first + start, stop - start, period))
    return sorted(out, key=lambda run: (run[0], run[2]))


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
COLLAPSED = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
ARROW_COLLAPSED = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


@F.arrow_udf(COLLAPSED)
def collapse(column: pa.Array) -> pa.Array:
    """Each text's runs, and its words without the repetitions, joined by single spaces."""
    out = []
    for first, last, offsets, raw in slices(column):
        words = Words(offsets, raw, TOKEN_BYTE)
        # words of different texts never agree
        keys = span_hashes(raw, words.starts, words.ends) ^ mix(words.text_of.astype(np.uint64))
        ranges = [[] for _ in range(last - first)]
        for a, b in open_ranges(keys) if len(keys) >= MIN_WORDS else []:
            # a range may begin or end in a neighbouring text, where it holds no run
            for text in range(words.text_of[a], words.text_of[min(b, len(keys)) - 1] + 1):
                low, high = words.bounds[text:text + 2]
                ranges[text].append((int(max(a, low) - low), int(min(b, high) - low)))
        data = raw.tobytes()
        for text, found in enumerate(ranges):
            tokens = data[offsets[text]:offsets[text + 1]].split()
            listed = text_runs(tokens, found)
            if listed:
                kept = np.ones(len(tokens), dtype=bool)
                for start, length, period in listed:
                    kept[start + period:start + length] = False
                tokens = [tokens[i] for i in np.flatnonzero(kept)]
            out.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in listed], "collapsed": b" ".join(tokens).decode()})
    return pa.array(out, ARROW_COLLAPSED)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period: ``doc_id, runs, collapsed``.

    Words stand between white space (space and the control characters 9 to 13) and are
    the same only if all their bytes are.  A run is a longest stretch of at least six
    words and four of its smallest periods; ``start`` counts words from 0.  ``collapsed``
    joins by single spaces the words that no run repeats.  A null or empty text has no
    runs and an empty ``collapsed``.  Rows are independent: repeated ids stay repeated.
    """
    return docs.select("doc_id", collapse.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most periods, and digests of all runs and the collapsed text.

    Of equally strong runs the first counts, then the one of the shorter period.
    """
    # the quotient decides between different fractions for texts of up to 100 million words
    strength = F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs).select("doc_id", "runs", F.array_max(strength).alias("top"), "collapsed", F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length DIV -top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
