import hashlib
import random
import re

import pytest

from tidemark.llm import periodic_runs as P


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """Every run by trying all periods at all places."""
    out, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            if words[i] != words[i - period]:
                i += 1
                continue
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            if i - start >= max(6, 4 * period) and not any((start_, i_) == (start, i) for start_, i_, _ in out):
                inside = words[start:i]
                if not any(inside[q:] == inside[:-q] for q in range(1, period)):
                    out[start, i, period] = None
    return sorted(((s, e - s, p) for s, e, p in out), key=lambda r: (r[0], r[2]))


def made_up_texts(seed, count=150):
    """Made-up texts of few different words, so that runs of all kinds occur, some inside others."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        alphabet = ["a", "b", "A", "é", "cc", "d."][:rng.randint(1, 6)]
        words = []
        for _ in range(rng.randint(1, 7)):
            part = [rng.choice(alphabet) for _ in range(rng.randint(1, 12))]
            words += part * rng.choice([1, 1, 2, 4, 5]) + part[:rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_trying_every_period(spark, documents, seed):
    texts = made_up_texts(seed) + ["", None, " \n ", "one two", "x " * 5, "x " * 6, "ab ab " * 9]
    got = {r.doc_id: r for r in P.collapse_runs(documents(list(enumerate(texts)))).collect()}
    found = 0
    for i, text in enumerate(texts):
        words = words_of(text)
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        dropped = {k for s, n, p in want for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        found += len(want)
    assert found > 100


def test_long_periods_and_long_texts(spark, documents):
    rng = random.Random(4)
    unit = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    lead = [f"v{rng.randrange(10**6)}" for _ in range(5000)]
    repeated = " ".join(lead + unit * 5 + unit[:17] + lead[:40])
    row, = P.run_report(documents([(7, repeated)])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 5000, 4517, 900, 5018)
    assert row.runs_sha256 == hashlib.sha256(b"5000,4517,900\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(" ".join(lead + unit + lead[:40]).encode()).hexdigest()


def test_a_repeated_passage_far_away_is_no_run(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    text = " ".join(f"{passage} {' '.join(f'q{k}x{i}' for i in range(200))}" for k in range(6))
    assert P.open_ranges(P.span_hashes(*_spans(text))) == []
    row, = P.run_report(documents([(1, text)])).collect()
    assert (row.n_runs, row.start, row.period) == (0, None, None)


def _spans(text):
    import numpy as np

    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    words = P.Words(np.array([0, len(raw)]), raw, P.TOKEN_BYTE)
    return raw, words.starts, words.ends


def test_strongest_run_and_ties(spark, documents):
    rows = [(1, "a a a a a a b c b c b c b c b c b c"), (2, "x y x y x y x y z z z z z z z z"), (2, None), (None, "k " * 8)]
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.exponent_milli) for r in P.run_report(documents(rows)).collect() if r.n_runs)
    assert got == [(0, 1, 0, 8000), (1, 2, 0, 6000), (2, 2, 8, 8000)]


def test_extra_columns_and_empty_table(spark, documents):
    docs = documents([(1, "a b")]).selectExpr("*", "1 AS runs", "2 AS collapsed", "3 AS found", "4 AS top")
    assert P.run_report(docs).count() == 1
    assert P.run_report(documents([])).count() == 0
