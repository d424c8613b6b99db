import random
import re

import numpy as np

from tidemark.llm import ngram_join as J


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def plain_groups(rows):
    """Compare all pairs."""
    sets = {d: shingles(t) for d, t in rows}
    parent = {d: d for d in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                p, q = sorted((top(a), top(b)))
                parent[q] = p
    return {(d, len(sets[d]), top(d)) for d in sets}


def made_up(seed, families=25):
    """Made-up texts: families of edited copies around a text that may be missing, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(families):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 9, 14, 30, 80, 200]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 20)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 2)] = [rng.choice(words) for _ in range(rng.randint(0, 2))]
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    texts += texts[:5] + ["", "", None, "  ", "  ", "One two", "one  TWO", "x " * 3000, "x " * 2000, "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark, documents):
    rows = made_up(1) + [(1000 + i, t) for i, t in made_up(2)]
    docs = documents(rows).selectExpr("*", "1 AS node", "2 AS first", "3 AS component", "4 AS bucket")
    got = [tuple(r) for r in J.linked_documents(docs).collect()]
    want = plain_groups(rows)
    assert set(got) == want and len(got) == len(rows)
    assert 40 < len({g for *_, g in want}) < len(rows) - 100


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(5)
    for size in [*range(1, 40), 100, 333, 1000]:
        sets = []
        for _ in range(60):
            # the most that two sets may differ: grown, shrunk or changed
            base = rng.integers(1 << 48, size=size, dtype=np.uint64)
            kept = rng.integers(int(np.ceil(0.85 * size - 1e-9)), size + 1)
            grown = int(np.floor(kept / 0.85 + 1e-9)) - size
            sets += [base, np.concatenate([base[:kept], rng.integers(1 << 48, size=rng.integers(0, grown + 1) if grown > 0 else 0, dtype=np.uint64)])]
        text_of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        owner, key = J.block_keys(len(sets), text_of, np.concatenate(sets))
        for i in range(0, len(sets), 2):
            assert np.intersect1d(key[owner == i], key[owner == i + 1]).size


def test_repeated_ids_and_empty_table(spark, documents):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "A b c d e"), (3, None)]
    got = sorted(J.linked_documents(documents(rows)).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (None, 2, None)]
    assert J.linked_documents(documents([])).count() == 0
