import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates as N
from tidemark.llm.components import components
from tidemark.llm.text_arrays import Words, text_buffers


def bag(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    both = sum((a & b).values())
    return both / ((a.total() + b.total() - both) or 1)


def brute_classes(rows):
    parent = {d: d for d, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            if x is not None and y is not None and (x == y or similarity(x, y) >= 0.8):
                p, q = sorted((top(a), top(b)))
                parent[q] = p
    return {d: top(d) for d in parent}


def corpus(seed=5):
    """Made-up texts: families of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[:5] + ["", "", None, None, "!!!", "!!!", "?", "one two", "One, two!", "x " * 3000, "x " * 3001]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_classes_match_all_pairs(spark, documents):
    rows = corpus()
    want = brute_classes(rows)
    got = {r.doc_id: r.class_id for r in N.near_duplicate_classes(documents(rows)).collect()}
    assert got == want
    assert len(set(want.values())) < len(want)


def test_only_texts_that_share_a_bucket_are_moved(spark, documents, monkeypatch):
    plans = {}

    def written(table, label):
        plans[label] = table._jdf.queryExecution().optimizedPlan().toString()
        return write(table, label)

    write = N.written
    monkeypatch.setattr(N, "written", written)
    N.near_duplicate_classes(documents(corpus()))
    assert "LeftSemi, (place" in plans["texts"]


def test_one_document_of_each_class_stays(spark, documents):
    rows = corpus(6)
    docs = documents(rows + [rows[0], (None, "a lone text"), (None, "a lone text")])
    docs = docs.withColumn("node", F.lit(1)).withColumn("rows", F.lit(2)).withColumn("part", F.lit(3))
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = {c for d, c in brute_classes(rows).items()} | {None}
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == sorted(-1 if x is None else x for x in want)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice("abcd") for _ in range(400))
    for _ in range(5):
        a = text()
        b = a[:500] + text()[:300]
        offsets, raw = text_buffers(pa.array([a, b]))
        sig = N.signatures(2, *N.shingle_counts(Words(offsets, raw)))
        assert abs(np.mean(sig[0] == sig[1]) - similarity(a, b)) < 0.17


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (202, 201), (201, 202)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {202: 201}


def test_empty_table(spark, documents):
    assert N.near_duplicate_classes(documents([])).count() == 0
    assert N.drop_near_duplicates(documents([])).count() == 0
