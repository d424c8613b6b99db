import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity as X

# Made-up rows: plain filler words, and insults invented for the test.
FILLER = "the river runs past green fields and old stone walls while people walk home in the evening light".split()
INSULTS = ["grobnik", "splandor", "vermolt"]


def sentence(rng, toxic, words=25):
    out = [rng.choice(FILLER) for _ in range(words)]
    if toxic:
        out[rng.randrange(words)] = rng.choice(INSULTS)
        out[rng.randrange(words)] = rng.choice(INSULTS)
    return " ".join(out)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("", 0), ("x", None)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return X.learn(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))


def scores(spark, model, texts):
    df = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "i int, text string, score double")
    return [r.p for r in df.select("i", X.toxicity(F.col("text"), model).alias("p")).orderBy("i").collect()]


def test_held_out_texts(spark, model):
    rng = random.Random(8)
    flags = [i % 2 == 0 for i in range(200)]
    got = scores(spark, model, [sentence(rng, f) for f in flags])
    assert sum((p >= 0.5) == f for p, f in zip(got, flags)) >= 196


@pytest.mark.parametrize("hidden,plain", [
    ("gr0bn1k", "grobnik"), ("grooobnik", "grobnik"), ("g r o b n i k", "grobnik"), ("v.e.r.m.o.l.t", "vermolt"), ("$pl@ndor", "splandor"),
])
def test_disguised_words_are_restored_and_scored(spark, model, hidden, plain):
    assert X.Restorer(model.letters)(f"you {hidden} there") == plain
    assert scores(spark, model, [f"people walk {hidden} home {hidden}"])[0] >= 0.5


def test_odd_texts(spark, model):
    got = scores(spark, model, [None, "", "a", "1 2 3 4", "é" * 5, "river " * 40000, "aaaa" * 5000])
    assert all(0 <= p < 0.5 for p in got)


def test_one_class_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "some words here", 0)], "doc_id long, text string, toxic int")
    assert scores(spark, X.learn(rows, rows), ["grobnik"])[0] < 0.01
    assert scores(spark, X.learn(rows.limit(0), rows.limit(0)), ["grobnik", None])[0] < 0.01
