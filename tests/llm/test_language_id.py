import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language_id as L

# Made-up languages: each builds its words from its own syllables.
SYLLABLES = {"aa": ["lo", "mi", "ra", "te"], "bb": ["ür", "schk", "ont", "ief"], "cc": ["lo", "ür", "xa", "pe"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def labelled(rng, n, words=12):
    return [(i, sentence(rng, lang, words), lang) for i, lang in enumerate(sorted(SYLLABLES) * n)]


def test_held_out_texts_get_their_language(spark, documents):
    rng = random.Random(1)
    prototypes = L.learn_prototypes(documents(labelled(rng, 30)))
    assert sorted(prototypes) == sorted(SYLLABLES)
    fresh = documents(labelled(rng, 40))
    got = fresh.withColumn("g", L.identified(F.col("text"), prototypes)).select("lang", "g.*").toDF("want", "lang", "score").collect()
    assert sum(r.want == r.lang for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_profile_is_the_sum_of_bound_rotated_letter_vectors():
    codes = {c: L.letter_vectors(np.array([ord(c) if c != " " else 0]))[0].astype(int) for c in " abé"}
    bind = lambda t: np.roll(codes[t[0]], 2) * np.roll(codes[t[1]], 1) * codes[t[2]]
    want = bind(" ab") + bind("abé") + bind("bé ") + bind(" a ")
    assert (L.profiles(["12", "Abé, (a)", None])[1] == want).all()
    assert not L.profiles(["12", "x", None])[0].any()


def test_odd_rows(spark, documents):
    rng = random.Random(2)
    prototypes = L.learn_prototypes(documents([*labelled(rng, 5), (900, None, "aa"), (901, "lo", None), (902, "", "zz"), (903, "7", "zz")]))
    assert sorted(prototypes) == sorted(SYLLABLES)
    odd = documents([(1, None), (2, ""), (3, " 12 !?"), (4, "lomira " * 30000), (5, "lo"), (5, "lo"), (None, "schkief ont")])
    odd = odd.withColumn("guess", F.lit(1)).withColumn("doc", F.lit(2))
    kept = L.keep_identified(odd, prototypes)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 4, 5, 5]


def test_texts_unlike_every_learned_language_go(spark, documents):
    rng = random.Random(3)
    clean = [*labelled(rng, 60, 40), *((1000 + i, t, lang) for i, t, lang in labelled(rng, 20, 2))]
    # made-up keys, no real ones
    keys = " ".join("".join(rng.choice("ABCDEFGHJKLNPQVWYZ0123456789") for _ in range(32)) for _ in range(12))
    docs = documents([*clean, (5000, keys, None), (5001, "это другой язык " * 20, None)])
    prototypes = L.learn_prototypes(docs)
    kept = {r.doc_id for r in L.keep_identified(docs, prototypes, L.learn_floors(docs, prototypes)).collect()}
    assert kept == {i for i, *_ in clean}


def test_without_any_language_all_texts_with_letters_stay(spark, documents):
    docs = documents([(1, "lomira"), (2, "12 !?"), (3, None), (4, "река")])
    prototypes = L.learn_prototypes(docs)
    kept = L.keep_identified(docs, prototypes, L.learn_floors(docs, prototypes))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_nothing_learned_or_nothing_to_read(spark, documents):
    assert L.learn_prototypes(documents([])) == {}
    got = documents([(1, "lo")]).select(L.identified(F.col("text"), {}).alias("g")).collect()[0].g
    assert (got.lang, got.score) == (L.UNKNOWN, 0.0)
    assert L.keep_identified(documents([]), {}).count() == 0
