import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import language_model as L
from tidemark.llm.text_arrays import text_buffers


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def corpus(seed, n):
    rng = random.Random(seed)
    words = ["river", "Stone", "é,", "walks", "x\x00y", "wald"] + [f"w{i}" for i in range(60)]
    text = lambda: rng.choice([" ", "\t\n"]).join(rng.choice(words) for _ in range(rng.randint(0, 40)))
    return [text() for _ in range(n)]


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_base_scores_match_a_plain_count(spark, documents, common):
    train = [*corpus(1, 40), None, ""]
    test = [*corpus(2, 30), None, "", "new words only", "word " * 20000]
    counts = Counter(t for text in train for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    model = L.Model.learn(documents(list(enumerate(train))), common)
    assert (model.tokens, model.distinct) == (total, distinct)
    got = {r.doc_id: r for r in L.score_texts(documents(list(enumerate(test))), model).collect()}
    assert len(got) == len(test)
    for i, text in enumerate(test):
        want = [counts[t] for t in tokens(text)]
        assert got[i].n_tokens == len(want) and got[i].n_known == sum(c > 0 for c in want)
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in want)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0


def test_model_beats_plain_frequencies_on_held_out_texts(spark, documents):
    # every training text has a word of its own, so unseen words are to be expected
    model = L.Model.learn(documents([(i, f"{t} rare{i}") for i, t in enumerate(corpus(1, 60))]))
    rows = L.score_texts(documents(list(enumerate(t + f" unseen{i}" for i, t in enumerate(corpus(7, 40))))), model).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("common", [0, 1000])
def test_word_order_counts(spark, documents, common):
    model = L.Model.learn(documents([(i, f"the old river runs w{i % 7}") for i in range(30)]), common)
    rows = L.score_texts(documents([(1, "the old river runs"), (2, "runs river old the")]), model).collect()
    score = {r.doc_id: r.score for r in rows}
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert score[1] > score[2] + 3


@pytest.mark.parametrize("common, part_tokens", [(0, 40), (20, 500_000), (1000, 40)])
def test_scores_match_a_plain_backoff_model(spark, documents, monkeypatch, common, part_tokens):
    monkeypatch.setattr(L, "PART_TOKENS", part_tokens)
    train, test = corpus(5, 40), [*corpus(6, 20), *corpus(5, 3), "", "river unseen Stone"]
    grams = [Counter(), Counter(), Counter()]
    for text in train:
        row = ["start", *tokens(text)]
        for size in (1, 2, 3):
            grams[size - 1].update(tuple(row[i:i + size]) for i in range(size == 1, len(row) - size + 1))
    lost = [L.discount_of(*(sum(n == k for n in g.values()) for k in (1, 2))) for g in grams]
    words = spark.createDataFrame([(w or "\n",) for w, in grams[0]], "word string")
    letters = L.Automaton.learn(words.withColumnRenamed("word", "text"))
    spelled = {r.word: r.spelled for r in L.spelled_words(words, letters).collect()}
    seen = grams[0].values()
    _, unseen, by_spelling = L.chances(sum(seen), len(seen), *(sum(n == k for n in seen) for k in (1, 2)))

    def chance(*words):
        size, word = len(words), words[-1]
        if size == 1:
            n = grams[0][words]
            return (n - lost[0]) / sum(seen) + by_spelling * 10 ** spelled[word or "\n"] if n else unseen
        after = [n for g, n in grams[size - 1].items() if g[:-1] == words[:-1]]
        if not after:
            return chance(*words[1:])
        own = max(grams[size - 1][words] - lost[size - 1], 0)
        return (own + lost[size - 1] * len(after) * chance(*words[1:])) / sum(after)

    model = L.Model.learn(documents(list(enumerate(train))), common)
    for r in L.score_texts(documents(list(enumerate(test))), model).collect():
        row = ["start", *tokens(test[r.doc_id])]
        assert r.score == pytest.approx(sum(math.log10(chance(*row[max(i - 2, 0):i + 1])) for i in range(1, len(row))), rel=1e-6)


def test_rare_letter_contexts_count_in_full(spark, documents):
    words = spark.createDataFrame([(w,) for w in {t or "\n" for text in corpus(8, 40) for t in tokens(text)}], "word string")
    texts = words.withColumnRenamed("word", "text")
    few, all_states = ({r.word: r.spelled for r in L.spelled_words(words, L.Automaton.learn(texts, n)).collect()} for n in (12, 100_000))
    assert len(few) == words.count() and few == pytest.approx(all_states, rel=1e-5)


def test_automaton_is_a_distribution_and_reads_alike_from_anywhere(spark, documents):
    spelling = L.Automaton.learn(documents(list(enumerate(corpus(3, 30)))), max_states=50)
    chances = (10.0 ** spelling.cost.astype(float)).reshape(-1, spelling.width)
    assert (chances.sum(axis=1) < 1.001).all()
    text = " ".join(corpus(4, 5))
    alone = L.Stream(*text_buffers(pa.array([text])))
    both = L.Stream(*text_buffers(pa.array(["some other text before", text])))
    a, b = spelling.read(alone.chars), spelling.read(both.chars)
    assert np.array_equal(a[L.LEAD + 1:], b[len(b) - len(a) + L.LEAD + 1:])


def test_nothing_to_learn_from(spark, documents):
    model = L.Model.learn(documents([]))
    row, = L.score_texts(documents([(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert L.score_texts(documents([]), model).count() == 0


def test_pairs_and_triples_travel_in_few_bytes():
    rng = np.random.default_rng(1)
    words = (rng.zipf(1.3, 20_000) % 50_000 + L.RANKS).astype(np.uint64)
    words[::100] = rng.integers(1 << 63, (1 << 64) - 1, 200, dtype=np.uint64)  # rare words
    turns = [L.Grams(words, np.full(100, 200), 10, 12, turn) for turn in range(L.TURNS)]
    whole = L.Grams(words, np.full(100, 200), 10, 12)
    assert np.array_equal(np.concatenate([g.grams for g in turns], axis=1), whole.grams)
    assert whole.counts.sum() == 2 * len(words) - 100
    assert np.array_equal(L.gram_keys(whole.grams)[0], whole.states)
    data = L.packed(*whole.grams, whole.counts)
    assert np.array_equal(L.unpacked(data, 4), [*whole.grams, whole.counts])
    # a row of three hashes and a count takes 32 bytes
    assert len(data) < 10 * len(whole.counts)
