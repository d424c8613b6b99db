import random
import re

from pyspark.sql import functions as F

from tidemark.llm import line_dedup as L


def words(line):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def apart(a, b):
    """Word-level edit distance of at most one, by trying every edit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(rows):
    seen, out = [], {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = words(line)
            if len(w) >= L.MIN_WORDS:
                repeat = any(w == s or (min(len(w), len(s)) >= L.NEAR_WORDS and apart(w, s)) for s in seen)
                seen.append(w)
                if repeat:
                    continue
            kept.append(line)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def corpus(seed):
    """Made-up documents whose lines are edited copies of a few base lines."""
    rng = random.Random(seed)
    pool = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randint(1, 16))] for _ in range(25)]

    def line():
        w = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(w) + 1)
            w[at:at + rng.randint(0, 1)] = [rng.choice("xyz")] * rng.randint(0, 1)
        return rng.choice([" ", ", "]).join(w)

    texts = ["\n".join(line() for _ in range(rng.randint(1, 6))) for _ in range(60)]
    return list(enumerate(texts + [None, "", "\n", "\n\na b c d e f\n", "a b c d e f", "A b, c d e f!", "long " * 20000, "é ü ñ ß ç\r\né ü ñ ß ç"]))


def test_matches_brute_force(spark, documents):
    for seed in (1, 2):
        rows = corpus(seed)
        got = {r.row.doc_id: r.found.text for r in L.deduplicate_lines(documents(rows)).collect()}
        want = brute(rows)
        assert {d: (got[d], want[d]) for d in want if got[d] != want[d]} == {}
        assert sum(want[d] != t for d, t in rows) > 20


def test_documents_left_with_nothing_of_their_own_go(spark, documents):
    long = "one two three four five six"
    docs = documents([(1, long), (2, long), (3, "hi\n" + long), (4, "hi"), (5, None), (5, None), (None, long), (6, "hi\nseven eight nine ten eleven\n" + long)])
    docs = docs.withColumn("gone", F.lit(1)).withColumn("doc", F.lit(2)).withColumn("found", F.lit("x"))
    out = L.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in out.collect()) == [
        (1, long, 27), (3, "hi", 2), (4, "hi", 2), (5, "", 0), (5, "", 0), (6, "hi\nseven eight nine ten eleven", 30)]


def test_short_lines_of_their_own_keep_a_document(spark, documents):
    footer = "one two three four five six"
    rows = [(1, footer), (2, "milk\nred apples\n" + footer), (3, "red apples\nbread\n" + footer), (4, "Milk!\nbread\n" + footer), (5, "春眠不觉晓\n" + footer), (6, "--\n" + footer)]
    got = {r.doc_id: r.text for r in L.drop_repeated_lines(documents(rows)).collect()}
    assert got == {1: footer, 2: "milk\nred apples", 3: "red apples\nbread", 5: "春眠不觉晓"}


def test_empty_table(spark, documents):
    assert L.deduplicate_lines(documents([])).count() == 0


def test_time_grows_with_the_number_of_repeated_lines():
    """Made-up text of which every line is gone but one; a test of every line against all others would take minutes."""
    import pyarrow as pa

    from tidemark.llm import line_dedup as L
    from tidemark.llm.packing import compressed

    text = "\n".join(f"one two three four {i}" for i in range(300_000))
    found = L.without_lines.func(compressed.func(pa.array([text, None])), pa.array([list(range(1, 300_000)), None], pa.list_(pa.int32()))).to_pylist()
    assert found[0] == {"text": "one two three four 0", "n_lines": 300_000, "n_removed": 299_999, "emptied": False}
    assert found[1] == {"text": None, "n_lines": 0, "n_removed": 0, "emptied": False}


def test_texts_meet_known_lines_only(spark, documents):
    """Whole texts are moved once what to remove is known, not beside the shuffles of the search for it."""
    found = L.deduplicate_lines(documents([(1, "one line of five words"), (2, "one line of five words")]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2


def test_only_texts_with_wanted_lines_are_moved(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(500)]).select(L.document().alias("doc"), "text")
    wanted = docs.where("doc.id % 50 = 0").select("doc")
    found = {r.doc.id for r in L.likely_in(docs, wanted).collect()}
    assert found >= set(range(0, 500, 50)) and len(found) < 20
