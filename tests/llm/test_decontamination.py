import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import decontamination as D


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            if not n:
                continue
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)}
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        ids = ",".join(sorted(found))
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def test_matches_brute_force_over_few_words(spark, documents):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["a", "b", "Cé", "d4"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ,;! "), (203, text(3000)), (204, docs[0][1]), (205, docs[0][1])]
    items = [(i, text(rng.randint(0, 16))) for i in range(12)] + [(90, None), (91, "A, b! cé"), (91, "A, b! cé"), (92, "d4")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (2, 5, 10):
        want = brute(docs, [x for x in items if x[1]], size)
        got = {r.doc_id: tuple(r)[1:] for r in D.contamination(documents(docs), bench, size).collect()}
        assert got == want
        assert any(x[4] for x in want.values()) and not all(x[4] for x in want.values())


def test_benchmark_in_several_blocks_gives_the_same(spark, documents):
    docs = documents([(1, "one two three four five"), (2, "six seven eight"), (3, "nothing here")])
    bench = spark.createDataFrame([(1, "one two three"), (2, "three four five"), (3, "seven eight")], "item_id long, text string")
    rows = [
        {r.doc_id: (r._leak.hits, r._leak.items) for r in D.find_passages(docs, bench, 3, block_bytes=size).collect()}
        for size in (1, 1000)
    ]
    assert rows[0] == rows[1]
    assert rows[0][1] == ([0, 1, 2, 3, 4], ["1", "2"])


def test_empty_tables_and_extra_columns(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b c")]).withColumn("hits", F.lit(1)).withColumn("item_id", F.lit("x"))
    assert [tuple(r)[1:4] for r in D.contamination(docs, bench).collect()] == [(3, 0, 0)]
    assert D.contamination(documents([]), bench).count() == 0
    assert D.drop_contaminated(docs, bench).columns == docs.columns
