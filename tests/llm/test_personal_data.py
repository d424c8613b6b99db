import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import personal_data as P

# The plain patterns that the library's faster ones must agree with.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def found(df, seed=True):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.seed == seed] for r in P.personal_data(df).collect()}


def test_fixed_forms_match_the_plain_patterns(spark, documents):
    """Made-up texts of the characters that the patterns turn on."""
    rng = random.Random(11)
    bits = ["1", "22", "4111 1111 1111 1111", "4111111111111111", "255", "300", "010", ".", ".", "-", " ", " ", "+", "+1", "(", ")", "@", "@", "a", "b.c", "_", "%", "é🙂", ",", "\n", "+1 (555) 010-9999"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    texts += [None, "", "a@b.co_x@c.de", "1.2.3.4.5.6.7.8", "9" * 4000, "a" * 4000 + "@", "1.1.1.1 " * 3000, "+1 " * 5000, "a@b.c " * 2]
    rows = list(enumerate(texts))
    got = found(documents(rows))
    want = {i: plain(t) for i, t in rows}
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert {k for spans in want.values() for k, _, _ in spans} == set(PLAIN)


def test_words_before_seeds_find_other_identifiers(spark, documents):
    """Made-up account notes: "mailbox" mostly introduces addresses, "item" anything."""
    rows = [(i, f"write to mailbox: user{i}@example.org or see item A{i}-77 and item 10.0.0.{i}") for i in range(20)]
    rows += [(50, "write to mailbox: user_51x today"), (51, "see item Z51-9")]
    docs = documents(rows).withColumn("word", F.lit(1)).withColumn("row", F.lit(2))
    extra = found(docs, seed=False)
    assert extra.pop(50) == [("email", 18, 26)]
    assert not any(extra.values())


def test_words_before_keys_find_keys_of_other_forms(spark, documents):
    """Made-up keys: most are digests behind "token"; a digest behind other words is no key."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{digest(i)}" for build{i}') for i in range(20)]
    rows += [(50, 'set token = "live_51-x9" today'), (51, f"checksum {digest(51)}")]
    extra = found(documents(rows), seed=False)
    assert extra.pop(50) == [("key", 13, 23)]
    assert not extra.pop(51)
    assert all(spans == [("key", 13, 53)] for spans in extra.values())


def test_report_counts_and_digests_the_fixed_forms(spark, documents, tmp_path):
    """Made-up texts; the digest covers the fixed forms only, in their order."""
    rows = [(i, f'mail a{i}@b.example from 10.0.0.{i}, token = "{hashlib.md5(bytes([i])).hexdigest()}"') for i in range(9)] + [(9, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in P.document_personal_data(spark, str(tmp_path)).collect()}
    for i, text in rows:
        spans = ",".join(":".join(map(str, s)) for s in plain(text))
        r = got[i]
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.n_learned) == ((0,) * 5 if text is None else (1, 1, 0, 0, 1))
        assert r.spans.startswith(spans) and ("key:" in r.spans) == (text is not None)


def test_repeated_ids_and_empty_tables(spark, documents):
    got = P.personal_data(documents([(1, "a@b.co"), (1, "a@b.co"), (None, "1.2.3.4")])).collect()
    assert sorted(len(r.spans) for r in got) == [1, 1, 1]
    assert P.personal_data(documents([])).count() == 0
