import hashlib
import random

from tidemark.llm import repeated_passages as R


def brute(rows):
    """Every 50-byte string with the smallest id it occurs under."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for s in range(len(b) - 49):
            w = b[s:s + 50]
            if i is not None:
                first[w] = min(first.get(w, i), i)
    out = []
    for i, b in data:
        gone = bytearray(len(b))
        for s in range(len(b) - 49):
            if i is not None and first[b[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        out.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matches_brute_force(spark, documents):
    """Made-up texts that share passages of about the threshold's length, in any order of ids."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [letters(rng.choice([30, 48, 49, 50, 51, 60, 90, 200])) for _ in range(15)]
    texts = ["".join(rng.choice([letters(rng.randint(0, 40)), rng.choice(shared)]) for _ in range(rng.randint(1, 8))) for _ in range(150)]
    texts += [texts[3], texts[3], None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 3000, "ab" * 40]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows += [(5, texts[9]), (None, texts[9]), rows[0]]
    got = sorted((tuple(r)[:5] for r in R.remove_repeated_passages(documents(rows)).collect()), key=str)
    want = brute(rows)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []
    assert sum(w[2] > 0 for w in want) > 60


def test_texts_longer_than_a_chunk(spark, documents):
    rng = random.Random(8)
    long = "".join(rng.choice("abcdefgh") for _ in range((1 << R.CHUNK_BITS) + 5000))
    at = (1 << R.CHUNK_BITS) - 80
    rows = {r.doc_id: r for r in R.remove_repeated_passages(documents([(1, long[at:at + 160]), (2, long)])).collect()}
    assert (rows[2].n_removed, rows[2].n_spans, rows[1].n_removed) == (160, 1, 0)
    assert rows[2].kept == (long[:at] + long[at + 160:]).encode()


def test_copies_are_not_sorted_byte_by_byte(spark, documents, monkeypatch):
    """Made-up texts: many copies of one, whose intermediate tables stay far smaller than the texts."""
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    rows, written = [], R.written

    def counted(df, label):
        table = written(df, label)
        rows.append(table.count())
        return table

    monkeypatch.setattr(R, "written", counted)
    got = R.remove_repeated_passages(documents([(i, text) for i in range(60)])).collect()
    assert sorted(r.n_removed for r in got) == [0] + [3000] * 59
    assert sum(rows) < 60 * len(text) / 8


def test_empty_table(spark, documents):
    assert R.remove_repeated_passages(documents([])).count() == 0
