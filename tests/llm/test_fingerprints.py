import hashlib
import random

from tidemark.llm import fingerprints as L


def lz78(text):
    """Plain parse: each phrase is the longest known one plus a character."""
    phrases, at = set(), 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in phrases:
            end += 1
        if end > len(text):
            break
        phrases.add(text[at:end])
        at = end
    return phrases


def test_phrase_sets_match_a_plain_parse():
    rng = random.Random(3)
    for _ in range(200):
        text, tail = ("".join(rng.choice("abé") for _ in range(rng.randint(0, 60))) for _ in range(2))
        kept = rng.randint(0, len(text))
        assert L.parse_with_edit(text, kept, tail) == (lz78(text), lz78(text[:kept] + tail))


def test_every_document_meets_its_edit_and_its_neighbour(spark, documents):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["river", "stone", "wald", "é", "x1"]) + str(rng.randrange(50)) for _ in range(n))
    rows = [(i * 3, text(rng.randint(1, 200))) for i in range(150)]
    rows += [(1, None), (2, ""), (4, "a"), (5, rows[7][1]), (7, "long " * 30000), (-3, "first ünd last")]
    got = {r.doc_id: r for r in L.fingerprint_neighbours(documents(rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        want = L.signed([lz78(t), lz78(edited), lz78(after)])
        assert got[i].fingerprint == want[0].tobytes().hex() and got[i].edited_fingerprint == want[1].tobytes().hex()
        assert got[i].near_edited == (want[0] == want[1]).mean() and got[i].near_next == (want[0] == want[2]).mean()
    assert got[5].fingerprint == got[21].fingerprint


def test_likeness_follows_shared_phrases():
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefghij") for _ in range(4000))
    other = "".join(rng.choice("klmnopqrst") for _ in range(4000))
    sets = [lz78(t) for t in (text, text[:3000] + other[:1000], other)]
    rows = L.signed(sets)
    for k in (1, 2):
        exact = len(sets[0] & sets[k]) / len(sets[0] | sets[k])
        assert abs((rows[0] == rows[k]).mean() - exact) < 0.16


def test_one_row_and_none(spark, documents):
    only = L.fingerprint_neighbours(documents([(1, "abcd")])).collect()
    assert [(r.edited_sha256, r.near_next) for r in only] == [(hashlib.sha256(b"abab").hexdigest(), 1.0)]
    assert L.fingerprint_neighbours(documents([])).count() == 0
    repeated = L.fingerprint_neighbours(documents([(1, "x"), (1, "x"), (None, "y"), (None, None)]))
    assert repeated.count() == 4
