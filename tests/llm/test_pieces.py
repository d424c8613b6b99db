import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm import pieces as P

VOCABULARY = P.Vocabulary.load()
TEXTS = ["Hello world, this is a test.", "  two  spaces ", "tabs\tand\nbreaks\n\n", "naïve café 漢字 🙂", "aaaaaaaaaaaa" * 20, "x=1;y=[2,3]", "▁a ▁", " "]


def decode(ids):
    return b"".join(VOCABULARY.decoded[i] for i in ids)[1:].decode()


def test_without_dropout_equals_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], P.MODEL_FILE))
    encoder = P.Encoder(VOCABULARY, 0.0, 0)
    for text in TEXTS:
        if P.SPACE not in text:
            assert encoder(text, 0) == model.encode(text), text


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), st.integers(0, 3), st.sampled_from([0.0, 0.3, 1.0]))
def test_any_segmentation_decodes_to_the_text(text, variant, dropout):
    assert decode(P.Encoder(VOCABULARY, dropout, 7)(text, variant)) == text or text == ""


def test_dropout_varies_by_variant_and_repeats_by_seed():
    text = "several different segmentations of considerable sentences " * 5
    found = [tuple(P.Encoder(VOCABULARY, 0.2, 1)(text, v)) for v in range(P.VARIANTS)]
    assert len(set(found)) == P.VARIANTS
    assert found == [tuple(P.Encoder(VOCABULARY, 0.2, 1)(text, v)) for v in range(P.VARIANTS)]


def test_documents_with_odd_rows(spark, documents):
    rows = list(enumerate([*TEXTS, None, "", "word " * 40000, "z" * 100000])) + [(None, "no id"), (3, "again"), (3, "again")]
    docs = documents(rows).withColumn("token_ids", F.lit("old"))
    out = P.tokenized(docs, VOCABULARY)
    assert out.columns == docs.columns
    got = out.select("text", "token_ids", P.decoded(F.col("token_ids"), VOCABULARY).alias("back")).collect()
    assert len(got) == len(rows) and all(r.back == r.text for r in got)
    assert [r.token_ids for r in got if r.text is None] == [None] and [r.token_ids for r in got if r.text == ""] == [[]]
    assert P.tokenized(documents([]), VOCABULARY).count() == 0


@pytest.mark.parametrize("dropout", [0.0, 0.5])
def test_long_unit_takes_no_quadratic_time(dropout):
    text = "ab" * 50000
    assert decode(P.Encoder(VOCABULARY, dropout, 0)(text, 0)) == text


def merged_alone(text, dropped):
    """The segmentation by definition: best rank first, the leftmost of equals; a dropped candidate waits for a new neighbour."""
    parts, out = list(text), set()
    while True:
        ranks = [(VOCABULARY.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in VOCABULARY.ranks and i not in out]
        if not ranks:
            return parts
        best, at = min(ranks)
        if dropped(best, at):
            out.add(at)
            continue
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        out = {i - (i > at) for i in out} - {at - 1, at}


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_words_merged_side_by_side_equal_words_merged_alone(dropout):
    words = ["segmentation", "under", "considerate", "a", "international", "native", "ab", "sideways" * 4]
    encoder = P.Encoder(VOCABULARY, dropout, 3)
    for variant in range(P.VARIANTS):
        together = encoder.encode([" ".join(words)], [variant])[0].tolist()
        skipped = lambda best, at: encoder.skip[(best * 1031 + at * 8209 + variant * 40503) % P.SKIP_SLOTS]
        alone = [VOCABULARY.ids[p] for w in words for p in merged_alone(P.SPACE + w, skipped)]
        assert together == alone
