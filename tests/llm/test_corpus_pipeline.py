import random

import corpus_pipeline


def test_stages_in_turn(spark, documents, tmp_path):
    """Made-up documents, one fault for each stage."""
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["river", "stone", "walks", "under", "green"]) + str(rng.randrange(99)) for _ in range(n))
    clean = [(i, text(60), "en", "s") for i in range(12)]
    leaked = text(15)
    notice = text(8)
    edited = clean[3][1].split()
    edited[0] = edited[-1] = "other"
    rows = clean + [
        (50, "1234 !!", "en", "s"), (51, None, None, None), (52, clean[2][1] + "\n" + text(20), "en", "s"), (53, clean[2][1], "en", "s"),
        (54, " ".join(edited), "en", "s"), (55, text(10) + " " + leaked, "en", "s"), (56, notice + "\n" + text(30), "en", "s"),
        (57, notice + "\n" + text(30), "en", "s"),
    ]
    folder = str(tmp_path)
    docs = documents(rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids"]
    got = {r.doc_id: r for r in out.collect()}
    assert sorted(got) == [*range(12), 52, 56, 57]
    assert all(got[i].text == t for i, t, *_ in clean)
    assert notice in got[56].text and notice not in got[57].text and clean[2][1] not in got[52].text
    assert all(len(r.token_ids) > 0 and r.n_chars == len(r.text) for r in got.values())


def test_every_stage_takes_an_empty_table(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == 0 and set(docs.columns) <= set(out.columns), name
