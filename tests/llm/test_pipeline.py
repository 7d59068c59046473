"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, prose, tokenizer_dir, tmp_path):
    leak = prose(14, 77)
    texts = {1: prose(80, 1), 2: prose(80, 1), 3: prose(60, 3) + " " + leak, 4: "12 !!", 5: None, **{i: prose(50, i) + "\nAll rights reserved." for i in range(10, 25)}}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: r.text for r in docs.collect()} == {i: t.removesuffix("\nAll rights reserved.") for i, t in texts.items() if i not in (4, 5)}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts) - {2, 3, 4, 5}


def test_one_of_many_copies_stays_whole(spark, prose, tmp_path):
    text = prose(40, 5) + "\n" + prose(40, 6)
    texts = [text] * 12 + [text.upper() + " "] * 12 + [prose(50, i) + "\nAll rights reserved." for i in range(10, 25)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {0: text} | {i: t.removesuffix("\nAll rights reserved.") for i, t in enumerate(texts) if i >= 24}


def test_missing_languages_are_predicted(spark):
    texts = ["der Hund und die Katze sind nicht zu Hause", "the dog and the cat are not at home"]
    rows = [(i, texts[i % 2], None if i >= 40 else ("de", "en")[i % 2], "s", 1) for i in range(50)] + [(50, "12 !?", None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stage = corpus_pipeline.in_a_language
    assert {r.doc_id: r.lang for r in stage(spark, docs, "").collect()} == {i: ("de", "en")[i % 2] for i in range(50)}
    unlabelled = stage(spark, docs.where("doc_id >= 40"), "").collect()
    assert {r.doc_id: r.lang for r in unlabelled} == dict.fromkeys(range(40, 50))
    assert stage(spark, docs.limit(0), "").count() == 0
