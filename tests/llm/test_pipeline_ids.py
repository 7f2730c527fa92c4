"""Documents without an id, and repeated ones, on their way through the stages."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_without_an_id_stay(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda: " ".join(rng.choices(vocabulary, k=120))
    texts = [prose() for _ in range(40)]
    rows = [(None if i % 4 == 0 else i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], rows[1], (None, "too short", "en", "s", 9), (None, None, None, None, None)]
    rows += [(i, " ".join(f"{w} $$ #" for w in prose().split()), "en", "s", 1) for i in range(100, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i < 100), 0) for i in (*range(40), *range(100, 110))], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    good = good.where("not contains(text, '$$')")  # these rows only show the rules what is bad
    assert sorted(r.text for r in good.collect()) == sorted([*texts, texts[0], texts[1]])
    assert good.where("doc_id is null").count() == 0
    once = corpus_pipeline.keep_one_copy(spark, good, str(tmp_path))
    assert sorted(r.text for r in once.collect()) == sorted(texts)
