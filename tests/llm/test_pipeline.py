"""All pipeline stages in a row over a small corpus that is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from test_corpus import ODD_TEXTS, sentences


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng, words = random.Random(1), sentences(1, 3000).split()
    good = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    bad = [" ".join(rng.choices(["buy", "cheap", "***", "win"], k=90)) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=70))
    shared = [f"{' '.join(rng.choices(words, k=100))} {passage} {' '.join(rng.choices(words, k=100))}." for _ in range(2)]
    texts = [*good, *bad, good[0], *shared, *ODD_TEXTS]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(10, 80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "n").collect()}
    assert set(range(60)) <= set(kept) and not set(range(60, 90)) & set(kept)
    assert 90 not in kept and {91, 92} <= set(kept) and kept[92] < 0.85 * kept[91]

    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
        assert empty.count() == 0
