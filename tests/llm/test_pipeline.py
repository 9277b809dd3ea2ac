"""The corpus pipeline as a whole, over small invented rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.samples import sentence


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    clean = [sentence(rng, rng.randint(60, 200)) for _ in range(60)]
    item = sentence(rng, 30)
    texts = [*clean, clean[0], clean[1] + " end", f"{sentence(rng, 90)} {item} {sentence(rng, 90)}", None, "", "12 34"]
    rows = [(i, text, "xx", "s", len(text or ""), "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == corpus_pipeline.COLUMNS
        left.append(docs.count())
    assert left == [63, 61, 61, 60]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 60
