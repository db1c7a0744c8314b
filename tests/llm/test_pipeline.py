"""The corpus pipeline on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_odd_and_empty_tables(spark, scratch):
    text = "one quiet evening a boat crossed the lake and nobody on the shore saw it " * 3
    item = "ten words of a benchmark item that nobody should ever learn by heart"
    rows = [(1, text, "en", "a", 5), (2, text, "en", "b", 5), (3, f"before {item} after", "en", "a", 5), (4, None, None, None, None), (5, "", "en", "a", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, some in (("full", rows), ("empty", [])):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(some, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, 1, 0)][: len(some)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        out = corpus_pipeline.run(spark, folder).collect()
        assert sorted(r["doc_id"] for r in out) == ([1, 4, 5] if some else [])
        assert all(r["exact"] for r in out)
