"""The whole pipeline on odd and on empty tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_on_odd_and_empty_tables(spark, odd_documents, tmp_path):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    for name, docs in (("odd", odd_documents), ("empty", odd_documents.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        rows = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(rows) is (name == "odd")
        # Texts without words are of poor quality, and copies have gone.
        assert all(row["n_tokens"] > 0 for row in rows) and not {30, 33, 34, 35, 36} & {row["doc_id"] for row in rows}
