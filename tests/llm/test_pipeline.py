"""The whole pipeline on a small corpus."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, no_documents, odd_documents


def test_stages_run_in_order_and_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "source", "token_ids"]


def test_documents_with_four_fifths_in_common_are_dropped(spark):
    words = [f"w{k}" for k in range(120)]
    docs = documents(spark, [" ".join(words), " ".join("new" if k in (30, 80) else w for k, w in enumerate(words))])
    assert [r["doc_id"] for r in corpus_pipeline.keep_distinct(spark, docs.where("doc_id IS NOT NULL"), "").collect()] == [0]


@pytest.mark.parametrize("table", [no_documents, odd_documents])
def test_stages_bear_odd_rows_and_keep_own_columns(spark, data_root, table):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark)
    for name in ("score", "Predicted", "copy", "kept"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        for row in left.collect():
            owner = "none" if row["doc_id"] is None else row["doc_id"]
            assert [row[c] for c in ("score", "Predicted", "copy", "kept")] == [f"{c} of {owner}" for c in ("score", "Predicted", "copy", "kept")]
    assert corpus_pipeline.tokenise(spark, docs, folder).count() == docs.count()
