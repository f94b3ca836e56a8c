"""A corpus made ready for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before left and ``sf_dir`` the
folder of tables, and returns a table.  All but the last return the columns of the documents, further
columns unchanged, whatever their names.  A null or empty text is a document like any other.  Of rows that
share a ``doc_id`` one is kept.  No documents give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.llm import byte_pairs, near_duplicates, personal_data, quality_classifier, source_mixing
from feedload.llm.staging import staged

# Of documents that have this percentage of their shingles in common, one is kept.
SIMILARITY = 80


def apart(docs: DataFrame, made: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns named like those a stage makes set apart, and how to select all of them again."""
    own = {c: f"own {c}" for c in docs.columns if c.lower() in made}
    return docs.withColumnsRenamed(own), [F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, takes for good."""
    docs, columns = apart(docs, quality_classifier.VERDICT.names)
    scored = quality_classifier.score_quality(docs, quality_classifier.trained_classifier(spark, sf_dir))
    return scored.where("predicted = 1").select(*columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SIMILARITY)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs, personal_data.fit_span_model(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    docs, columns = apart(docs, ["copy"])
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs)).select(*columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, source and token_ids."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return byte_pairs.encode_texts(docs, ranks, carry=["doc_id", "source"])


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("personal data", redact),
    ("source mixing", mix),
    ("byte pair encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
