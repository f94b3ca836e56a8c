"""Small document tables for the tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string, kept string"
WORDS = "the house stands near an old river where people walk every morning and talk about small things before work begins again today".split()


def sentence(generator: random.Random, words: int) -> str:
    return " ".join(generator.choice(WORDS) + str(generator.randrange(40)) * (generator.random() < 0.5) for _ in range(words))


# Nulls in every column, empty and blank texts, repeated rows, ties, a very long text and a very long word.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "Tie tie", "x" * 30_000, "long text " * 20_000, "é ñ 日本 🙂", "a\x00b", "1" * 5000, "@@@ . . 1.2.3"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A document for each text, then a repeated row and one of nulls only; three columns clash with results."""
    rows = [(k, t, "en" if k % 5 else None, f"s{k % 3}" if k % 7 else None, len(t or ""), "own", "own", "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None,) * 8], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, ODD_TEXTS)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
