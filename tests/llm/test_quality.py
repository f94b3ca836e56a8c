"""Quality rules and the quality classifier: exact counts, and accuracy on labels held back."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedload.llm import quality_classifier, quality_rules
from tests.llm.rows import no_documents, odd_documents, documents, sentence


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(covered)


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose and two invented kinds of junk, with labels."""
    generator = random.Random(1)
    texts = [sentence(generator, 80) for _ in range(90)]
    texts += [" ".join(w + "###" for w in sentence(generator, 80).split()) for _ in range(15)]
    texts += [sentence(generator, 4).replace(" ", " | ") * 20 for _ in range(15)]
    docs = documents(spark, texts)
    return docs, docs.where("doc_id IS NOT NULL").select("doc_id", (F.col("doc_id") < 90).cast("int").alias("quality"))


def test_counts_equal_a_plain_count(spark, labelled):
    generator = random.Random(2)
    texts = ["".join(generator.choice(["a ", "b ", "c", "\n", "é", "#", "  ", "a b c "]) for _ in range(generator.randrange(60))) for _ in range(300)]
    docs = documents(spark, texts).unionByName(odd_documents(spark))
    rows = quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rule(*labelled)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[c] for c in quality_rules.COUNTS) == plain_counts(row["text"])
        assert row["base_failed"] == (row["n_words"] < 50 or row["n_repeat_words"] * 2 > row["n_words"])
        assert not (row["base_failed"] and row["kept"])


def test_rules_keep_prose_and_drop_junk(spark, labelled):
    docs, labels = labelled
    kept = quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rule(docs, labels)).where("kept")
    assert kept.where("doc_id < 90").count() >= 88
    assert kept.where("doc_id >= 90").count() == 0


def test_classifier_judges_documents_it_was_not_trained_on(spark, labelled):
    docs, labels = labelled
    classifier = quality_classifier.fit_quality_classifier(docs, labels.where("doc_id % 3 != 1"))
    scored = quality_classifier.score_quality(docs, classifier).join(labels.withColumnRenamed("quality", "label"), "doc_id").where("doc_id % 3 = 1")
    assert scored.where("predicted = label").count() >= 0.95 * scored.count()


@pytest.mark.parametrize("table", [odd_documents, no_documents])
def test_any_table_gets_a_verdict_for_each_row(spark, labelled, table):
    docs = table(spark)
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality_classifier(*labelled))
    assert scored.count() == docs.count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1 OR predicted != CAST(score >= 0.5 AS INT)").count() == 0


def test_without_labels_the_score_is_the_smoothed_share(spark, labelled):
    docs, labels = labelled
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality_classifier(docs, labels.limit(0)))
    assert [r[0] for r in scored.select("score").distinct().collect()] == [0.5]
