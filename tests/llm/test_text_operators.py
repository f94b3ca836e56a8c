"""Tokens, languages and personal data against the tokenizer library, known languages and plain patterns."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken

from feedload.llm import byte_pairs, language_id, near_duplicates, personal_data
from feedload.llm.text_arrays import TextPiece
from tests.llm.rows import documents, no_documents, odd_documents


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


def test_tokens_equal_those_of_the_library(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    generator = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "ß", "日本", "12", "'", "'s", "'ll", "'re", "'v", "!", "\x1c", "\u0085", "　", "🙂", "aaaa", "́", "²", "_"]
    texts = ["".join(generator.choice(parts) for _ in range(generator.randrange(40))) for _ in range(1500)]
    docs = documents(spark, texts).unionByName(odd_documents(spark))
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).select("text", "token_ids", "decoded").collect()
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert ids == library.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()


def twins(length):
    """Two different words of a and b, made up so that polynomial hashes modulo 2**64 take them for one."""
    bits = [bin(k).count("1") % 2 for k in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


@pytest.mark.parametrize("length", [512, 1024, 2048, 4096])
def test_long_regular_words_are_told_apart(spark, ranks, length):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    one, two = twins(length)
    docs = documents(spark, [one, two, f"{one}\n{two}\n{one}"]).where("doc_id IS NOT NULL")
    for text, ids in byte_pairs.encode_texts(docs, ranks).select("text", "token_ids").collect():
        assert ids == library.encode_ordinary(text)
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id < 2")).select("doc_id", "component_id").collect()
    assert all(r["doc_id"] == r["component_id"] for r in groups)
    arrays = np.frombuffer(f"{one}\n{two}\n{one}".encode(), np.uint8)
    hashes = TextPiece(arrays, np.array([0, len(arrays)])).word_hashes
    assert hashes[0] == hashes[2] != hashes[1]


def test_tokens_of_an_empty_table(spark, ranks):
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(no_documents(spark), ranks), ranks).count() == 0


def test_null_ids_decode_to_null(spark, ranks):
    rows = byte_pairs.decode_tokens(spark.createDataFrame([(1, None), (2, [])], "k int, token_ids array<int>"), ranks).collect()
    assert [(r["k"], r["decoded"]) for r in rows] == [(1, None), (2, b"")]


@pytest.fixture(scope="module")
def identifier(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    return language_id.fit_language_identifier(docs.where(~language_id.held_out()))


def test_languages_of_documents_held_back(spark, data_root, identifier):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where(language_id.held_out())
    found = language_id.identify_languages(docs, identifier)
    assert found.where("lang_pred = lang").count() >= 0.98 * docs.where("lang IS NOT NULL").count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_probabilities_of_a_model_sum_to_one():
    texts = ["abab abba", "baab"]
    keys, counts = np.unique(language_id.runs(texts)[0], return_counts=True)
    models = language_id.CharacterModels(["x"], keys, counts[:, None])
    alphabet = np.unique(keys & np.uint64(0xFFFF))
    for context in np.unique(keys >> np.uint64(16)):
        seen = np.exp(models.log_probabilities((context << np.uint64(16)) | alphabet)).sum()
        unseen = np.exp(models.log_probabilities(np.array([(context << np.uint64(16)) | np.uint64(0x7A7A)])))[0, 0]
        assert abs(seen + unseen - 1) < 1e-9


def test_rare_runs_count_however_large_the_corpus(spark):
    texts = ["river bank " * 20_000] * 12 + ["quartz vow"]
    found = language_id.fit_language_identifier(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    keys, counts = np.unique(language_id.runs(texts)[0], return_counts=True)
    assert counts.sum() > 2_000_000 and counts.min() == 1
    expected = language_id.CharacterModels(["en"], keys, counts[:, None])
    assert np.array_equal(found.models.orders[-1].runs, keys)
    assert np.allclose(found.models.log_probabilities(keys), expected.log_probabilities(keys))


def test_texts_without_letters_have_no_language(spark, identifier):
    rows = language_id.identify_languages(odd_documents(spark), identifier).select("text", "lang_pred", "score", "accepted").collect()
    for text, language, score, accepted in rows:
        if not any(c.isalpha() for c in text or ""):
            assert (language, score, accepted) == ("und", 0.0, False)
        else:
            assert language in identifier.models.languages


def test_without_training_texts_all_is_undetermined(spark):
    identifier = language_id.fit_language_identifier(no_documents(spark))
    assert [r[0] for r in language_id.identify_languages(odd_documents(spark), identifier).select("lang_pred").distinct().collect()] == ["und"]


# Addresses and numbers in these tests are invented.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits))))
            good = [True, all(int(p) < 256 for p in m.group().split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and total % 10 == 0, 9 <= len(digits) <= 15]
            if good[kind]:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_rules_find_what_the_patterns_find(spark):
    generator = random.Random(5)
    parts = [*"0123456789" * 2, "@", ".", "-", "+", " ", "  ", "(", ")", "a", "_", "é", "\n", "1.2.3.4", "+1 ", "a@b.c", "4111 1111 1111 1111", "256"]
    texts = ["".join(generator.choice(parts) for _ in range(generator.randrange(60))) for _ in range(3000)]
    rows = personal_data.find_personal_data(documents(spark, texts), personal_data.SpanModel()).select("text", "personal_data").collect()
    for text, spans in rows:
        assert [(s["start"], s["end"], personal_data.KINDS.index(s["kind"])) for s in spans] == plain_spans(text or "")


@pytest.fixture(scope="module")
def model(spark):
    generator = random.Random(6)
    number = lambda n: "".join(generator.choice("0123456789") for _ in range(n))
    texts = []
    for _ in range(200):
        card = next(c for c in iter(lambda: number(16), None) if personal_data.luhn(c))
        ip = ".".join(str(generator.randrange(256)) for _ in range(4))
        texts += [f"call +1 ({number(3)}) 555-{number(4)} now", f"from {ip} came", f"card {card} paid", f"write to joe.{number(2)}@mail{number(1)}.example.com soon", f"version {number(1)}.0.", f"in {number(4)} or {number(2)}"]
    return personal_data.fit_span_model(documents(spark, texts))


def test_the_model_parts_neighbours_that_the_rules_take_for_one(model):
    finder = personal_data.SpanFinder(model)
    text = "4111111111111111 5500005555555559"
    assert personal_data.rule_spans(text)[0] == []
    assert [s[:3] for s in finder.spans(text)] == [(0, 16, 2), (17, 33, 2)]


def test_the_model_leaves_other_numbers_alone(model):
    finder = personal_data.SpanFinder(model)
    for text in ["1234567890123456", "300.400.500.600", "on 2024-05-06", "version 2.0.", "12345678", "10,000"]:
        assert finder.spans(text) == []


def test_long_lines_of_numbers_take_little_memory(model):
    generator = random.Random(7)
    card = "4111111111111111 5500005555555559"
    line = ", ".join(f"[{generator.uniform(-180, 180):.6f}, {generator.uniform(-90, 90):.6f}]" for _ in range(4000))
    finder = personal_data.SpanFinder(model)
    tracemalloc.start()
    found = finder.spans(f"{line}, {card}, {line}")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    at = len(line) + 2
    assert [s[:3] for s in found if s[2] == 2] == [(at, at + 16, 2), (at + 17, at + 33, 2)]
    assert peak < 30e6


def test_redaction_changes_only_what_it_must(spark, model):
    docs = documents(spark, ["mail a.b@c.org or 1.2.3.4!", "nothing here"]).unionByName(odd_documents(spark))
    redacted = personal_data.redact_personal_data(docs, model)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()
    texts = [r["text"] for r in redacted.collect()]
    assert texts[0] == "mail [email] or [ip]!" and texts[1] == "nothing here" and None in texts
    assert redacted.where("n_chars != length(text)").count() == 0
