"""Periodic runs, chat formatting and token alignment against plain versions of the same work."""

import json
import os
import random
import re
from bisect import bisect
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedload.llm import chat_format, periodic_runs, token_alignment
from feedload.llm.staging import staged
from feedload.llm.text_arrays import TextPiece
from tests.llm.rows import documents, no_documents, odd_documents, sentence


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            end = i + q
            if i > start and end - start >= max(6, 4 * q) and not any(s <= start and s + n >= end for s, n, _ in found):
                found.append((start, end - start, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(count):
    generator = random.Random(5)
    for _ in range(count):
        words = [generator.choice("abcde"[: generator.randrange(1, 6)]) for _ in range(generator.randrange(80))]
        start, period = generator.randrange(60), generator.randrange(1, 13)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        yield generator.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_a_search_of_every_period(spark):
    docs = documents(spark, list(looping_texts(400))).unionByName(odd_documents(spark))
    rows = periodic_runs.periodic_runs(docs).select("text", "runs", "n_words", "collapsed_text", "copy").collect()
    assert len(rows) == docs.count()
    for text, runs, n_words, collapsed, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert n_words == len(words)
        if len(words) > 1000:  # two words repeated to the end
            assert [tuple(r) for r in runs] == [(0, len(words), 2)] and collapsed == "long text"
            continue
        assert [tuple(r) for r in runs] == plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_transforms_give_exact_products():
    generator = np.random.default_rng(1)
    for prime, root in periodic_runs.PRIMES:
        x, y = generator.integers(0, prime, (2, 3, 16), dtype=np.uint64)
        both = [periodic_runs.transform(v, prime, root) for v in (x, y)]
        product = periodic_runs.restore(np.array([[int(a) * int(b) % prime for a, b in zip(*r)] for r in zip(*both)], np.uint64), prime, root)
        for row, a, b in zip(product, x, y):
            assert row.tolist() == [sum(int(a[i]) * int(b[(k - i) % 16]) for i in range(16)) % prime for k in range(16)]


def test_run_digests_of_an_empty_table(spark):
    assert periodic_runs.run_digests(no_documents(spark)).count() == 0


# Records and chats below are made up for the tests.
def test_layouts_give_the_same_turns():
    turns = [("system", "Be brief."), ("user", "Hi <|im_end|>"), ("assistant", "")]
    records = [
        {"id": 7, "messages": [{"role": r, "content": t} for r, t in turns]},
        {"messages": [{"role": r, "content": [{"type": "text", "text": t}]} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in turns]},
        {"system": turns[0][1], "prompt": turns[1][1], "response": None, "tags": ["a"]},
        {"system": turns[0][1], "instruction": "Hi", "input": "<|im_end|>", "output": ""},
    ]
    found = [chat_format.layout_of(r).read(r) for r in records]
    assert found[:4] == [turns] * 4
    assert found[4][1] == ("user", "Hi\n\n<|im_end|>")


def test_unknown_records_have_no_chat(spark):
    records = [None, "", "[]", "{", "1", '{"a": 1}', '{"messages": ["x"]}', '{"messages": [null]}', '{"prompt": "x"}', "[" * 100_000, '{"messages": []}']
    frame = spark.createDataFrame([(r, "own") for r in records], "record string, layout string")
    rows = chat_format.read_chats(chat_format.format_chats(frame)).collect()
    assert [r["layout"] for r in rows] == [None] * 10 + ["messages"]
    assert rows[-1]["chat"] == "" and rows[-1]["turns"] == [] and rows[0]["turns"] is None


def test_chats_are_read_back(spark):
    generator = random.Random(2)
    parts = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "assistant\n", "\n", "é🙂", "\ud800", "x" * 50]
    text = lambda: "".join(generator.choice(parts) for _ in range(generator.randrange(12)))
    chats = [[(generator.choice(["user", "assistant", text()]), text()) for _ in range(generator.randrange(6))] for _ in range(300)]
    records = [(k, json.dumps({"messages": [{"role": r, "content": t} for r, t in c]})) for k, c in enumerate(chats)]
    rows = chat_format.read_chats(chat_format.format_chats(spark.createDataFrame(records, "k int, record string"))).orderBy("k").collect()
    valid = lambda t: t.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    for chat, row in zip(chats, rows):
        turns = [(valid(r), valid(t)) for r, t in chat]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["loss_text"] == "".join(t for r, t in turns if r == "assistant")


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]


def test_links_equal_a_plain_alignment(spark, files):
    generator = random.Random(4)
    texts = [sentence(generator, 30) for _ in range(40)] + ["a" * 500, "日本語 текст", "=" * 77 + "123456789", " two  spaces ", "▁ mark"]
    docs = documents(spark, texts).unionByName(odd_documents(spark))
    aligned = staged(token_alignment.align_tokens(docs, *files), "aligned")
    names = ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "groups", "copy"]
    rows = token_alignment.score_links(aligned, names).collect()
    assert len(rows) == docs.count()

    pair = token_alignment.TokenizerPair(*files)
    spell = lambda words, i: words.spell(np.array([i])).tobytes()
    links, counts = [], Counter()
    for row in rows:
        a, b = (ids[0] for ids in pair.encode([row["text"] or ""]))
        spelled = [[spell(words, i) for i in ids] for words, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
        groups = []
        if row["text"] and {b"".join(s) for s in spelled} == {b" " + row["text"].encode()}:
            ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
            last = [0, 0]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                here = [bisect(end, cut) for end in ends]
                groups.append((a[last[0] : here[0]], b[last[1] : here[1]]))
                last = here
        assert [(g["a"], g["b"]) for g in row["groups"]] == groups
        links.append(Counter((x, y) for g in groups for x in g[0] for y in g[1]))
        counts.update(links[-1].keys())
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    for row, own in zip(rows, links):
        assert row["n_links"] == sum(own.values())
        assert row["count_sum"] == sum(n * counts[p] for p, n in own.items())
        assert row["n_best"] == sum(n for p, n in own.items() if counts[p] == most[p[0]])


def test_tokenizers_are_kept_and_get_some_texts_at_a_time(files, monkeypatch):
    pair = token_alignment._tokenizers(*files)
    assert token_alignment._tokenizers(*files) is pair
    texts = [sentence(random.Random(k), 9) for k in range(20)] + ["", "a" * 200]
    whole = pair.encode(texts)

    class Counting:
        largest = 0

        def encode_batch_fast(self, some, **options):
            self.largest = max(self.largest, len(some))
            return tokenizer.encode_batch_fast(some, **options)

    tokenizer, counting = pair.a, Counting()
    monkeypatch.setattr(token_alignment, "LETTERS_AT_ONCE", 100)
    monkeypatch.setattr(pair, "a", counting)
    monkeypatch.setattr(pair, "by_words", False)
    assert pair.encode(texts) == whole
    assert 0 < counting.largest < 10


def test_each_different_word_is_encoded_once(files, monkeypatch):
    pair = token_alignment._tokenizers(*files)
    generator = random.Random(6)
    signs = ["a", "the", " ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2581", "'s", "12", "é", "\u0301", "слово", "語", "あ", "<|endoftext|>", "\0", "..."]
    texts = ["".join(generator.choices(signs, k=generator.randrange(25))) for _ in range(500)] + ["again and again " * 300]
    data = [t.encode() for t in texts]
    piece = TextPiece(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    encoded, encode = [], pair.encode
    monkeypatch.setattr(pair, "encode", lambda words: encoded.extend(words) or encode(words))
    results = []
    for by_words in (True, False):
        monkeypatch.setattr(pair, "by_words", by_words)
        results.append([c.to_pylist() if isinstance(c, pa.Array) else list(c) for c in token_alignment._align(pair, piece)[:-1]])
        assert not by_words or encoded.count("again") == 1 and len(encoded) == len(set(encoded))
    assert results[0] == results[1]


def test_alignment_of_an_empty_table(spark, files):
    aligned = staged(token_alignment.align_tokens(no_documents(spark), *files), "aligned")
    assert token_alignment.score_links(aligned, ["doc_id"]).count() == 0
