"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Fixed rules find most of it.  They take the longest run of digits and signs, so they miss neighbours
that run into each other, such as two card numbers in a row.  A semi-Markov conditional random field
adds those: it scores whole candidate spans and chooses their boundaries and kinds jointly.  It is
trained on the spans that the rules find and on passages with digits in which they find nothing.

Only passages with a digit or an @ are looked at: words that hold one, joined where nothing but
spaces, brackets, dots and hyphens lies between them.  No span can reach beyond its passage.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from feedload.llm.text_arrays import TextPiece, add_columns, pieces, sums_between

KINDS = ("email", "ip", "card", "phone")
# Spans of the learned model reach over this many tokens at most.
MAX_TOKENS = 16
# Distinct passages that the model is trained on: the most frequent ones of the whole table, at most.
TRAINING_PASSAGES = 600
# What a span must score above ordinary text to be reported.
CAUTION = 2.0
# A candidate without an @ has this many digits at least.
MIN_DIGITS = 4

SPANS = StructType(
    [
        StructField(
            "personal_data",
            ArrayType(
                StructType(
                    [
                        StructField("kind", StringType()),
                        StructField("start", IntegerType()),
                        StructField("end", IntegerType()),
                        StructField("by_rule", BooleanType()),
                    ]
                )
            ),
        )
    ]
)

_HOT = np.isin(np.arange(256), list(b"0123456789@"))
_LINKING = np.isin(np.arange(256), list(b" ().-"))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W_]+|\s+|[\W_]")
_DIGITS = re.compile(r"[0-9]")
_NINES = str.maketrans("012345678", "9" * 9)

Span = tuple[int, int, int]  # start, end, number of the kind


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> tuple[list[Span], bool]:
    """The spans that the rules find, and whether a run was too long for one span, so that it may hold several."""
    found: list[Span] = []
    long = False
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = at = domain.end() if domain else at + 1
        if domain:
            found.append((start, done, 0))
    for m in _IP.finditer(text):
        good = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))
        found += [(*m.span(), 1)] * good
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        long |= len(digits) > 19
        found += [(*m.span(), 2)] * (12 <= len(digits) <= 19 and luhn(digits))
    for m in _PHONE.finditer(text):
        digits = len(_DIGITS.findall(m.group()))
        long |= digits > 15
        found += [(*m.span(), 3)] * (9 <= digits <= 15)
    return sorted(found, key=lambda s: (s[0], s[2])), long


def passages(texts: TextPiece) -> Iterator[tuple[int, int, str]]:
    """Every passage that may hold personal data: its text's number, its first code point and its characters."""
    hot = np.unique(np.searchsorted(texts.word_starts, np.flatnonzero(_HOT[texts.data]), "right") - 1)
    if not len(hot):
        return
    starts, ends, owner = texts.word_starts[hot], texts.word_ends[hot], texts.word_text[hot]
    between = sums_between(~_LINKING[texts.data], ends[:-1], starts[1:])
    opens = np.append(True, (between > 0) | (owner[1:] != owner[:-1]))
    starts, ends, owner = starts[opens], ends[np.append(opens[1:], True)], owner[opens]
    # A phone number may begin with brackets or end at a word's inside; words are taken whole.
    first = sums_between((texts.data & 0xC0) != 0x80, texts.offsets[owner], starts)
    data = texts.data.tobytes()
    for text, point, a, b in zip(owner.tolist(), first.tolist(), starts.tolist(), ends.tolist()):
        yield text, point, data[a:b].decode("utf-8", "replace")


def outline(passage: str) -> str:
    """The passage with every digit as 9 and every letter as a."""
    return "".join("9" if "0" <= c <= "9" else "a" if c.isalnum() else c for c in passage)


def checked(text: str) -> str:
    """Which kind's check a candidate passes."""
    if re.fullmatch(r"[0-9]+(?:[ -][0-9]+)*", text):
        digits = re.sub("[ -]", "", text)
        return "card" if 12 <= len(digits) <= 19 and luhn(digits) else "none"
    parts = text.split(".")
    return "ip" if len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) <= 255 for p in parts) else "none"


def token_ends(passage: str) -> array:
    """Where tokens end: runs of letters and digits, runs of white space, and single signs; the first entry is 0."""
    return array("q", [0, *(m.end() for m in _TOKEN.finditer(passage))])


def surroundings(passage: str, start: int, end: int) -> tuple[str, str]:
    """What stands right before and right after a span."""
    last, next_two = passage[start - 1 : start], passage[end : end + 2]
    after = "word" if last.isalnum() else "sign" if last and last in ".-+_%@" else "gap"
    before = "word" if next_two[:1].isalnum() else "joined" if next_two[:1] in tuple(".-@") and next_two[1:].isalnum() else "gap"
    return after, before


def span_features(text: str, check: str, after: str, before: str) -> list[str] | None:
    """What describes a span of tokens; None if it can't be personal data.

    Which digits it holds matters to ``check`` alone.
    """
    digits, marks = len(_DIGITS.findall(text)), text.count("@")
    if marks > 1 or (not marks and digits < MIN_DIGITS):
        return None
    groups = [len(g) for g in re.findall("[0-9]+", text)]
    return [
        "any",
        f"digits {min(digits, 20) if not marks else 'free'}",
        f"at {marks}",
        f"plus {text[0] == '+'}",
        f"check {check}",
        f"letters {any(c.isalpha() for c in text)}",
        f"dots {min(text.count('.'), 4)}",
        f"groups {min(len(groups), 6) if not marks else 'free'}",
        f"longest {min(max(groups, default=0), 12) if not marks else 'free'}",
        f"after {after}",
        f"before {before}",
        f"inner space {' ' in text}",
    ]


def candidates(passage: str, ends: array, j: int) -> Iterator[tuple[int, tuple[str, str, str, str]]]:
    """Spans that end with token j: their first token, and what ``span_features`` takes, every digit a 9."""
    end = ends[j]
    if passage[end - 1].isalnum():
        for i in range(max(0, j - MAX_TOKENS), j):
            start = ends[i]
            if passage[start].isalnum() or passage[start] == "+":
                text = passage[start:end]
                yield i, (text.translate(_NINES), checked(text), *surroundings(passage, start, end))


@dataclass
class SpanModel:
    """Weights of (kind, feature) for whole spans and of (kind, kind) for neighbours; ordinary tokens score 0."""

    weights: dict[tuple, float] = field(default_factory=dict)

    def _kinds(self, text: str, check: str, after: str, before: str) -> list[tuple[int, list[tuple]]]:
        """Every kind that a candidate may be, with its features.  Cards and IP addresses must pass their check."""
        features = span_features(text, check, after, before)
        kinds = [k for k, name in enumerate(KINDS) if name in ("email", "phone", check)] if features else []
        return [(kind, [(kind, f) for f in features]) for kind in kinds]

    def _score(self, features: list[tuple]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def gains(self, text: str, check: str, after: str, before: str) -> list[tuple[int, float]]:
        """The kinds for which a candidate beats ordinary text, and by how much."""
        scores = [(kind, self._score(features) - CAUTION) for kind, features in self._kinds(text, check, after, before)]
        return [(kind, own) for kind, own in scores if own > 0]

    def decode(self, passage: str, gains: Callable[..., list[tuple[int, float]]] | None = None) -> list[Span]:
        """The best segmentation of a passage into spans and ordinary tokens.

        Works through the tokens in a window as long as the longest span.  Beyond it a few bytes for each
        token remember where the best segments came from, so passages may be very long.  ``gains`` may be a cached
        form of the model's own.
        """
        if not self.weights:
            return []
        ends = token_ends(passage)
        gains = gains or self.gains
        # The state is the kind of the last segment; -1 is ordinary text.
        states, window = len(KINDS) + 1, MAX_TOKENS + 1
        lengths, befores = (array("b", bytes(states * len(ends))) for _ in range(2))
        best: list[dict[int, float]] = [{-1: 0.0} for _ in range(window)]
        for j in range(1, len(ends)):
            score, state = max((s, k) for k, s in best[(j - 1) % window].items())
            here = {-1: score}
            lengths[j * states], befores[j * states] = 1, state
            for i, described in candidates(passage, ends, j):
                for kind, own in gains(*described):
                    score, state = max((s + self.weights.get((k, kind), 0.0), k) for k, s in best[i % window].items())
                    if score + own > here.get(kind, -math.inf):
                        here[kind] = score + own
                        lengths[j * states + kind + 1], befores[j * states + kind + 1] = j - i, state
            best[j % window] = here
        found, j = [], len(ends) - 1
        state = max((s, k) for k, s in best[j % window].items())[1]
        while j:
            at = j * states + state + 1
            i = j - lengths[at]
            if state >= 0:
                found.append((ends[i], ends[j], state))
            j, state = i, befores[at]
        return found[::-1]

    def learn(self, passage: str, truth: set[Span], rate: float, seen: dict[tuple, float]) -> None:
        """One AdaGrad step on the log likelihood of the true segmentation, by forward and backward sums."""
        ends = token_ends(passage)
        n = len(ends) - 1
        states = range(-1, len(KINDS))
        edges = [
            [(j - 1, -1, [])] + [(i, kind, features) for i, described in candidates(passage, ends, j) for kind, features in self._kinds(*described)]
            for j in range(1, n + 1)
        ]
        link = {(a, b): 0.0 if b < 0 else self.weights.get((a, b), 0.0) for a in states for b in states}
        scores = [[self._score(f) for _, _, f in at] for at in edges]
        forward = [dict.fromkeys(states, -math.inf) for _ in range(n + 1)]
        forward[0][-1] = 0.0
        enter = [[] for _ in edges]
        for j, at in enumerate(edges, 1):
            parts = defaultdict(list)
            for (i, kind, _), score in zip(at, scores[j - 1]):
                into = _log_sum([forward[i][k] + link[k, kind] for k in states])
                enter[j - 1].append(into)
                parts[kind].append(into + score)
            for kind, x in parts.items():
                forward[j][kind] = _log_sum(x)
        backward = [dict.fromkeys(states, -math.inf) for _ in range(n + 1)]
        backward[-1] = dict.fromkeys(states, 0.0)
        leaving = defaultdict(list)
        for j in range(n, 0, -1):
            if j < n:
                backward[j] = {k: _log_sum([link[k, kind] + x for kind, x in leaving[j]]) for k in states}
            for (i, kind, _), score in zip(edges[j - 1], scores[j - 1]):
                leaving[i].append((kind, score + backward[j][kind]))
        total = _log_sum(list(forward[-1].values()))
        gradient: dict[tuple, float] = defaultdict(float)
        for j, at in enumerate(edges, 1):
            for (i, kind, features), score, into in zip(at, scores[j - 1], enter[j - 1]):
                if kind >= 0:
                    error = ((ends[i], ends[j], kind) in truth) - math.exp(into + score + backward[j][kind] - total)
                    for f in features:
                        gradient[f] += error
        for f, g in gradient.items():
            g -= 1e-3 * self.weights.get(f, 0.0)
            seen[f] = seen.get(f, 1e-8) + g * g
            self.weights[f] = self.weights.get(f, 0.0) + rate * g / math.sqrt(seen[f])


def _log_sum(x: list[float]) -> float:
    top = max(x, default=-math.inf)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in x))


def fit_span_model(docs: DataFrame, passages_at_most: int = TRAINING_PASSAGES, epochs: int = 6) -> SpanModel:
    """Train on passages of the outlines that occur most often in all texts; without any, the model adds nothing.

    Left out are long passages, and those with a run that may hold several spans.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, str], list] = {}
            for _, texts in pieces(batch):
                for _, _, passage in passages(texts):
                    if len(passage) <= 200:
                        spans, long = rule_spans(passage)
                        if not long:
                            one = counts.setdefault((outline(passage), " ".join(f"{a}:{b}:{k}" for a, b, k in spans)), [0, passage])
                            one[:] = one[0] + 1, min(one[1], passage)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*[(*k, *v) for k, v in counts.items()]) if counts else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.string()))],
                names=["outline", "spans", "n", "passage"],
            )

    counted = docs.select("text").mapInArrow(examples, "outline string, spans string, n long, passage string")
    top = counted.groupBy("outline", "spans").agg(F.sum("n").alias("n"), F.min("passage").alias("passage")).orderBy(F.desc("n"), "outline", "spans").limit(passages_at_most)
    rows = [(r["passage"], {tuple(map(int, s.split(":"))) for s in r["spans"].split()}) for r in top.collect()]
    model, seen = SpanModel(), {}
    if any(truth for _, truth in rows):
        generator = np.random.default_rng(5)
        for _ in range(epochs):
            for k in generator.permutation(len(rows)):
                model.learn(*rows[k], 0.3, seen)
    return model


class SpanFinder:
    """Rules first; then what the model finds elsewhere."""

    def __init__(self, model: SpanModel):
        self.model = model
        self.gains = lru_cache(1 << 15)(model.gains)

    def spans(self, passage: str) -> list[tuple[int, int, int, bool]]:
        """Start, end, kind and whether a rule found it, by start and kind."""
        certain, _ = rule_spans(passage)
        gaps, done, taken = [], 0, bytearray(len(passage))
        for start, end, _ in certain:
            gaps.append(passage[done:start])
            done = max(done, end)
            taken[start:end] = b"\x01" * (end - start)
        rest = " ".join([*gaps, passage[done:]])
        more = self.model.decode(passage, self.gains) if "@" in rest or len(_DIGITS.findall(rest)) >= MIN_DIGITS else []
        more = [s for s in more if 1 not in taken[s[0] : s[1]]]
        return sorted([(*s, True) for s in certain] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))

    def in_texts(self, texts: TextPiece) -> list[list[tuple[int, int, int, bool]]]:
        found = [[] for _ in range(len(texts))]
        for text, first, passage in passages(texts):
            found[text] += [(first + a, first + b, kind, rule) for a, b, kind, rule in self.spans(passage)]
        return found


def find_personal_data(docs: DataFrame, model: SpanModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``personal_data``: kind, start, end (code points, end exclusive) and ``by_rule`` of every span.

    A null or empty text has none.  Spans of different kinds may overlap if rules found them.  ``carry``
    names the columns of ``docs`` to keep, all unless given; an own ``personal_data`` gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    finder: list[SpanFinder] = []

    def find(_: pa.RecordBatch, texts: TextPiece):
        finder[:] = finder or [SpanFinder(shared.value)]
        return [[[{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for a, b, k, r in spans] for spans in finder[0].in_texts(texts)]]

    return add_columns(docs, SPANS, find, carry)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, and ``n_chars`` to match.

    Overlapping spans are replaced together, named by the first.  Texts without personal data stay as they
    are, null ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    finder: list[SpanFinder] = []
    fields = StructType([docs.schema["text"]])

    def clean(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
        parts, done = [], 0
        for start, end, kind, _ in spans:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def redact(rows: pa.RecordBatch, texts: TextPiece):
        finder[:] = finder or [SpanFinder(shared.value)]
        return [[clean(*x) for x in zip(rows.column("text").to_pylist(), finder[0].in_texts(texts))]]

    redacted = add_columns(docs, fields, redact)
    if "n_chars" in docs.columns:
        size = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        redacted = redacted.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def personal_data(spark, sf_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs), carry=["doc_id"])
    by_rule = F.filter("personal_data", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_rule).cast("binary"), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
