"""Chat formatting: records in many layouts become turns, and turns become one training text with a loss mask.

A record's layout is told by the paths of its nested fields alone: their hash selects a mapping that says
where roles and texts stand.  Every text is then written between control strings.  Control strings inside
texts are escaped, so the turns can be read back exactly, whatever the texts say.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedload.llm.text_arrays import TextPiece, add_columns

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# The model learns to write the texts of this role.
LEARNED_ROLE = "assistant"

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
CHAT = StructType([StructField("layout", StringType()), StructField("chat", StringType()), StructField("loss_spans", ArrayType(SPAN))])
TURN = StructType([StructField("role", StringType()), StructField("text", StringType())])
READ = StructType([StructField("turns", ArrayType(TURN)), StructField("loss_text", StringType())])


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``paths`` lists the sets of field paths by which it is known.  The turns are the elements of ``turns``,
    with their ``role`` and ``text``; or, without it, the ``fields`` present, each with its role.  Fields of one
    role that follow each other make one turn.  ``roles`` gives the usual names of roles called otherwise.
    """

    name: str
    paths: tuple[frozenset[str], ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            turns = [(plain(t.get(self.role)), plain(t.get(self.text))) for t in record[self.turns]]
            return [(self.roles.get(role, role), text) for role, text in turns]
        turns = []
        for role, name in self.fields:
            text = plain(record.get(name))
            if turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n\n{text}" if text else turns[-1][1])
            elif name in record:
                turns.append((role, text))
        return turns


def _with_optional(needed: set[str], optional: set[str]) -> tuple[frozenset[str], ...]:
    sets = [frozenset(needed)]
    for path in sorted(optional):
        sets += [s | {path} for s in sets]
    return tuple(sets)


LAYOUTS = (
    Layout(
        "messages",
        (
            frozenset({"messages[:0]"}),
            frozenset({"messages[].role", "messages[].content"}),
            frozenset({"messages[].role", "messages[].content[].text"}),
            frozenset({"messages[].role", "messages[].content", "messages[].content[].text"}),
        ),
        turns="messages",
        role="role",
        text="content",
    ),
    Layout(
        "conversations",
        (frozenset({"conversations[:0]"}), frozenset({"conversations[].from", "conversations[].value"})),
        turns="conversations",
        role="from",
        text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "prompt",
        _with_optional({"prompt", "response"}, {"system"}),
        fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    ),
    Layout(
        "instruction",
        _with_optional({"instruction", "output"}, {"system", "input"}),
        fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
)


def plain(value) -> str:
    """A cell's text: null is empty, a list of parts is joined, anything else is written as JSON writes it."""
    if value is None:
        return ""
    if isinstance(value, list):
        return "".join(plain(part.get("text") if isinstance(part, dict) else part) for part in value)
    text = value if isinstance(value, str) else json.dumps(value)
    # Half of a surrogate pair is no character.
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def field_paths(value, path: str = "") -> Iterator[str]:
    """The path of every field that holds a plain value, such as ``messages[].role``; ``[:0]`` marks an empty list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, path + "[]")
    else:
        yield path + "[:0]" if isinstance(value, list) else path


def fingerprint(paths: frozenset[str]) -> bytes:
    return blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=8).digest()


_known_paths = frozenset().union(*(paths for layout in LAYOUTS for paths in layout.paths), (f"{layout.turns}[]" for layout in LAYOUTS))
_layout_of = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.paths}


def layout_of(record) -> Layout | None:
    """The layout with the record's fingerprint.  Fields that no layout knows, such as ids, don't count."""
    return _layout_of.get(fingerprint(_known_paths.intersection(field_paths(record))))


def escape(text: str) -> str:
    r"""Write ``<|`` as ``<\|``, and with one more backslash where some stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for all turns, and where in it, by code points, the texts to learn stand."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns that ``write_chat`` wrote."""
    turns = []
    for part in chat.split(TURN_START)[1:]:
        role, body = part.split("\n", 1)
        turns.append((_unescape_role(role), unescape(body[: -len(TURN_END) - 1])))
    return turns


def _write(record: str | None):
    try:
        record = json.loads(record or "null")
        layout = layout_of(record)
    except (ValueError, RecursionError):
        return None, None, None
    if layout is None:
        return None, None, None
    chat, spans = write_chat(layout.read(record))
    return layout.name, chat, [{"start": a, "end": b} for a, b in spans]


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``layout``, ``chat`` and ``loss_spans`` to records, which stand as JSON in the column ``record``.

    ``chat`` holds all turns of the record in order, ``loss_spans`` the start and end of each text to learn
    in it, in code points.  All three are null for a null or broken record and for one whose fields fit no
    layout.  One row for each row of ``records``; own columns with these names give way.
    """

    def write(rows: pa.RecordBatch, _: TextPiece):
        return list(zip(*map(_write, rows.column("record").to_pylist())))

    return add_columns(records, CHAT, write, reads=("record",))


def read_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_text``, read back from ``chat`` and ``loss_spans``; null where ``chat`` is null.

    ``loss_text`` joins the texts to learn, without escapes.  Own columns with these names give way.
    """

    def read(rows: pa.RecordBatch, _: TextPiece):
        turns, learned = [], []
        for chat, spans in zip(rows.column("chat").to_pylist(), rows.column("loss_spans").to_pylist()):
            turns.append(None if chat is None else [{"role": r, "text": t} for r, t in read_chat(chat)])
            learned.append(None if chat is None else "".join(unescape(chat[s["start"] : s["end"]]) for s in spans or []))
        return turns, learned

    return add_columns(chats, READ, read, reads=("chat", "loss_spans"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format every record and read it back: turns, texts to learn and their digests, by ``conv_id``."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(records.select("conv_id", "record"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
        "layout",
    )
