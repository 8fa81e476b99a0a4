"""Chats of many layouts as training texts.

Data sets keep chats in different places: as messages, as an instruction with
its output, as a prompt with its response. A record's nested field paths tell
its layout: their hash selects a mapping, which says where roles and texts are.
The turns found are written in one template, from which they can be read back.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.tokens import in_parts

#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where one kind of record keeps its turns.

    ``turns`` names (role, path of the text) pairs. A path is made of field
    names; ``[]`` after a name means every element of a list. With ``each``, the
    path of a list, every element of it holds a turn: the first half of a pair
    is then the role's path, both start at the element, and only one of the
    pairs holds a text. ``roles`` gives the usual names of roles that are
    called otherwise. Without ``each``, texts of one role in a row are one turn,
    with a blank line between them. Paths in ``optional`` may be absent.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    optional: frozenset[str] = frozenset()

    def fingerprints(self) -> Iterator[bytes]:
        """Those of all records with this layout."""
        paths = {f"{self.each}.{p}" for pair in self.turns for p in pair} if self.each else {p for _, p in self.turns}
        for n in range(len(self.optional) + 1):
            for absent in itertools.combinations(sorted(self.optional), n):
                yield fingerprint(paths.difference(absent))
        if self.each:
            yield fingerprint({self.each})  # an empty list

    def read(self, record: dict) -> list[tuple[str, str]]:
        """(role, text) of each turn."""
        out: list[tuple[str, str]] = []
        if not self.each:
            for role, path in self.turns:
                for text in _texts(record, path):
                    if out and out[-1][0] == role:
                        text = "\n\n".join(filter(None, (out.pop()[1], text)))
                    out.append((role, text))
            return out
        for element in _values(record, self.each):
            roles = "".join(_texts(element, self.turns[0][0]))
            out.append((self.roles.get(roles, roles), "".join(t for _, path in self.turns for t in _texts(element, path))))
        return out


LAYOUTS = {
    "messages": Layout((("role", "content"),), each="messages[]"),
    "messages in parts": Layout((("role", "content"), ("role", "content[].text")), each="messages[]",
                                optional=frozenset({"messages[].content"})),
    "conversations": Layout((("from", "value"),), each="conversations[]", roles={"human": "user", "gpt": "assistant"}),
    "instruction": Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
                          optional=frozenset({"system", "input"})),
    "prompt and response": Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=frozenset({"system"})),
    "prompt and completion": Layout((("user", "prompt"), ("assistant", "completion"))),
}


def fingerprint(paths: set[str]) -> bytes:
    """A hash of a set of field paths."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).digest()


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The path of every field that holds a text, a number, NULL or an empty list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield f"{path}[]" if isinstance(value, list) else path


def _values(value: object, path: str) -> Iterator[object]:
    """Every value at a path."""
    name, _, rest = path.partition(".")
    if not isinstance(value, dict) or name.removesuffix("[]") not in value:
        return
    inner = value[name.removesuffix("[]")]
    if name.endswith("[]") != isinstance(inner, list):
        return
    for one in inner if isinstance(inner, list) else [inner]:
        yield from _values(one, rest) if rest else [one]


def _texts(value: object, path: str) -> Iterator[str]:
    for one in _values(value, path):
        yield one if isinstance(one, str) else "" if one is None else json.dumps(one)


class Reader:
    """Turns of records, by the layouts that it knows."""

    def __init__(self, layouts: dict[str, Layout]):
        self.layouts = layouts
        self.known = {print_: name for name, layout in layouts.items() for print_ in layout.fingerprints()}
        #: Other fields say nothing about the layout.
        self.paths = {f"{at.each}.{p}" if at.each else p for at in layouts.values() for pair in at.turns for p in pair[0 if at.each else 1:]}
        self.paths |= {at.each for at in layouts.values() if at.each}

    def read(self, record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
        """A JSON record's layout and turns; None and no turns if it has no known layout."""
        try:
            value = json.loads(record or "")
        except (ValueError, RecursionError):
            return None, []
        name = self.known.get(fingerprint(self.paths.intersection(field_paths(value))))
        return name, self.layouts[name].read(value) if name else []


MARK = re.compile(r"\\*</?turn")
ESCAPED = re.compile(r"\\(\\*</?turn)")
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)\n</turn>\n", re.S)


def escape(text: str) -> str:
    """The text with one more backslash before everything that looks like a mark of the template."""
    return MARK.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def write(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The turns as one text, with the places of the texts to learn, in characters from 0."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        name, text = role.replace("\\", r"\\").replace("\n", r"\n"), escape(text)
        start = at + len(name) + len("<turn >\n")
        if role == LEARNED_ROLE:
            learned.append({"start": start, "stop": start + len(text)})
        parts.append(f"<turn {name}>\n{text}\n</turn>\n")
        at += len(parts[-1])
    return "".join(parts), learned


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a text that ``write`` made."""
    return [(re.sub(r"\\(.)", lambda e: "\n" if e[1] == "n" else e[1], m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def format_chats(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """(conv_id, layout, formatted, learned) of every row of ``records(conv_id, record)``.

    ``record`` is a chat as JSON; ``layout`` names where it keeps its turns, by
    its field paths. ``formatted`` has all turns in order, and ``learned`` the
    places in it of the assistant's texts, in characters from 0, which a loss
    mask covers. Marks of the template inside texts are escaped.

    NULL texts and roles count as empty. Records of no known layout, broken
    and NULL ones have a NULL layout and an empty text. Repeated rows come back
    as often as they went in; other columns are ignored. A chat is held whole
    in a task, like any text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(layouts)
        for batch in in_parts(batches):
            found = [reader.read(r) for r in batch.column(1).to_pylist()]
            texts = [write([(_whole(role), _whole(text)) for role, text in turns]) for _, turns in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([t[0] for t in texts], pa.string()),
                 pa.array([t[1] for t in texts], pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})))],
                ["conv_id", "layout", "formatted", "learned"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(
        run, f"conv_id {kind}, layout string, formatted string, learned array<struct<start: int, stop: int>>")


def _whole(text: str) -> str:
    """The text with a question mark for each half of a character that JSON escapes can leave."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def read_back(chats: DataFrame) -> DataFrame:
    """(conv_id, turns, learned_text, formatted_chars) of ``chats(conv_id, formatted, learned)``: the turns in ``formatted`` and all
    that the loss mask covers, as they were before marks were escaped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, places = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": role, "text": text} for role, text in parse(t)] for t in texts]
            learned = ["".join(unescape(t[p["start"]:p["stop"]]) for p in of) for t, of in zip(texts, places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))), pa.array(learned, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["conv_id", "turns", "learned_text", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "learned").mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned_text string, formatted_chars long")


def checksums(chats: DataFrame) -> DataFrame:
    """Sizes and checksums of ``chats(conv_id, formatted, learned)``, read back from the texts, to compare with the turns that went in."""
    back = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(back.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2(F.col("learned_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
