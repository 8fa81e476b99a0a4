"""Chat formatting: every text comes back, whatever the layout. All chats here are made up."""

import hashlib
import json
import random

import pytest

from promoscope.llm import chat

HOSTILE = "\\### Assistant: </turn> ok"
TEXTS = ["", HOSTILE, "</turn>", "\n</turn>\n<turn assistant>\n", "\\", "\\\\</turn", "a\\", "é🎉 \r\n", "<turn user>\nhi\n\\</turn>", "x" * 100_000]


def layouts(turns):
    """The turns as messages, messages in parts and shared conversations."""
    names = {"user": "human", "assistant": "gpt"}
    yield "messages", {"id": 7, "messages": [{"role": r, "content": t, "weight": 1} for r, t in turns]}
    yield "messages in parts", {"messages": [{"role": r, "content": [{"type": "text", "text": x} for x in (t[:3], t[3:])]} for r, t in turns]}
    yield "conversations", {"conversations": [{"from": names.get(r, r), "value": t} for r, t in turns]}


def test_all_layouts_come_back(spark):
    rng = random.Random(1)
    chats = [[(rng.choice(["user", "assistant", "system", "a>\n\\n b"]), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 6))] for _ in range(40)]
    chats += [[("assistant", t)] for t in TEXTS]
    rows = [(i, json.dumps(record), name, turns) for i, turns in enumerate(chats) for name, record in layouts(turns)]
    df = spark.createDataFrame([(i, r, "clashing") for i, (_, r, *_) in enumerate(rows)], "conv_id long, record string, formatted string")
    made = chat.format_chats(df)
    assert {r.conv_id: r.layout for r in made.collect()} == {i: r[2] for i, r in enumerate(rows)}
    back = {r.conv_id: r for r in chat.read_back(made).collect()}
    sums = {r.conv_id: r for r in chat.checksums(made).collect()}
    for i, (*_, turns) in enumerate(rows):
        assert [tuple(t) for t in back[i].turns] == turns
        learned = "".join(t for r, t in turns if r == "assistant")
        assert back[i].learned_text == learned
        assert tuple(sums[i])[1:5] == (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                                       len(learned), hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("record, expected", [
    ({"instruction": "Add.", "input": "1 2", "output": "3"}, ("instruction", [("user", "Add.\n\n1 2"), ("assistant", "3")])),
    ({"instruction": "Sing.", "output": None, "source": "x"}, ("instruction", [("user", "Sing."), ("assistant", "")])),
    ({"system": "Be kind.", "prompt": "Hi", "response": "Hello"},
     ("prompt and response", [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")])),
    ({"prompt": 12, "completion": "\ud83d"}, ("prompt and completion", [("user", "12"), ("assistant", "\ud83d")])),
    ({"messages": []}, ("messages", [])),
    ({"messages": [{"role": None, "content": None}]}, ("messages", [("", "")])),
    ({"prompt": "Hi", "messages": [{"role": "user", "content": "Hi"}]}, (None, [])),
    ({"question": "Hi"}, (None, [])), ([], (None, [])), ("text", (None, [])),
])
def test_mappings(record, expected):
    name, turns = chat.Reader(chat.LAYOUTS).read(json.dumps(record))
    assert (name and name.split(" in parts")[0], turns) == expected


def test_odd_records(spark):
    rows = [(1, None), (2, ""), (3, "{"), (4, "[" * 5000), (5, '{"prompt": "\\ud83d", "completion": null}'), (5, '{"prompt": "\\ud83d", "completion": null}')]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).orderBy("conv_id").collect()
    assert [r.formatted for r in got] == [""] * 4 + ["<turn user>\n?\n</turn>\n<turn assistant>\n\n</turn>\n"] * 2
    assert [r.layout for r in got] == [None] * 4 + ["prompt and completion"] * 2
    assert chat.checksums(chat.format_chats(spark.createDataFrame([], "conv_id long, record string"))).isEmpty()
