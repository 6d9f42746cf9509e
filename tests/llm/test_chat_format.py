"""Chat records of all layouts, written and read back. All conversations are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from forecourt.llm import chat_format

TRICKY = ["", "plain", "</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|> <\\\s>", "<<|im_start|>x<|im_sep|>", "[INST", "é😀\n\t\"quoted\" \\", "<|im_end|", "|im_end|>", "x" * 100000]
USER, ASSISTANT = ("user", "hi"), ("assistant", "yes")

RECORDS = [
    ({"messages": [{"role": r, "content": t} for t in TRICKY for r in ("user", "assistant", "<|im_sep|>\n")]}, "messages", [(r, t) for t in TRICKY for r in ("user", "assistant", "<|im_sep|>\n")]),
    ({"messages": [], "id": 7}, "messages", []),
    ({"messages": [{"role": None, "content": "a"}, {}, None]}, "messages", [("", "a"), ("", ""), ("", "")]),
    ({"messages": [{"from": "human", "value": "hi"}]}, "messages by speaker", [USER]),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}, {"from": "tool", "value": ""}]}, "conversations", [USER, ASSISTANT, ("tool", "")]),
    ({"prompt": "hi", "completion": "yes", "source": {"messages": 1}}, "prompt", [USER, ASSISTANT]),
    ({"prompt": "hi", "response": "yes", "system": "be kind"}, "prompt and response", [("system", "be kind"), USER, ASSISTANT]),
    ({"instruction": "hi", "input": "more", "output": "yes"}, "instruction", [USER, ("user", "more"), ASSISTANT]),
    ({"question": "hi", "answer": "yes"}, "question", [USER, ASSISTANT]),
    ({"question": "hi"}, None, []),
    ({"prompt": "hi", "output": "yes"}, None, []),
    ([1], None, []),
    ("text", None, []),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i, json.dumps(r)) for i, (r, _, _) in enumerate(RECORDS)]
    rows += [(0, rows[0][1]), (100, None), (101, ""), (102, "{broken")]
    frame = spark.createDataFrame(rows, "id int, record string")
    return frame.selectExpr("*", "1 as turns", "2 as mask", "'x' as formatted", "'y' as fingerprint")


def test_every_layout_is_read_back(records):
    chats = chat_format.format_chats(records)
    formatted = F.col("formatted")
    read = chats.select("*", chat_format.read_turns(formatted).alias("turns"), chat_format.read_learned(formatted, F.col("mask")).alias("learned")).collect()
    assert len(read) == len(RECORDS) + 4
    for row in read:
        _, layout, turns = RECORDS[row.id] if row.id < 100 else (None, None, [])
        assert (row.layout, [tuple(t) for t in row.turns]) == (layout, turns)
        assert "".join(row.learned) == "".join(t for r, t in turns if r == "assistant")
        assert sum(m.chars for m in row.mask) == len(row.formatted)
        assert row.formatted.count(chat_format.END) == len(turns)
        assert "</s>" not in row.formatted
        assert "[INST]" not in row.formatted


def test_no_records(records):
    assert chat_format.format_chats(records.limit(0)).count() == 0


def test_layouts_do_not_share_fingerprints():
    found = {}
    for layout in chat_format.LAYOUTS:
        for f in chat_format.fingerprints(layout):
            found.setdefault(f, []).append(layout.name)
    assert all(len(names) == 1 or names[0].split()[0] == names[1].split()[0] for names in found.values())
