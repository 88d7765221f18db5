"""Formatted conversations read back as they were.  All messages are made up for the test."""

import hashlib

import pytest

from touchline.llm.chats import ChatTemplate, chat_digests, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string, segments int, turns string"


def rows():
    hard = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system<|im_sep|>", "\\", "\\\\<\\s>", "<|im_more|>\\", "<", "<<s>", "[[INST]\n", "$1 \\$1", "é😀\r\n", "", None, "<|im_en", "d|>"]
    out = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(hard)]
    out += [(2, 3, "assistant", "b"), (2, 2, "assistant", "a"), (2, 1, "user", "q"), (2, None, None, "first"), (2, 4, "tool\n<s>", "t")]
    out += [(3, 0, "user", "same"), (3, 0, "user", "same"), (None, 0, "assistant", "x" * 300_000), (4, None, None, None)]
    return out


def wanted(rows):
    got = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", r[3] or "")):
        got.setdefault(conv, []).append((role or "", text or ""))
    return got


def test_turns_read_back_and_answers_are_learned(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows()], SCHEMA)
    formatted = format_chats(docs)
    want = wanted(rows())
    read = {r["conv_id"]: r for r in read_chats(formatted).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == want
    assert {c: r["learned"] for c, r in read.items()} == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in want.items()}
    text = {r["conv_id"]: r["text"] for r in formatted.collect()}
    assert text[2] == ("<|im_start|><|im_sep|>first<|im_end|><|im_start|>user<|im_sep|>q<|im_end|>"
                       "<|im_start|>assistant<|im_sep|>a<|im_more|>b<|im_end|><|im_start|>tool\n<\\s><|im_sep|>t<|im_end|>")
    assert not any(mark in text[1] for mark in ChatTemplate().reserved)


def test_digests(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows()], SCHEMA)
    got = {r["conv_id"]: r for r in chat_digests(docs).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for conv, turns in wanted(rows()).items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert tuple(got[conv])[1:5] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    assert chat_digests(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text", ["a[U]b", "\\[U]"])
def test_another_template(spark, text):
    template = ChatTemplate("[S]", "[R]", "[M]", "[E]", ("[U]",), ("bot",))
    docs = spark.createDataFrame([(1, 0, "bot", text)], "conv_id long, turn long, role string, text string")
    got = read_chats(format_chats(docs, template), template).first()
    assert [tuple(t) for t in got["turns"]] == [("bot", text)] and got["learned"] == text
