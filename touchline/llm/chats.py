"""Conversations as training texts, and back.

A conversation's turns become one text:

    <|im_start|>user<|im_sep|>first message<|im_more|>second message<|im_end|><|im_start|>assistant<|im_sep|>answer<|im_end|>

Adjacent turns of one role share a block.  Control strings inside roles and
messages are broken by a backslash after their first character, and
backslashes are doubled, so that a message can neither end its block nor
change when it is read back.  Everything is done by built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that mark blocks.  ``reserved`` ones are escaped as well, since tokenizers and other templates give them a meaning.

    No string may hold a backslash, start inside another one or be a single character.
    """

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)

    def escaped(self, text: Column) -> Column:
        control = {self.start, self.after_role, self.more, self.end, *self.reserved}
        first = "|".join(f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in sorted(control))
        return F.regexp_replace(text, rf"(\\|{first})", r"$1\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def _split(text: Column, mark: str) -> Column:
    return F.split(text, _quoted(mark))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, text, segments`` for every conversation in ``turns`` (``conv_id, turn, role, text``).

    ``segments`` cuts the text into ``piece``s; those that a model should learn to
    write are ``learned``: the messages of the template's learned roles, without any marks.
    Turns go by ``turn`` (nulls first), those at one turn by role and message; repeated rows are
    repeated turns.  A null role or message is an empty one, and the null ``conv_id`` is a conversation of its own.
    Other columns are ignored.  A conversation becomes one text, so it has to fit into one row.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opened = F.concat(F.when(i > 0, F.lit(template.end)).otherwise(F.lit("")), F.lit(template.start), template.escaped(turn["role"]), F.lit(template.after_role))
        return F.array(
            F.struct(F.when(goes_on, F.lit(template.more)).otherwise(opened).alias("piece"), F.lit(False).alias("learned")),
            F.struct(template.escaped(turn["text"]).alias("piece"), turn["role"].isin(*template.learned).alias("learned")))

    last = F.array(F.struct(F.lit(template.end).alias("piece"), F.lit(False).alias("learned")))
    cut = chats.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.piece", "").alias("text"), "segments")


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, turns, learned``: the turns (``role, text``) in a formatted ``text``, and all learned text of ``segments`` together."""

    def turns_of(block: Column) -> Column:
        parts = _split(block, template.after_role)
        messages = _split(F.substring_index(parts[1], template.end, 1), template.more)
        return F.transform(messages, lambda m: F.struct(template.unescaped(parts[0]).alias("role"), template.unescaped(m).alias("text")))

    blocks = F.filter(_split(F.col("text"), template.start), lambda _, i: i > 0)
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: template.unescaped(s["piece"]))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns_of)).alias("turns"), F.array_join(learned, "").alias("learned"))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: formatted conversations, summed up as they read back.

    ``turns_sha256`` is over role, line break, message and line break of every turn, ``loss_sha256`` over all learned text.
    """
    formatted = format_chats(turns, template).withColumn("chars", F.length("text").cast("long"))
    read = read_chats(formatted.withColumn("conv_id", F.struct("conv_id", "chars")), template)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id.conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("conv_id.chars").alias("formatted_chars"))
