"""Counting the tokens of a byte-level BPE tokenizer without merging most words.

A pre-token (a word with its leading space, a number, a run of punctuation)
that is itself one vocabulary entry, and encodes as that one entry, counts
one.  Which entries do is proved once per worker by encoding each of them
alone.  Only the remaining pre-tokens are merged by the tokenizer, each
distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters that every Unicode version classes alike (ASCII, Latin, Greek,
#: Cyrillic, general punctuation, kana, the common ideographs).  Texts with others are split by the tokenizer.
UNSETTLED = regex.compile("[^\x00-ɏΑ-ΡΣ-ώЀ-џ‐-‧ぁ-ゖァ-ヺ一-龥]")
#: Distinct merged pre-tokens that a worker remembers.
MEMORY = 1_000_000
LONG_TEXT = 1_000_000


class TokenCounts(dict):
    """Pre-token -> number of tokens; a missing one is merged and remembered."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        entries = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        encoded = self.tokenizer.encode_batch(entries, add_special_tokens=False)
        whole = {e: 1 for i, (e, got) in enumerate(zip(entries, encoded, strict=True)) if got.ids == [i]}
        super().__init__(whole)
        self.room = len(self) + MEMORY
        self.whole = whole

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.room:
            self.clear()
            self.update(self.whole)
        n = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return n

    def of(self, text: str) -> int:
        """Tokens of a whole text; strings of added tokens count as the tokenizer has them."""
        if any(special in text for special in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if UNSETTLED.search(text):
            return sum(self[text[a:b]] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        if len(text) > LONG_TEXT:
            return sum(self[m[0]] for m in PRE_TOKEN.finditer(text))
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


@lru_cache(maxsize=2)
def counts_of(tokenizer_json: str) -> TokenCounts:
    """One for each worker and tokenizer."""
    return TokenCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file for byte-level
    BPE.  A null text counts as empty: 0 bytes, 0 tokens.  Other columns of
    ``docs`` are ignored; repeated rows give repeated results.
    """

    @pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counts_of(tokenizer_json)
        for texts in batches:
            yield texts.map(counts.of)

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
