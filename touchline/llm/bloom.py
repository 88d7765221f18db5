"""A blocked Bloom filter: all bits of a key lie in one block of 64 bytes, so a lookup touches one cache line."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Blocks of a filter at most: 64 MB.  More keys mean more false positives, never a missed key.
MOST_BLOCKS = 1 << 20
#: Keys for each block of 512 bits.
PER_BLOCK = 32
WORDS = 8


def bloom_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A row of eight words for every block; each key sets one bit in each word of its block."""
    blocks = min(MOST_BLOCKS, 1 << (keys.count() // PER_BLOCK).bit_length())
    hashed = keys.select(F.xxhash64(column).alias("hash"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("hash", 6 * i + 4).bitwiseAND(63).cast("int"))
    set_bits = hashed.groupBy(F.xxhash64("hash").bitwiseAND(blocks - 1).alias("block")).agg(*(F.bit_or(bit(i)).alias(f"w{i}") for i in range(WORDS)))
    words = np.zeros((blocks, WORDS), "int64")
    rows = set_bits.toPandas().to_numpy("int64")
    words[rows[:, 0]] = rows[:, 1:]
    return words


def possible_hits(words: np.ndarray, block: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which keys have all their bits set."""
    bits = key.astype("uint64")[:, None] >> (6 * np.arange(WORDS, dtype="uint64") + np.uint64(4)) & np.uint64(63)
    return ((words[block & (len(words) - 1)].view("uint64") >> bits & np.uint64(1)) == 1).all(axis=1)


def may_be_in(keys: DataFrame, column: str) -> Column:
    """Whether ``column`` may be among the ``keys``' values of the same name; false for few of those that aren't."""
    filter_words = keys.sparkSession.sparkContext.broadcast(bloom_filter(keys, column))

    @pandas_udf("boolean")
    def possible(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for block, key in batches:
            yield pd.Series(possible_hits(filter_words.value, block.to_numpy(), key.to_numpy()))

    return possible(F.xxhash64(F.xxhash64(column)), F.xxhash64(column))
