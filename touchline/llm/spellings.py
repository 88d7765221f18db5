"""Words that differ by one letter, grouped under their most frequent spelling.

Two words that differ by one inserted, deleted or replaced letter share the
first or the last half of the shorter one.  Each word is therefore sent to a
few shards, one for each half that it may share, and near words meet in
exactly one.

Inside a task all shards lie in one trie.  Its first level is the shard, each
further one the number of letters that a word has of one group of letters.
Near words have nearly the same numbers: at most one letter more in one group
(the surplus) and one less in another (the deficit).  A depth-first search
walks the trie of the shorter words against that of all words and follows
only pairs of branches that this budget still allows.  The words at the
leaves are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.groups import whole_groups
from touchline.llm.shared import stored

#: Letters count by their code point modulo this number.
LETTER_GROUPS = 8
#: Pairs of branches, or letters of pairs of words, that are looked at together.
TOGETHER = 1 << 20
#: Words of a shard that a task searches at once.  Every two parts of a larger shard are searched apart.
PART = 20_000


class Trie:
    """The rows of a matrix of letter counts, sorted, as nodes of one level for each column."""

    def __init__(self, counts: np.ndarray):
        self.rows = np.lexsort(counts.T[::-1])
        counts = counts[self.rows]
        new = np.ones(len(counts), bool)
        self.value, self.parent, self.first = [], [], []
        node = np.zeros(len(counts), "int64")
        new[1:] = False
        for column in counts.T:
            new[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(new)
            self.value.append(column[first])
            self.parent.append(node[first])
            self.first.append(np.append(first, len(counts)))
            node = np.cumsum(new) - 1


def _ranges(first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``after``, and which of them each belongs to."""
    size = after - first
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which], which


def near_leaves(short: Trie, long: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of both tries whose counts differ by a surplus and a deficit of at most one each, the first column not at all."""
    depth = len(short.value)
    most = 2 + max(int(v.max()) for v in (*short.value, *long.value))
    children = [np.searchsorted(p, np.arange(p[-1] + 2)) for p in short.parent]
    keys = [p * most + v for p, v in zip(long.parent, long.value, strict=True)]
    none = np.zeros(1, "int64")
    stack = [(0, none, none, none, none)]
    while stack:
        level, x, y, more, less = stack.pop()
        if level == depth:
            yield x, y
            continue
        if len(x) > TOGETHER // 8:
            stack += [(level, *(part[i] for part in halves)) for halves in [[np.array_split(a, 2) for a in (x, y, more, less)]] for i in (0, 1)]
            continue
        child, which = _ranges(children[level][x], children[level][x + 1])
        found = []
        for extra in (0, 1, -1) if level else (0,):
            wanted = short.value[level][child] + extra
            key = y[which] * most + wanted
            at = np.minimum(np.searchsorted(keys[level], key), len(keys[level]) - 1)
            used_more, used_less = more[which] + (extra > 0), less[which] + (extra < 0)
            fits = (keys[level][at] == key) & (wanted >= 0) & (used_more < 2) & (used_less < 2)
            found.append((child[fits], at[fits], used_more[fits], used_less[fits]))
        x, y, more, less = map(np.concatenate, zip(*found, strict=True))
        if len(x):
            stack.append((level + 1, x, y, more, less))


def one_letter_apart(letters: np.ndarray, start: np.ndarray, size: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For words x and words y of the same length or one letter more: how many first letters they share if they differ by one letter, else -1."""
    shared = np.full(len(x), -1)
    order = np.argsort(size[x], kind="stable")
    ends = np.cumsum(size[x][order] + 1) // TOGETHER
    for part in np.split(order, np.flatnonzero(np.diff(ends)) + 1):
        if not len(part):
            continue
        a, b, width = x[part], y[part], size[x[part]]
        at = np.arange(width.max() + 1)
        left = np.where(at < size[a][:, None], letters[np.minimum(start[a][:, None] + at, len(letters) - 1)], 0)
        right = np.where(at < size[b][:, None], letters[np.minimum(start[b][:, None] + at, len(letters) - 1)], 0)
        differ = left != right
        first = differ.argmax(1)
        later = (left[:, :-1] != right[:, 1:]) & (at[:-1] >= first[:, None])
        near = np.where(size[a] == size[b], differ.sum(1) == 1, ~later.any(1))
        shared[part] = np.where(near & differ.any(1), first, -1)
    return shared


def _near_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, first in whole_groups(batches, ["half", "shard", "pair"]):
        words = table.column("word").to_pylist()
        if len(words) < 2:
            continue
        half, own, n = (table.column(c).to_numpy() for c in ("half", "own", "n"))
        shard = np.repeat(np.arange(len(first) - 1), np.diff(first))
        size = np.fromiter(map(len, words), "int64", len(words))
        start = np.cumsum(size) - size
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "uint32").astype("int64")
        row = np.repeat(np.arange(len(words)), size)
        counts = np.bincount(row * LETTER_GROUPS + letters % LETTER_GROUPS, minlength=len(words) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)
        keys = np.column_stack([shard, counts])
        least = half // 2
        short = np.flatnonzero(size == least)
        if not len(short):
            continue
        trie, every = Trie(keys[short]), Trie(keys)
        for leaf, other in near_leaves(trie, every):
            i, which = _ranges(trie.first[-1][leaf], trie.first[-1][leaf + 1])
            j, again = _ranges(every.first[-1][other[which]], every.first[-1][other[which] + 1])
            x, y = short[trie.rows[i[again]]], every.rows[j]
            # Words of one length meet twice.  Two parts of a large shard meet apart from each part's own words.
            once = ((size[y] > size[x]) | (x < y)) & ((own[x] != own[y]) | table.column("alone").to_numpy()[x])
            x, y = x[once], y[once]
            shared = one_letter_apart(letters, start, size, x, y)
            near = (shared >= 0) & ((shared >= least[x] // 2) == (half[x] % 2 == 0))
            x, y = np.concatenate([x[near], y[near]]), np.concatenate([y[near], x[near]])
            yield pa.RecordBatch.from_arrays([table.column("word").combine_chunks().take(pa.array(x)), table.column("word").combine_chunks().take(pa.array(y)), pa.array(n[y])], ["word", "near", "near_n"])


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``word, near, near_n`` for all pairs, both ways round, of distinct ``words`` (``word, n``) that differ by one letter; none is shorter than ``shortest``."""
    size = F.length("word")
    halves = [F.struct((least * 2 + last).alias("half"), F.xxhash64(part("word", F.floor(least / 2).cast("int"))).alias("shard"))
              for least in (size, size - 1) for last, part in enumerate((F.left, F.right))]
    shards = words.withColumn("h", F.explode(F.array(*halves))).select("word", "n", "h.*").where(F.col("half") >= 2 * shortest)
    large = shards.groupBy("half", "shard").count().where(F.col("count") > PART)
    parts = F.coalesce(F.ceil(F.col("count") / PART), F.lit(1).cast("long"))
    dealt = shards.join(large, ["half", "shard"], "left").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("word", F.lit(1)), "parts"))
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        (F.least("own", other) * F.col("parts") + F.greatest("own", other)).alias("pair"), (F.col("own") == other).alias("alone"))))
    dealt = dealt.select("half", "shard", "word", "n", "own", pair.alias("p")).select("half", "shard", "word", "n", "own", "p.*")
    return dealt.repartition("half", "shard", "pair").sortWithinPartitions("half", "shard", "pair").mapInArrow(_near_in_shards, "word string, near string, near_n long")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters (A to Z and U+00C0 to U+00FF) in the texts, A to Z in lower case; null texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct ``word`` of at least ``shortest`` letters that occurs ``fewest`` times or more.

    ``n`` counts its occurrences and ``n_near`` the words that differ from it by one letter.  Its ``form`` is the most
    frequent of these (of several the first by code point) if that occurs at least twice as often, else null.  ``root``
    is where following the forms ends, the word itself without any.  Null words and other columns are ignored.
    """
    counted = stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest), "words")
    best = near_words(counted, shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(counted.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(often, -F.col("best.n")).alias("form_n")), "forms")
    # Every round doubles how many forms have been followed.  A form occurs twice as often as its word, so chains are short.
    roots = stored(formed.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.drop("moved")
        if not after.where("moved").limit(1).count():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
