"""Finding benchmark items inside documents, however long the documents are.

MinHash compares sets of similar size, but an item is a small part of a long
document.  So items are partitioned by size into classes of up to 1, 2, 4, 8...
shingles, which keeps even the shortest items from drowning, and for every class the
documents are cut into overlapping stretches of twice the class's greatest
size, each of which contains any item that starts in its first half.  Item and stretch then
share a good part of their shingles, and a few dozen MinHash values find them.
Found pairs are verified by exact containment of the item's shingles, read as words.
Items too short for a shingle are looked up as runs of words instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import slices, stored
from touchline.llm.words import Words, mixed, words_of

SHINGLE = 5
#: At this many values, an item of which 0.8 is in a stretch is missed once in 100,000 times at most.
VALUES = 56
#: Bytes of different benchmark texts that are looked up together; a larger benchmark takes several passes.
TOGETHER = 16_000_000
SEEDS = (mixed(np.arange(1, VALUES + 1, dtype="uint64")) | np.uint64(1)).astype("uint32")


def halved(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype("uint32")


class Items:
    """The items of one pass, by size class, with the MinHash values that lead to them."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = words_of(pa.array(texts, pa.string()))
        hashes, first = words.runs(SHINGLE)
        self.ids, self.shingles = ids, [shingles(words, words.first[i], words.first[i + 1]) for i in range(len(ids))]
        self.short = {}
        for size in range(1, SHINGLE):
            item = np.flatnonzero(np.diff(words.first) == size)
            if len(item):
                own = words.spans(words.first[item], words.first[item] + size)
                order = np.argsort(own, kind="stable")
                self.short[size] = own[order], item[order], [spelled(words, words.first[i], words.first[i] + size) for i in item[order]]
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, n in enumerate(np.diff(first)):
            if n:
                size = 1 << int(n - 1).bit_length()
                own = (halved(hashes[first[i] : first[i + 1]])[:, None] * SEEDS).min(axis=0)
                found.setdefault(size, []).append((own, i))
        self.classes = {}
        for size, members in sorted(found.items()):
            values = np.concatenate([own | np.arange(VALUES, dtype="uint64") << np.uint64(32) for own, _ in members])
            item = np.repeat([i for _, i in members], VALUES)
            order = np.argsort(values, kind="stable")
            likely = np.zeros((VALUES, 1 << 16), bool)  # by value and its upper half: most lookups end here
            likely[values >> np.uint64(32), values >> np.uint64(16) & np.uint64(0xFFFF)] = True
            self.classes[size] = values[order], item[order], likely


def spelled(words: Words, start: int, end: int) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.start[start:end], words.end[start:end], strict=True)]


def shingles(words: Words, start: int, end: int) -> set[tuple[bytes, ...]]:
    """The shingles of the words ``start`` to ``end``, as words."""
    own = spelled(words, start, end)
    return set(zip(*(own[i:] for i in range(SHINGLE)), strict=False))


def short_items(items: Items, words: Words) -> Iterator[tuple[int, int]]:
    """Text and item wherever a text holds all words of an item of fewer than ``SHINGLE`` words in a row."""
    for size, (own, item, spelling) in items.short.items():
        hashes, first = words.runs(size)
        low, high = np.searchsorted(own, hashes, "left"), np.searchsorted(own, hashes, "right")
        at = np.flatnonzero(high > low)
        text = np.searchsorted(first, at, "right") - 1
        for i in np.unique(text * len(own) + low[at], return_index=True)[1]:  # once for each text
            start = words.first[text[i]] + at[i] - first[text[i]]
            held = spelled(words, start, start + size)
            yield from ((int(text[i]), int(item[k])) for k in range(low[at[i]], high[at[i]]) if spelling[k] == held)


def stretches(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of consecutive stretches of ``size`` shingles, none across texts, and the text of each."""
    counts = -(-np.diff(first) // size)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + nth * size, text


def candidates(items: Items, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and first and last shingle of the stretch in which their MinHash values meet."""
    sizes, before = {}, np.arange(len(hashes))
    for size in items.classes:  # each class's stretches are made of whole ones of the class before
        starts, text = stretches(hashes, first, size)
        sizes[size] = starts, text, np.searchsorted(before, starts), text[1:] == text[:-1]
        before = starts
    met: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {size: [] for size in sizes}
    short = halved(hashes)
    for nth, seed in enumerate(SEEDS if len(hashes) else []):
        least = short * seed
        for size, (_, _, parts, same) in sizes.items():
            least = np.minimum.reduceat(least, parts)
            both = least.copy()
            both[:-1][same] = np.minimum(least[:-1], least[1:])[same]  # a stretch reaches over the next one
            own, items_of, likely = items.classes[size]
            at = np.flatnonzero(likely[nth][both >> np.uint32(16)])
            value = both[at] | np.uint64(nth << 32)
            low, high = np.searchsorted(own, value, "left"), np.searchsorted(own, value, "right")
            met[size] += [(np.full(b - a, i), items_of[a:b]) for i, a, b in zip(at, low, high, strict=True) if b > a]
    for size, pairs in met.items():
        starts, text = sizes[size][:2]
        if pairs:
            for i, item in set(zip(np.concatenate([p[0] for p in pairs]).tolist(), np.concatenate([p[1] for p in pairs]).tolist(), strict=True)):
                yield int(text[i]), item, int(starts[i]), min(int(starts[i]) + 2 * size, int(first[text[i] + 1]))


def contained_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, item_ids, containment`` for every document that holds benchmark items.

    An item is held if at least ``least`` of its distinct five-word shingles
    occur in a stretch of the document.  ``containment`` is the greatest share.  Case and
    punctuation are ignored.  An item of one to four words is held if these occur in a row.  Items without
    words, null ones included, are never found.
    """
    keyed = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    same = F.collect_list(F.struct("item_id")).getField("item_id")  # null ids stay
    texts = stored(keyed.groupBy("text").agg(same.alias("item_ids")).withColumn("text_id", F.monotonically_increasing_id()), "benchmark-texts")
    found = None
    for some in _passes(texts):
        one = _pass(docs, some, least)
        found = one if found is None else found.unionByName(one)
    return found.join(texts.select("text_id", "item_ids"), "text_id").groupBy("doc_id").agg(
        F.array_sort(F.flatten(F.collect_list("item_ids"))).alias("item_ids"), F.max("containment").alias("containment"))


def _passes(texts: DataFrame) -> list[DataFrame]:
    """``texts`` in parts of up to ``TOGETHER`` bytes; only a share that is longer by itself, such as one huge text, exceeds it."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + total * 64 // TOGETHER
    share = F.pmod(F.xxhash64("text"), F.lit(shares))
    cuts, size = [0], 0
    for nth, length in texts.groupBy(share.alias("share")).agg(F.sum(F.octet_length("text"))).orderBy("share").collect():
        if size and size + length > TOGETHER:
            cuts.append(nth)
            size = 0
        size += length
    return [texts.where((share >= low) & (share < high)) for low, high in pairwise([*cuts, shares])]


def _pass(docs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``doc_id, text_id, containment`` for the texts of one pass, which leave memory before the next one."""
    rows = texts.select("text_id", "text").collect()  # of bounded size, see TOGETHER
    held = docs.sparkSession.sparkContext.broadcast(Items([r["text_id"] for r in rows], [r["text"] for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = held.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                hashes, first = words.runs(SHINGLE)
                share = dict.fromkeys(short_items(items, words), 1.0)
                for text, item, start, end in candidates(items, hashes, first):
                    shift = words.first[text] - first[text]
                    own = shingles(words, start + shift, end + shift + SHINGLE - 1)
                    now = len(items.shingles[item] & own) / len(items.shingles[item])
                    share[text, item] = max(now, share.get((text, item), 0.0))
                kept = [(text, items.ids[item], s) for (text, item), s in share.items() if s >= least]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([k[0] for k in kept], pa.int64())), pa.array([k[1] for k in kept], pa.int64()), pa.array([k[2] for k in kept], pa.float64())],
                    ["doc_id", "text_id", "containment"])

    found = stored(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, text_id long, containment double"), "benchmark-pass")
    held.destroy()
    return found
