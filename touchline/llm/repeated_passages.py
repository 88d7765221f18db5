"""Removing passages that occur more than once in a corpus.

A passage is a window of consecutive words.  Of the short runs of words inside a
window the one with the least hash is its anchor, so equal windows have equal
anchors.  Consecutive windows with the same anchor make one segment, and
every window belongs to exactly one.  Only segments whose anchor occurs again can
hold a repeated window; they are the reference shards, one for each anchor.

A shard's distinct segments become a suffix automaton that knows how often each
of their substrings occurs.  The segments are streamed through it, and where the
match reaches the window's length, the automaton's count tells whether the window is repeated.
Anchors with very many different segments, such as a common phrase, have no
automaton: only the hashes of their windows are counted, which no single task has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.groups import whole_groups
from touchline.llm.shared import slices, stored
from touchline.llm.words import SPACES, Words, words_of

#: Words of an anchor.
ANCHOR = 8
#: Distinct segments above which an anchor's windows are counted by hash.
HEAVY = 256
PLACES = np.uint64((1 << 28) - 1)


class SuffixAutomaton:
    """All substrings of the added sequences, with the number of times each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, before: int, symbol: int, state: int) -> int:
        """A copy of ``state`` for its substrings that end a sequence of ``before`` and ``symbol``."""
        copy = self._state(self.length[before] + 1, self.link[state], self.next[state].copy())
        self.link[state] = copy
        while before >= 0 and self.next[before].get(symbol) == state:
            self.next[before][symbol] = copy
            before = self.link[before]
        return copy

    def _follow(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            state = self.next[last][symbol]
            self.link[new] = state if self.length[state] == self.length[last] + 1 else self._split(last, symbol, state)
        return new

    def add(self, sequence: list[int], times: int = 1) -> None:
        last = 0
        for symbol in sequence:
            last = self._follow(last, symbol)
            self.count[last] += times

    def finish(self) -> None:
        """Adds up the counts; to be called once, after the last sequence."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list[int], window: int) -> int:
        """A bit for every window of an added sequence that occurs more than once."""
        found = state = 0
        for end, symbol in enumerate(sequence, 1):
            state = self.next[state][symbol]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if end >= window and self.count[state] > 1:
                found |= 1 << end - window
        return found


def segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, text, first window, number of windows and hash of every segment."""
    runs, run_first = words.runs(ANCHOR)
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(first[-1]) - first[text]
    if not len(text):
        return tuple(np.empty(0, t) for t in ("uint64", "int64", "int64", "int64", "uint64"))
    least = runs & ~PLACES | np.arange(len(runs), dtype="uint64")  # of equal ones the leftmost
    width, reach = window - ANCHOR + 1, 1
    while reach * 2 <= width:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    place = run_first[text] + at
    anchor = np.minimum(least[place], least[place + width - reach]) & PLACES
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    n = np.diff(np.append(start, len(anchor)))
    low = words.first[text[start]] + at[start]
    return runs[anchor[start]], text[start], at[start], n, words.spans(low, low + n + window - 1)


def _segments(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                anchor, text, at, n, segment = segments(words_of(part.column("text"), SPACES, lower=False), window)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view("int64")), pa.array(segment.view("int64")), part.column("doc_id").take(pa.array(text)), pa.array(at), pa.array(n)],
                                                 ["anchor", "segment", "doc_id", "at", "n"])

    return docs.mapInArrow(cut, "anchor long, segment long, doc_id long, at long, n long")


def _shards(texts: DataFrame, window: int) -> DataFrame:
    """The segments listed in ``segments`` beside each text: their words by anchor, or for heavy ones a row without words for each window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"), SPACES, lower=False)
                lists = part.column("segments")
                text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                anchor, segment, at, n, copies, heavy = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                rows = np.repeat(np.arange(len(at)), np.where(heavy, n, 1))
                offset = np.arange(len(rows)) - np.searchsorted(rows, rows)
                low = words.first[text[rows]] + at[rows] + offset
                length = np.where(heavy, 0, n + window - 1)[rows]
                key = np.where(heavy[rows], words.spans(low, low + window).view("int64"), anchor[rows])
                ends = np.cumsum(length)
                gather = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + length, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(anchor[rows]), pa.array(segment[rows]), pa.array(offset), pa.array(copies[rows]), pa.array(heavy[rows]),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype("int32")), pa.array(words.hashes[gather].view("int64")))],
                    ["shard", "anchor", "segment", "offset", "copies", "heavy", "words"])

    return texts.mapInArrow(read, "shard long, anchor long, segment long, offset long, copies long, heavy boolean, words array<long>")


def _repeated_windows(shards: DataFrame, window: int) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["shard"]):
            words, copies = (table.column(c).to_pylist() for c in ("words", "copies"))
            found = np.zeros(table.num_rows, "int64")
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if high - low > 1:
                    automaton = SuffixAutomaton()
                    for i in range(low, high):
                        automaton.add(words[i], copies[i])
                    automaton.finish()
                    found[low:high] = [automaton.repeated(words[i], window) for i in range(low, high)]
            yield pa.RecordBatch.from_arrays([table.column("anchor").combine_chunks(), table.column("segment").combine_chunks(), pa.array(found)], ["anchor", "segment", "windows"])

    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(match, "anchor long, segment long, windows long")


def _bits(places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), places.cast("int"))


def _repeated_hashes(windows: DataFrame) -> DataFrame:
    """As ``_repeated_windows``, for segments of which every window is a row."""
    several = stored(windows.groupBy("shard").agg(F.sum("copies").alias("times")).where("times > 1").select("shard"), "repeated-hashes")
    return windows.join(several, "shard").select("anchor", "segment", _bits(F.col("offset")).alias("windows"))


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs``.

    Words are what white space separates.  A word is removed if a window of
    ``window`` words around it starts with the same words at any other place, in this
    document or another; all copies go.  ``text`` has the words that stay, joined by spaces.
    Texts shorter than a window stay whole; null and empty ones have no words.  ``window`` is 9 to 70.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = _segments(texts, window)
    shared = stored(cut.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "shared-anchors")
    kept = stored(cut.join(shared, "anchor"), "shared-segments")
    distinct = stored(kept.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("one"), F.min("n").alias("n")), "distinct-segments")
    several = stored(distinct.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1"), "anchor-sizes")
    listed = distinct.join(several, "anchor").groupBy(F.col("one.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "segment", "one.at", "n", "copies", (F.col("different") > HEAVY).alias("heavy"))).alias("segments"))
    shards = stored(_shards(texts.join(listed, "doc_id").select("text", "segments"), window), "shards")
    found = _repeated_windows(shards.where("not heavy"), window).unionByName(_repeated_hashes(shards.where("heavy")))
    whole = distinct.where("copies > 1").select("anchor", "segment", (_bits(F.col("n")) - 1).alias("windows"))
    judged = stored(found.unionByName(whole).groupBy("anchor", "segment").agg(F.bit_or("windows").alias("windows")).where("windows <> 0"), "repeated-windows")
    places = kept.join(judged, ["anchor", "segment"]).groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("repeated"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = []
                for text, repeated in zip(part.column("text").to_pylist(), part.column("repeated"), strict=True):
                    words = (text or "").encode().split()
                    n = len(words)
                    if repeated.is_valid:
                        at, windows = (x.to_numpy() for x in repeated.values.flatten())
                        row, bit = np.nonzero(windows[:, None] >> np.arange(window - ANCHOR + 1) & 1)
                        change = np.zeros(n + 1, "int64")
                        np.add.at(change, at[row] + bit, 1)
                        np.add.at(change, at[row] + bit + window, -1)
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                    made.append((n, n - len(words), b" ".join(words)))
                n, removed, left = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(places, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
