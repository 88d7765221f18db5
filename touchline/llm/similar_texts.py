"""Near-duplicate texts: a join on the Jaccard similarity of their word shingles.

Copies (equal words in the same order) are joined as one text.  Texts that
agree in a band of MinHash values meet in a bucket.  There their values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a
tolerance.  What remains is verified exactly on the shingles themselves.

Large groups of similar texts are compared in blocks, and only counts of links and
few connecting links leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bloom import may_be_in
from touchline.llm.groups import classes, first_linked, in_blocks, whole_groups
from touchline.llm.shared import slices, stored
from touchline.llm.words import BASE, mixed, words_of

SHINGLE = 5
#: MinHash values of a text; texts meet if they agree in one band of four.  At a similarity of 0.8 one pair in 300,000 doesn't.
VALUES, BAND = 96, 4
#: Values compared between two looks at the posterior.
STEP = 16
TOLERANCE = 1e-6
SEEDS = (mixed(np.arange(1, VALUES + 1, dtype="uint64")) | np.uint64(1)).astype("uint32")
#: Shingles that a block's exact comparison holds as one dense matrix.
COLUMNS = 4096


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, where each text's start, and two hashes of each text's words in order.

    A text of fewer than five words has one shingle, all its words; a text without words has none.
    """
    words = words_of(texts)
    hashes, first = words.runs(SHINGLE)
    own = words.hashes
    place = np.arange(len(own)) - np.repeat(words.first[:-1], np.diff(words.first))
    whole = []
    for salt in (1, 2):
        total = np.concatenate([[0], np.cumsum(mixed((own + np.uint64(salt)) * np.uint64(BASE) + place.astype("uint64")), dtype="uint64")]).astype("uint64")
        whole.append(total[words.first[1:]] - total[words.first[:-1]])
    few = np.flatnonzero((np.diff(first) == 0) & (np.diff(words.first) > 0))
    if len(few):
        hashes = np.insert(hashes, first[few], whole[0][few])
        first = first + np.concatenate([[0], np.cumsum(np.bincount(few, minlength=len(first) - 1))])
    return hashes, first, np.array(whole)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The lower halves of the MinHash values of every text that has shingles; different values rarely share them."""
    short = (hashes >> np.uint64(32)).astype("uint32")
    return np.stack([np.minimum.reduceat(short * seed, first[:-1][np.diff(first) > 0]) for seed in SEEDS], axis=1).astype("uint16")


@lru_cache(maxsize=4)
def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For each look, the fewest equal values with which a pair stays.

    With an even prior and m of n values equal, the similarity has a
    Beta(m + 1, n - m + 1) posterior; it exceeds t with the probability
    that at most m of n + 1 trials succeed at rate t.
    """

    def beyond(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if beyond(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)]


def likely_pairs(values: np.ndarray, starts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within groups that stay through all looks at their MinHash values."""
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found = [(np.empty(0, int), np.empty(0, int))]
    for apart in range(1, int(np.diff(starts).max(initial=1))):
        a = np.flatnonzero(group[apart:] == group[:-apart])
        b = a + apart
        equal = np.zeros(len(a), int)
        for look, least in enumerate(fewest_matches(threshold)):
            part = slice(look * STEP, (look + 1) * STEP)
            equal += (values[a, part] == values[b, part]).sum(axis=1)
            keep = equal >= least
            a, b, equal = a[keep], b[keep], equal[keep]
        found.append((a, b))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def exact_links(hashes: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts reach the threshold, as a matrix; sizes of shared sets are sums of products of 0/1 columns."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(text)]
    hashes, text = hashes[new], text[new]
    size = np.bincount(text, minlength=n)
    column = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]])[: len(text)])
    shared = np.bincount(column)[column] > 1 if len(column) else np.empty(0, bool)
    text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((n, n))
    cuts = np.searchsorted(column, np.arange(0, column.max(initial=-1) + 1 + COLUMNS, COLUMNS))
    for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        part = np.zeros((n, min(COLUMNS, int(column[high - 1]) + 1 - i * COLUMNS)), "float32")
        part[text[low:high], column[low:high] - i * COLUMNS] = 1
        both += part @ part.T
    linked = both >= threshold * (size[:, None] + size - both) - 1e-9
    np.fill_diagonal(linked, False)
    return linked & (both > 0)


def _marks(docs: DataFrame) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first, whole = shingle_sets(part.column("text"))
                has = np.diff(first) > 0
                values = np.zeros((len(has), VALUES), "uint16")
                if has.any():
                    values[has] = signatures(hashes, first)
                own = part.column("doc_id").to_numpy()
                one, two = np.where(has, whole.view("int64"), [own, own])
                data = pa.py_buffer(np.ascontiguousarray(values))
                binary = pa.Array.from_buffers(pa.binary(VALUES * 2), len(has), [None, data]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(one), pa.array(two), pa.array(has), binary], ["doc_id", "one", "two", "has", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(mark, "doc_id long, one long, two long, has boolean, sketch binary")


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "uint16").reshape(-1, VALUES)


def _bands(texts: DataFrame) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _sketches(batch.column("sketch")).astype("uint64").reshape(-1, VALUES // BAND, BAND)
                key = np.broadcast_to(np.arange(VALUES // BAND, dtype="uint64"), values.shape[:2])
                for i in range(BAND):
                    key = mixed(key * np.uint64(BASE) + values[:, :, i])
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view("int64")), pa.array(np.repeat(batch.column("id").to_numpy(), VALUES // BAND))], ["bucket", "id"])

    return texts.select("id", "sketch").mapInArrow(deal, "bucket long, id long")


def _likely_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all texts of which some pair in a bucket stays."""
    bands = _bands(texts)
    shared = stored(bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-buckets")
    members = stored(bands.join(shared, "bucket"), "bucket-members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "pair"]):
            first = first_linked(table.num_rows, *likely_pairs(_sketches(table.column("sketch")), starts, threshold))
            ids, linked = table.column("id").to_numpy(), first < np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])

    dealt = in_blocks(members, "bucket", "size").join(texts.select("id", "sketch"), "id").select("bucket", "pair", "id", "sketch")
    return dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair", "id").mapInArrow(compare, "a long, b long")


def similar_texts(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, links`` for every row of ``docs``.

    ``links`` is the number of other documents whose sets of five-word
    shingles have a Jaccard similarity of ``threshold`` or more, copies
    included.  ``class_id`` is the smallest id among the documents linked with this one, directly or
    through others; its own id if there are none.  Case and punctuation are ignored.
    Texts without words, null ones included, have no links.
    """
    marks = stored(_marks(docs), "text-marks")
    texts = stored(marks.groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"), F.first("has").alias("has")), "distinct-texts")
    near = classes(_likely_links(texts.where("has"), threshold), "likely-classes")
    sizes = stored(near.groupBy("class_id").agg(F.count("*").alias("size")), "class-sizes")
    members = stored(near.join(sizes, "class_id").join(texts.select("id", "copies"), "id"), "class-members")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["class_id", "pair"]):
            ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
            for low, high in zip(starts[:-1], starts[1:], strict=True):
                linked = exact_links(*shingle_sets(table.column("text").slice(low, high - low).combine_chunks())[:2], threshold)
                blocks = own[low:high]
                if blocks.min() < blocks.max():  # links within a block are counted where it meets itself
                    linked &= blocks[:, None] != blocks
                first = first_linked(high - low, *np.nonzero(linked))
                yield pa.RecordBatch.from_arrays([pa.array(ids[low:high]), pa.array(ids[low:high][first]), pa.array(linked @ copies[low:high])], ["a", "b", "links"])

    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(may_be_in(members, "id"))  # few other texts are shuffled
    dealt = in_blocks(members.join(own, "id"), "class_id", "size")
    verified = stored(dealt.select("class_id", "pair", "own", "id", "copies", "text").repartition("class_id", "pair").sortWithinPartitions("class_id", "pair", "id")
                      .mapInArrow(verify, "a long, b long, links long"), "verified-links")
    counts = verified.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    judged = stored(texts.select("one", "two", "id", "copies", "has").join(counts, "id", "left").join(classes(verified.select("a", "b"), "text-classes"), "id", "left").select(
        "one", "two", F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.when(F.col("has"), F.col("copies") - 1).otherwise(0)).alias("links")), "judged-texts")
    return marks.select("doc_id", "one", "two").join(judged, ["one", "two"]).select("doc_id", "class_id", "links")
