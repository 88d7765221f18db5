"""Exact nearest vectors by integer inner product, with branch and bound.

Queries are dealt into blocks and candidates into lanes, and every block is
passed over every lane in a task of its own, one batch of candidates after
the other.  The candidates of a batch lie column by column.
Scores grow one block of dimensions at a time; what the remaining dimensions
can still add is at most the product of the remaining lengths.  A candidate
whose best possible score falls below what k others reach at least, in this
batch or those before, is dropped, and only the survivors' columns are read further.
One list for each query leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries of a block, and candidates of a lane in large tables.  Small ones have ``LANES`` lanes, or one for every ``FEW`` candidates.
QUERY_BLOCK, LANE, LANES, FEW = 8192, 1 << 20, 8, 2048
#: Dimensions added at a time, and queries whose first scores are held together.
DIMENSIONS, TOGETHER = 16, 256
EXACT = 2.0**53


def quantized(vectors: DataFrame, id_column: str, column: str, scale: int = 64) -> DataFrame:
    """``vec_id, vector``: every component times ``scale``, rounded down; rows with a null or non-finite component are left out."""
    usable = F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(rows: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row for each vector, cut or continued with zeros to ``width``, by default that of the longest."""
    size = pc.list_value_length(rows).to_numpy(zero_copy_only=False).astype("int64")
    made = np.zeros((len(rows), size.max(initial=0)), "int64")
    made[np.arange(made.shape[1]) < size[:, None]] = rows.flatten().to_numpy()
    if width is None or width == made.shape[1]:
        return made
    return np.pad(made[:, :width], ((0, 0), (0, max(0, width - made.shape[1]))))


class Search:
    """The ``k`` best candidates so far of every query of a block."""

    def __init__(self, asked: list[pa.RecordBatch], k: int):
        table = pa.Table.from_batches(asked).combine_chunks().to_batches()[0]
        self.k, self.query_ids, self.queries = k, table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
        self.ids = [np.empty(0, "int64")] * len(self.query_ids)
        self.scores = [np.empty(0, "int64")] * len(self.query_ids)
        self.width = self.queries.shape[1]
        self.cuts = [*range(0, self.width, DIMENSIONS), self.width]
        self.doubles, self.greatest = self.queries.astype("float64"), float(np.abs(self.queries.astype("float64")).max(initial=0))
        self.rest = self._lengths(self.doubles, 1)

    def _lengths(self, matrix: np.ndarray, axis: int) -> list[np.ndarray]:
        """The lengths of what is left of all vectors at every cut."""
        return [np.sqrt((np.take(matrix, range(c, self.width), axis) ** 2).sum(axis)) for c in self.cuts]

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[i], ids]), np.concatenate([self.scores[i], scores.astype("int64")])
        best = np.lexsort((ids, ~scores))[: self.k]
        self.ids[i], self.scores[i] = ids[best], scores[best]

    def add(self, batch: pa.RecordBatch) -> None:
        ids, candidates, k = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), self.width), self.k
        columns = np.ascontiguousarray(candidates.T, "float64")
        if self.greatest * np.abs(columns).max(initial=0) * max(self.width, 1) >= EXACT:
            # Too large for exact sums in doubles: whole numbers of any size, kept within a long.
            exact = np.clip(self.queries.astype(object) @ candidates.astype(object).T, -(2**63), 2**63 - 1).astype("int64")
            for i, scores in enumerate(exact):
                other = ids != self.query_ids[i]
                self._keep(i, ids[other], scores[other])
            return
        rest = self._lengths(columns, 0)
        first_cut = self.cuts[min(1, len(self.cuts) - 1)]
        for at in range(0, len(self.query_ids), TOGETHER):
            first = self.doubles[at : at + TOGETHER, :first_cut] @ columns[:first_cut]
            for i, scores in enumerate(first, at):
                alive = np.flatnonzero(ids != self.query_ids[i])
                scores = scores[alive]
                reached = float(self.scores[i][-1]) if len(self.scores[i]) == k else -np.inf
                for step in range(1, len(self.cuts)):
                    if step > 1:
                        dims = slice(self.cuts[step - 1], self.cuts[step])
                        scores = scores + self.doubles[i, dims] @ columns[dims, alive]
                    room = self.rest[step][i] * rest[step][alive]
                    if len(alive) > k:
                        reached = max(reached, np.partition(scores - room, len(alive) - k)[len(alive) - k])
                    keep = scores + room >= reached - 0.5  # scores are whole numbers
                    alive, scores = alive[keep], scores[keep]
                if len(alive):
                    self._keep(i, ids[alive], scores)

    def found(self) -> pa.RecordBatch:
        query = np.repeat(self.query_ids, [len(ids) for ids in self.ids])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.scores))], ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of greatest inner product for every query.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers).  A query's own
    id is no candidate of it; fewer candidates than ``k`` are all returned;
    equal scores rank by id.  A shorter vector counts as continued with zeros.
    Scores beyond a long's range become its least or greatest value.  Ids should be unique:
    a repeated one takes a place for each of its rows.
    """
    blocks = lambda n, size: max(1, -(-n // size))
    n_queries, n = blocks(queries.count(), QUERY_BLOCK), candidates.count()
    n_lanes = max(min(blocks(n, FEW), LANES), blocks(n, LANE))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = queries.select(part(n_queries).alias("block"), each(n_lanes).alias("lane"), F.lit(True).alias("asks"), "vec_id", "vector").unionByName(
        candidates.select(each(n_queries).alias("block"), part(n_lanes).alias("lane"), F.lit(False).alias("asks"), "vec_id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked, now = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "lane", "asks")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in pairwise(cuts if len(keys) else []):
                block, lane, asks = keys[start].tolist()
                if (block, lane) != group:
                    if now:
                        yield now.found()
                    group, asked, now = (block, lane), [], None
                if asks:
                    asked.append(batch.slice(start, end - start))
                elif asked:
                    now = now or Search(asked, k)
                    now.add(batch.slice(start, end - start))
        if now:
            yield now.found()

    dealt = both.repartition("block", "lane").sortWithinPartitions("block", "lane", F.desc("asks"))
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
