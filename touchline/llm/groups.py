"""Links between rows of one group, found in blocks, and the classes that links make."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import stored

#: Members of a block.  Larger groups are dealt into blocks, and every two blocks are compared apart.
BLOCK = 512


def in_blocks(members: DataFrame, group: str, size: str) -> DataFrame:
    """``members`` with a ``pair`` column, so that any two rows of a ``group`` of ``size`` rows share one (group, pair).

    A group of up to ``BLOCK`` rows has one pair.  Larger ones repeat their
    rows once for each block, and no task gets more than two blocks of them.
    """
    blocks = F.ceil(F.col(size) / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    return members.withColumn("own", own).withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From rows sorted by ``keys``: tables of whole groups, and where each group starts and the last one ends."""
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1])

    for batch in batches:
        if batch.num_rows:
            rest.append(batch)
            same = all(rest[0].column(k)[0].as_py() == batch.column(k)[-1].as_py() for k in keys)
            if not same:
                table = pa.Table.from_batches(rest)
                first = starts(table)
                yield table.slice(0, first[-1]), first
                rest = table.slice(first[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.concatenate([starts(table), [table.num_rows]])


def first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the rows 0 to n - 1 the first row that the links ``a``-``b`` connect it with, however indirectly."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def classes(edges: DataFrame, label: str) -> DataFrame:
    """``id, class_id`` for every id in ``edges`` (``a, b``): the smallest id that it is linked with, however indirectly.

    Every round takes the smallest label among neighbours and then that
    label's own label, so the rounds grow with the logarithm of a chain's length.
    """
    both = stored(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct(), f"{label}-links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("class_id")), label)
    while True:
        offered = both.join(labels, both["a"] == labels["id"]).select(F.col("b").alias("id"), "class_id")
        least = labels.unionByName(offered).groupBy("id").agg(F.min("class_id").alias("near"))
        above = labels.select(F.col("id").alias("near"), F.col("class_id").alias("far"))
        after = stored(least.join(above, "near", "left").join(labels, "id").select("id", F.least("near", "far").alias("class_id"), (F.least("near", "far") != F.col("class_id")).alias("moved")), label)
        moved = after.where("moved").limit(1).count()
        labels = after.drop("moved")
        if not moved:
            return labels
