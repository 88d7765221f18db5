"""Top-k reports with a dense 1..k rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    only its own best ``k`` rows, so no full sort or shuffle of the input
    happens.  The numbering window then sees at most ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with its rows numbered 1, 2, ... over the whole table in the given order.

    Every task sorts one range of the rows.  Only the number of rows in each
    range is brought together, to tell where its numbers start.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # The identifier counts a task's rows in its lower 33 bits.  Ranges are drawn by sampling, so they are kept before they are counted.
    placed = ranges.withColumn("__id", F.monotonically_increasing_id()).withColumn("__range", F.shiftright("__id", 33)).checkpoint()
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = F.coalesce(F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("__range", before.alias("__before"))
    place = F.col("__id").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), "__range").withColumn(name, F.col("__before") + place + 1).drop("__id", "__range", "__before")
