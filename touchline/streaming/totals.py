"""Daily match and goal totals by kickoff day, from the delivery stream.

Event time is the kickoff.  A delivery counts only if it landed at most
``allowance_hours`` after the end of its kickoff's UTC day; later ones are
dropped.  The rule is decided per row from ``landed_at`` and ``date_unix``,
so the totals do not depend on how deliveries are split into micro-batches.
Per match id only the first counting delivery counts: the earliest, of one
instant that with the most goals.  Each batch adds its best delivery of every
match to a state table partitioned by day, unless an earlier batch had one as
good; the totals take the best of these, wherever batches ended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import SECONDS_PER_DAY, match_date
from touchline.operators.deliveries import first_deliveries, top_per_key
from touchline.sources.sinks import append_new, read_stored
from touchline.streaming.source import match_stream, run_available


def within_allowance(allowance_hours: float = 48.0) -> Column:
    """True when a delivery landed in time to count for its kickoff day."""
    day_end = (F.floor(F.col("date_unix") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    landed = F.unix_micros("landed_at") / F.lit(1_000_000)
    return F.col("date_unix").isNotNull() & (landed <= day_end + F.lit(allowance_hours * 3600))


class CountDeliveries:
    """``foreachBatch`` writer recording each match's first counting delivery of the batch."""

    def __init__(self, state_path: str, allowance_hours: float = 48.0):
        self.state_path = state_path
        self.allowance_hours = allowance_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counting = batch.where(within_allowance(self.allowance_hours)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            firsts = first_deliveries(counting).select(
                F.col("id").alias("match_id"),
                match_date("date_unix").alias("match_date"),
                "landed_at",
                F.col("totalGoalCount").alias("goals"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            state = read_stored(spark, self.state_path)
            if state is not None:
                earlier = state.where(F.col("batch_id") < batch_id).alias("e")
                lowest = F.lit(-1)
                as_good = (F.col("e.landed_at") < F.col("f.landed_at")) | (
                    (F.col("e.landed_at") == F.col("f.landed_at")) & (F.coalesce("e.goals", lowest) >= F.coalesce("f.goals", lowest)))
                firsts = firsts.alias("f").join(earlier, (F.col("e.match_id") == F.col("f.match_id")) & as_good, "left_anti")
            append_new(firsts, self.state_path, ["match_id", "batch_id"], ["match_date"])
        finally:
            counting.unpersist()


def daily_totals(counted: DataFrame) -> DataFrame:
    """Matches and goals (non-null totals, every status) per kickoff day."""
    firsts = top_per_key(counted, "match_id", [F.asc("landed_at"), F.col("goals").desc_nulls_last(), F.asc("match_date")])
    return firsts.groupBy("match_date").agg(
        F.count(F.lit(1)).alias("matches"), F.coalesce(F.sum("goals"), F.lit(0)).alias("goals")
    )


def stream_daily_totals(
    spark: SparkSession,
    source: str,
    state_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    allowance_hours: float = 48.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count everything available under ``source``; return the day totals."""
    stream = match_stream(spark, source, fmt, max_files_per_trigger)
    run_available(stream, CountDeliveries(state_path, allowance_hours), checkpoint)
    counted = read_stored(spark, state_path)
    if counted is None:
        return spark.createDataFrame([], "match_date date, matches bigint, goals bigint")
    return daily_totals(counted)
