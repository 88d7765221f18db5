"""League standings kept current from the delivery stream.

Every micro-batch adds its latest delivery of each match (by ``landed_at``,
ties to the most goals and then the content tie-break) to the stored state.
Standings count the latest of these, so a correction takes the place of the
earlier result instead of adding to it, in whatever batches both came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.deliveries import latest_first
from touchline.operators.results import league_standings
from touchline.operators.star import matches_dim
from touchline.schemas import MATCH_DOC
from touchline.sources.sinks import add_versions, best_versions
from touchline.streaming.source import match_stream, run_available


class UpsertLatest:
    """``foreachBatch`` writer keeping the latest delivery of every match."""

    def __init__(self, state_path: str):
        self.state_path = state_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(*[f.name for f in MATCH_DOC.fields])
        add_versions(docs, self.state_path, "id", latest_first(docs))


def stream_standings(
    spark: SparkSession,
    source: str,
    state_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply everything available under ``source``; return the standings."""
    stream = match_stream(spark, source, fmt, max_files_per_trigger)
    run_available(stream, UpsertLatest(state_path), checkpoint)
    none = spark.createDataFrame([], MATCH_DOC)
    latest = best_versions(spark, state_path, "id", latest_first(none))
    return league_standings(matches_dim(none if latest is None else latest))
