"""Merging batches of player records into a stored players table.

The table keeps the most recent record of every player in each batch (raw
fields, so that they can be compared), and a reader takes the most recent of
these.  Taking a maximum is associative and commutative, so any split of the
records into batches, merged in any order, ends with the same players as one
full load -- and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.star import PLAYER_RECENCY, PLAYER_TIE_BREAK, player_rows
from touchline.schemas import PLAYER_DOC
from touchline.sources.sinks import add_versions, best_versions


def _recency_order():
    return [F.col(c).desc_nulls_last() for c in PLAYER_RECENCY + PLAYER_TIE_BREAK]


def merge_player_batch(batch_docs: DataFrame, state_path: str) -> None:
    """Merge one batch of player records into the stored table at ``state_path``."""
    add_versions(batch_docs.select(*[f.name for f in PLAYER_DOC.fields]), state_path, "id", _recency_order())


def stored_players(spark: SparkSession, state_path: str) -> DataFrame:
    """The ``players`` table from the stored records."""
    latest = best_versions(spark, state_path, "id", _recency_order())
    return player_rows(spark.createDataFrame([], PLAYER_DOC) if latest is None else latest)
