"""Choosing one delivery per match from the landed documents.

A match can land several times: exact repeats, and later deliveries that
correct it.  The *current* delivery is the latest by ``landed_at`` (ties to
the greatest ``totalGoalCount``); the *first* delivery is the earliest.

Both are a top-1 per ``id`` window.  Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after, so each task
ships at most one row per id and per input partition: a match landed many
times costs no more shuffle than one landed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__delivery_rank"


def top_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a list of sort columns)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


#: Content columns that settle deliveries still tied on landing time and
#: goal total, so that reruns always choose the same row.
TIE_BREAK = [
    "homeGoalCount", "awayGoalCount", "date_unix", "status", "attendance", "team_a_xg",
    "team_b_xg", "homeID", "awayID", "competition_id", "home_name", "away_name",
    "stadium_name", "stadium_location",
]


def _tie_break(match_docs: DataFrame):
    there = set(match_docs.columns)
    lists = [c for c in ("team_a_goal_details", "team_b_goal_details") if c in there]
    listed = [F.size(F.coalesce(F.col(c), F.array())).desc() for c in lists] + ([F.xxhash64(*lists).desc()] if lists else [])
    return [F.col(c).desc_nulls_last() for c in TIE_BREAK if c in there] + listed


def latest_first(match_docs: DataFrame) -> list:
    """The order of a match's deliveries that puts the current one first."""
    return [F.col("landed_at").desc_nulls_last(), F.col("totalGoalCount").desc_nulls_last(), *_tie_break(match_docs)]


def current_deliveries(match_docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per match id: the latest delivery, ties to the most goals.

    With ``columns`` only these, the id and the two columns that decide are read
    and shuffled.  Deliveries that are still tied go by the columns at hand, so
    reports on different columns may choose different ones of them.
    """
    if columns is not None:
        match_docs = match_docs.select(*dict.fromkeys(["id", "landed_at", "totalGoalCount", *columns]))
    return top_per_key(match_docs, "id", latest_first(match_docs))


def first_deliveries(match_docs: DataFrame) -> DataFrame:
    """One row per match id: the earliest delivery, ties to the most goals.

    Deliveries with a ``content_hash`` that are still tied go by it, so that
    the choice can be repeated from the hash alone.
    """
    ties = [F.desc("content_hash")] if "content_hash" in match_docs.columns else _tie_break(match_docs)
    return top_per_key(
        match_docs,
        "id",
        [F.col("landed_at").asc_nulls_last(), F.col("totalGoalCount").desc_nulls_last(), *ties],
    )
