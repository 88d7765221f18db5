"""Column expressions used across the loaders and queries."""

from touchline.functions.columns import (
    batch_date,
    calendar_parts,
    digits_to_int,
    fixture_label,
    goal_clock_minute,
    goal_clock_stoppage,
    goal_kind,
    is_own_goal,
    kickoff_timestamp,
    match_date,
    scoreline,
    strip_whitespace,
)

__all__ = [
    "batch_date", "calendar_parts", "digits_to_int", "fixture_label",
    "goal_clock_minute", "goal_clock_stoppage", "goal_kind", "is_own_goal",
    "kickoff_timestamp", "match_date", "scoreline", "strip_whitespace",
]
