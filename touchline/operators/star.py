"""The star schema: ``matches``, ``time`` and ``goals`` from match documents,
``teams`` and ``players`` from their records.

Column names follow the data dictionary (lower case).  Sentinels such as an
attendance of -1, an assist of -1 or a height of "0" are kept in the stored
tables; analytics decide how to treat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import (
    calendar_parts,
    digits_to_int,
    goal_clock_minute,
    goal_clock_stoppage,
    kickoff_timestamp,
    match_date,
)
from touchline.operators.deliveries import top_per_key
from touchline.schemas import (
    GOALS_COLUMNS,
    MATCHES_COLUMNS,
    PLAYERS_COLUMNS,
    TEAMS_COLUMNS,
    TIME_COLUMNS,
)

#: Largest number of goals one match may hold; goal ids reserve three digits.
MAX_GOALS_PER_MATCH = 999


#: Columns of ``matches`` by the field of a match document that they come from.
MATCH_FIELDS = {"id": "match_id", "homeID": "homeid", "homeGoalCount": "homegoalcount", "awayID": "awayid",
                "awayGoalCount": "awaygoalcount", "totalGoalCount": "totalgoalcount"}


def matches_dim(deliveries: DataFrame) -> DataFrame:
    """The ``matches`` table: one row per delivery, every status kept.

    Reports that read only some fields get only the columns made from them.
    """
    named = deliveries.withColumnsRenamed(MATCH_FIELDS)
    if "date_unix" in named.columns:
        named = named.withColumn("match_date", match_date("date_unix"))
    return named.select(*(c for c in MATCHES_COLUMNS if c in named.columns))


def _tag_side(goals: Column, side: str, side_rank: int) -> Column:
    """Each goal of one side with its sort key: the parsed clock, the side and
    its list position.  A goal with an unparsable clock sorts last."""
    empty = F.array().cast("array<struct<player_id:bigint,assist_player_id:bigint,time:string,extra:string>>")

    def tag(g: Column, i: Column) -> Column:
        minute = goal_clock_minute(g["time"])
        return F.struct(
            minute.isNull().alias("no_clock"),
            minute.alias("minute"),
            goal_clock_stoppage(g["time"]).alias("stoppage"),
            F.lit(side_rank).alias("side_rank"),
            i.alias("pos"),
            F.lit(side).alias("side"),
            g["player_id"].alias("player_id"),
            g["assist_player_id"].alias("assist_player_id"),
            g["extra"].alias("extra"),
            g["time"].alias("time"),
        )

    listed = F.coalesce(
        goals.cast("array<struct<player_id:bigint,assist_player_id:bigint,time:string,extra:string>>"),
        empty,
    )
    return F.transform(listed, tag)


def ordered_goals(home_goals="team_a_goal_details", away_goals="team_b_goal_details") -> Column:
    """Both goal lists of a match as one array in clock order.

    Order: minute, stoppage, home before away, list position; goals with an
    unparsable clock last.  Sorting inside the row needs no shuffle: a
    match's goals always travel together.
    """
    home = F.col(home_goals) if isinstance(home_goals, str) else home_goals
    away = F.col(away_goals) if isinstance(away_goals, str) else away_goals
    return F.array_sort(F.concat(_tag_side(home, "home", 0), _tag_side(away, "away", 1)))


def goals_fact(deliveries: DataFrame) -> DataFrame:
    """The ``goals`` table: one row per element of either goal list.

    ``goal_id = match_id * 1000 + n`` with ``n`` the goal's 1-based place in
    :func:`ordered_goals`; a match with more than 999 goals fails the job.
    """
    exploded = deliveries.select(
        F.col("id").alias("match_id"),
        "competition_id",
        F.col("homeID").alias("homeid"),
        F.col("awayID").alias("awayid"),
        "date_unix",
        F.posexplode(ordered_goals()).alias("idx", "g"),
    )
    n = F.col("idx") + 1
    goal_id = F.when(
        n > MAX_GOALS_PER_MATCH,
        F.raise_error(F.lit(f"a match holds more than {MAX_GOALS_PER_MATCH} goals")).cast("bigint"),
    ).otherwise(F.col("match_id") * 1000 + n)
    return exploded.select(
        goal_id.alias("goal_id"),
        "match_id",
        "competition_id",
        "homeid",
        "awayid",
        "date_unix",
        F.col("g.player_id").alias("player_id"),
        F.col("g.assist_player_id").alias("assist_player_id"),
        F.col("g.extra").alias("extra"),
        F.col("g.time").alias("time"),
        F.col("g.side").alias("side"),
        F.col("g.minute").alias("minute"),
        F.col("g.stoppage").alias("stoppage"),
        match_date("date_unix").alias("match_date"),
    ).select(*GOALS_COLUMNS)


def time_rows(date_unix: DataFrame) -> DataFrame:
    """Calendar columns for a DataFrame holding a ``date_unix`` column."""
    ko = kickoff_timestamp("date_unix")
    with_ts = date_unix.select("date_unix", ko.alias("ko_ts"))
    parts = calendar_parts("ko_ts")
    return with_ts.select(
        "date_unix", "ko_ts", *[c.alias(n) for n, c in parts.items()],
        match_date("date_unix").alias("match_date"),
    ).select(*TIME_COLUMNS)


def time_dim(deliveries: DataFrame) -> DataFrame:
    """The ``time`` table: one calendar row per distinct non-null kickoff."""
    kickoffs = deliveries.select("date_unix").where(F.col("date_unix").isNotNull()).distinct()
    return time_rows(kickoffs)


def teams_dim(team_docs: DataFrame) -> DataFrame:
    """The ``teams`` table: one row per team id.

    Of several records for an id the greatest by (name, english_name,
    country, continent, founded) is kept, text compared by code point with
    NULLs lowest, so the result never depends on row order.
    """
    order = [F.col(c).desc_nulls_last() for c in ("name", "english_name", "country", "continent", "founded")]
    kept = top_per_key(team_docs, "id", order)
    return kept.select(
        F.col("id").alias("team_id"),
        "name",
        "english_name",
        "country",
        "continent",
        digits_to_int("founded").alias("founded"),
    ).select(*TEAMS_COLUMNS)


#: Recency order of a player's per-season records, most recent first.
PLAYER_RECENCY = ["last_match_timestamp", "ending_year", "competition_id", "club_team_id", "age"]
#: Record fields that settle records tied on recency, so reruns agree.
PLAYER_TIE_BREAK = ["known_as", "first_name", "last_name", "position", "nationality", "height", "weight"]


def latest_player_records(player_docs: DataFrame) -> DataFrame:
    """Each player's most recent record (greatest recency tuple, NULLs lowest)."""
    order = PLAYER_RECENCY + PLAYER_TIE_BREAK
    return top_per_key(player_docs, "id", [F.col(c).desc_nulls_last() for c in order])


def player_rows(records: DataFrame) -> DataFrame:
    """Convert chosen player records to ``players`` table columns."""
    return records.select(
        F.col("id").alias("player_id"),
        "first_name",
        "last_name",
        "age",
        "club_team_id",
        digits_to_int("height").alias("height"),
        digits_to_int("weight").alias("weight"),
        "position",
        "nationality",
        "known_as",
    ).select(*PLAYERS_COLUMNS)


def players_dim(player_docs: DataFrame) -> DataFrame:
    """The ``players`` table: one row per player id, from the latest record."""
    return player_rows(latest_player_records(player_docs))
