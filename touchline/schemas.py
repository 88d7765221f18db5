"""Explicit schemas for every landed input.

Inputs are read with these schemas instead of inferring them: inference costs
an extra pass over the data and gives unstable types (a day on which one side
never scores infers its goal list as ``array<string>``).  Fields that are not
listed here are ignored by the readers.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


#: One goal in a side's goal list.
GOAL = StructType(
    _fields(
        ("player_id", LongType()),
        ("assist_player_id", LongType()),
        ("time", StringType()),
        ("extra", StringType()),
    )
)

#: The match document fields the loaders use (as landed; ``landed_at`` is
#: added by the landing process).
MATCH_DOC = StructType(
    _fields(
        ("id", LongType()),
        ("homeID", LongType()),
        ("awayID", LongType()),
        ("competition_id", LongType()),
        ("home_name", StringType()),
        ("away_name", StringType()),
        ("homeGoalCount", LongType()),
        ("awayGoalCount", LongType()),
        ("totalGoalCount", LongType()),
        ("date_unix", LongType()),
        ("status", StringType()),
        ("stadium_name", StringType()),
        ("stadium_location", StringType()),
        ("attendance", LongType()),
        ("team_a_xg", DoubleType()),
        ("team_b_xg", DoubleType()),
        ("team_a_goal_details", ArrayType(GOAL, True)),
        ("team_b_goal_details", ArrayType(GOAL, True)),
        ("landed_at", TimestampType()),
    )
)

#: Content columns of a match document: everything but the landing time.
MATCH_CONTENT_COLUMNS = [f.name for f in MATCH_DOC.fields if f.name != "landed_at"]

#: One player record per competition season.
PLAYER_DOC = StructType(
    _fields(
        ("id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("known_as", StringType()),
        ("position", StringType()),
        ("nationality", StringType()),
        ("age", LongType()),
        ("club_team_id", LongType()),
        ("height", StringType()),
        ("weight", StringType()),
        ("last_match_timestamp", LongType()),
        ("ending_year", LongType()),
        ("competition_id", LongType()),
    )
)

#: One team record.  ``founded`` is text so either JSON type reads.
TEAM_DOC = StructType(
    _fields(
        ("id", LongType()),
        ("name", StringType()),
        ("english_name", StringType()),
        ("country", StringType()),
        ("continent", StringType()),
        ("founded", StringType()),
    )
)

#: An archived API response.
FEED_PAGE = StructType(
    _fields(
        ("fetch_id", LongType()),
        ("endpoint", StringType()),
        ("request", StringType()),
        ("fetched_at", TimestampType()),
        ("status_code", IntegerType()),
        ("body", StringType()),
    )
)

#: A season inside a league-list entry.
SEASON = StructType(
    _fields(("id", LongType()), ("year", StringType()), ("country", StringType()))
)

#: One league-list entry with its seasons.
LEAGUE = StructType(
    _fields(
        ("name", StringType()),
        ("country", StringType()),
        ("league_name", StringType()),
        ("season", ArrayType(SEASON, True)),
    )
)

#: A configured row-count check.
QUALITY_CHECK = StructType(
    _fields(
        ("check_sql", StringType()),
        ("db", StringType()),
        ("expected_result", LongType()),
    )
)

TEAM_WATCHLIST = StructType(_fields(("teamID", LongType())))
PLAYER_WATCHLIST = StructType(_fields(("player_id", LongType())))

#: Stored ``matches`` table, as the star loads write it.
MATCHES_COLUMNS = [
    "match_id", "homeid", "home_name", "homegoalcount", "awayid", "away_name",
    "awaygoalcount", "competition_id", "date_unix", "totalgoalcount",
    "stadium_location", "stadium_name", "attendance", "team_a_xg", "team_b_xg",
    "status", "match_date",
]

GOALS_COLUMNS = [
    "goal_id", "match_id", "competition_id", "homeid", "awayid", "date_unix",
    "player_id", "assist_player_id", "extra", "time", "side", "minute",
    "stoppage", "match_date",
]

TIME_COLUMNS = [
    "date_unix", "ko_ts", "hour", "day", "week", "month", "year", "weekday",
    "match_date",
]

TEAMS_COLUMNS = ["team_id", "name", "english_name", "country", "continent", "founded"]

PLAYERS_COLUMNS = [
    "player_id", "first_name", "last_name", "age", "club_team_id", "height",
    "weight", "position", "nationality", "known_as",
]

#: A record unwrapped from an archived response, as landed in JSON Lines.
FEED_RECORD = StructType(
    _fields(
        ("fetch_id", LongType()),
        ("endpoint", StringType()),
        ("request", StringType()),
        ("fetched_at", TimestampType()),
        ("record_index", IntegerType()),
        ("record", StringType()),
        ("pager", StringType()),
    )
)

#: One season row of the flattened league list.
SEASON_ROW = StructType(
    _fields(
        ("season_id", LongType()),
        ("year", StringType()),
        ("name", StringType()),
        ("country", StringType()),
        ("league_name", StringType()),
    )
)
