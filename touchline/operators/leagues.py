"""League list and league-feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchline.functions.columns import fixture_label, scoreline
from touchline.operators.deliveries import top_per_key
from touchline.sources.feeds import records_of

#: Fields of a league-matches record that the report reads.
LEAGUE_MATCH = StructType(
    [
        StructField("id", LongType()),
        StructField("home_name", StringType()),
        StructField("away_name", StringType()),
        StructField("homeGoalCount", LongType()),
        StructField("awayGoalCount", LongType()),
        StructField("totalGoalCount", LongType()),
    ]
)


def league_seasons(leagues: DataFrame) -> DataFrame:
    """One row per season of each league; the league's own country wins."""
    return leagues.select(
        "name", "country", "league_name", F.explode("season").alias("s")
    ).select(
        F.col("s.id").alias("season_id"),
        F.col("s.year").alias("year"),
        "name",
        "country",
        "league_name",
    )


def league_matches_high_scoring(unwrapped: DataFrame, min_goals: int = 3) -> DataFrame:
    """Matches of league-match feeds with at least ``min_goals`` goals, labelled."""
    recs = records_of(unwrapped, "league-matches", LEAGUE_MATCH)
    r = F.col("r")
    return recs.where(r["totalGoalCount"] >= F.lit(min_goals)).select(
        "fetch_id",
        r["id"].alias("match_id"),
        fixture_label(r["home_name"], r["away_name"]).alias("fixture"),
        scoreline(r["home_name"], r["homeGoalCount"], r["awayGoalCount"], r["away_name"]).alias("scoreline"),
        r["homeGoalCount"].alias("home_goals"),
        r["awayGoalCount"].alias("away_goals"),
        r["totalGoalCount"].alias("total_goals"),
    )


def competition_summary(leagues: DataFrame, matches: DataFrame) -> DataFrame:
    """Per season of the league list: matches, completed matches, goals.

    A season id listed by several leagues takes the first league by name,
    then country.
    """
    seasons = top_per_key(
        league_seasons(leagues), "season_id",
        [F.asc("name"), F.asc("country"), F.asc("league_name"), F.asc("year")],
    ).where(F.col("season_id").isNotNull())
    done = F.col("status") == "complete"
    per = matches.groupBy(F.col("competition_id").alias("season_id")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(done).alias("complete_matches"),
        F.sum(F.when(done, F.col("totalgoalcount"))).alias("goals"),
    )
    joined = seasons.join(per, "season_id", "left")
    return joined.select(
        "season_id", "name", "year",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.coalesce("complete_matches", F.lit(0)).alias("complete_matches"),
        F.coalesce("goals", F.lit(0)).alias("goals"),
        F.when(F.col("complete_matches") > 0, F.coalesce("goals", F.lit(0)) / F.col("complete_matches")).alias("avg_goals"),
    )
