"""Match-result analytics over the ``matches`` table.

Most of these look at a match once per side.  :func:`team_match_rows` turns
each match into a home row and an away row with ``inline`` -- a generator
inside the scan stage, no shuffle -- and the reports then aggregate with
partial (map-side) aggregation, so a competition or team holding a large
share of the matches is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import calendar_parts, kickoff_timestamp
from touchline.operators.ranking import top_k


def completed(matches: DataFrame) -> DataFrame:
    """Matches with status exactly ``complete`` and both goal counts known."""
    return matches.where(
        (F.col("status") == "complete")
        & F.col("homegoalcount").isNotNull()
        & F.col("awaygoalcount").isNotNull()
    )


def _points(goals_for: Column, goals_against: Column) -> Column:
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)


def team_match_rows(matches: DataFrame) -> DataFrame:
    """One row per (match, side): the team's view of the result."""
    with_xg = "team_a_xg" in matches.columns

    def side(name, team, opponent, gf, ga, xf, xa):
        return F.struct(
            F.col(team).alias("team_id"),
            F.col(opponent).alias("opponent_id"),
            F.lit(name).alias("side"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            *([F.col(xf).alias("xg_for"), F.col(xa).alias("xg_against")] if with_xg else []),
        )

    sides = F.array(
        side("home", "homeid", "awayid", "homegoalcount", "awaygoalcount", "team_a_xg", "team_b_xg"),
        side("away", "awayid", "homeid", "awaygoalcount", "homegoalcount", "team_b_xg", "team_a_xg"),
    )
    rows = matches.select("match_id", "competition_id", "date_unix", F.inline(sides))
    return rows.withColumn("points", _points(F.col("goals_for"), F.col("goals_against")).cast("int"))


def _record_aggs() -> list[Column]:
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return [
        F.count(F.lit(1)).alias("played"),
        F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"),
    ]


def team_performance(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team: played, won, drawn, lost, goals and xG for and against."""
    per_team = team_match_rows(completed(matches)).groupBy("team_id").agg(
        *_record_aggs(), F.sum("xg_for").alias("xg_for"), F.sum("xg_against").alias("xg_against")
    )
    names = teams.select("team_id", "name")
    return per_team.join(names, "team_id", "left").select(
        "team_id", "name", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        "xg_for", "xg_against",
    )


def league_standings(matches: DataFrame) -> DataFrame:
    """League table per competition with a strict rank.

    Rank: points, goal difference, goals for (all descending), team id.
    """
    table = team_match_rows(completed(matches)).groupBy("competition_id", "team_id").agg(
        *_record_aggs(), F.sum("points").cast("bigint").alias("points")
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("competition_id").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id")
    )
    return table.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "competition_id", "team_id", "rank", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met (self-matches ignored)."""
    done = completed(matches).where(F.col("homeid") != F.col("awayid"))
    lo = F.least("homeid", "awayid")
    hi = F.greatest("homeid", "awayid")
    lo_is_home = F.col("homeid") == lo
    lo_goals = F.when(lo_is_home, F.col("homegoalcount")).otherwise(F.col("awaygoalcount"))
    hi_goals = F.when(lo_is_home, F.col("awaygoalcount")).otherwise(F.col("homegoalcount"))
    pairs = done.select(lo.alias("team_lo"), hi.alias("team_hi"), lo_goals.alias("lg"), hi_goals.alias("hg"))
    return pairs.groupBy("team_lo", "team_hi").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("lg") > F.col("hg")).alias("team_lo_wins"),
        F.count_if(F.col("lg") < F.col("hg")).alias("team_hi_wins"),
        F.count_if(F.col("lg") == F.col("hg")).alias("draws"),
        F.sum("lg").alias("team_lo_goals"),
        F.sum("hg").alias("team_hi_goals"),
    )


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Per team: matches played and matches without conceding."""
    per_team = team_match_rows(completed(matches)).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
    )
    return per_team.withColumn("clean_sheet_share", F.col("clean_sheets") / F.col("played"))


def xg_performance(matches: DataFrame) -> DataFrame:
    """Per team: goals against expected goals, over matches with recorded xG.

    Both xG values 0 means xG was not recorded for the match.
    """
    recorded = completed(matches).where(
        F.col("team_a_xg").isNotNull()
        & F.col("team_b_xg").isNotNull()
        & ~((F.col("team_a_xg") == 0) & (F.col("team_b_xg") == 0))
    )
    per_team = team_match_rows(recorded).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("xg_for").alias("xg_for"),
    )
    return per_team.withColumn("goals_minus_xg", F.col("goals_for") - F.col("xg_for"))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per competition: home wins, draws, away wins and goals at home and away."""
    hg, ag = F.col("homegoalcount"), F.col("awaygoalcount")
    per = completed(matches).groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"),
        F.count_if(hg < ag).alias("away_wins"),
        F.sum(hg).alias("home_goals"),
        F.sum(ag).alias("away_goals"),
    )
    return per.withColumn("home_win_share", F.col("home_wins") / F.col("matches"))


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest winning margins (ties: more goals, then lower id)."""
    done = completed(matches).withColumn(
        "margin", F.abs(F.col("homegoalcount") - F.col("awaygoalcount"))
    )
    order = [F.desc("margin"), F.col("totalgoalcount").desc_nulls_last(), F.asc("match_id")]
    return top_k(done, order, k).select(
        "rank", "match_id", "home_name", "away_name", "homegoalcount", "awaygoalcount", "margin"
    )


def team_form(matches: DataFrame, window: int = 5) -> DataFrame:
    """Each team's points over its last ``window`` matches, at every match."""
    rows = team_match_rows(completed(matches).where(F.col("date_unix").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("date_unix", "match_id").rowsBetween(-(window - 1), 0)
    return rows.select(
        "team_id", "match_id", "date_unix", "points",
        F.sum("points").over(w).cast("int").alias("form_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("form_matches"),
    )


def cumulative_points(matches: DataFrame) -> DataFrame:
    """Running points and goal difference of each team within each competition."""
    rows = team_match_rows(completed(matches).where(F.col("date_unix").isNotNull()))
    order = Window.partitionBy("competition_id", "team_id").orderBy("date_unix", "match_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "competition_id", "team_id", "match_id", "date_unix",
        F.row_number().over(order).cast("int").alias("matchday"),
        F.sum(F.col("points").cast("bigint")).over(running).alias("points_total"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(running).alias("goal_difference_total"),
    )


def high_scoring_matches(matches: DataFrame, min_goals: int = 3) -> DataFrame:
    """Matches with at least ``min_goals`` goals (a NULL total never qualifies)."""
    return matches.where(F.col("totalgoalcount") >= F.lit(min_goals)).select(
        "match_id", "home_name", "away_name", "homegoalcount", "awaygoalcount", "totalgoalcount"
    )


def matches_on(matches: DataFrame, day) -> DataFrame:
    """Matches kicking off in ``[day 00:00, next day 00:00)`` UTC.

    The bounds are epoch-second literals, so the filter reaches the Parquet
    scan as a pushed-down range on ``date_unix``; the equivalent
    ``match_date`` equality prunes day folders of a stored, partitioned
    ``matches`` table.
    """
    import datetime as _dt

    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    start = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    end = start + 86400
    in_day = (F.col("date_unix") >= start) & (F.col("date_unix") < end)
    return matches.where(in_day & (F.col("match_date") == F.lit(day))).select(
        "match_id", "date_unix", "home_name", "away_name", "status"
    )


def match_details(matches: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Teams, score, stadium and UTC kickoff of every match with a kickoff.

    With a ``time`` table this is the inner join on ``date_unix``.  Without
    one the kickoff is computed in place: ``time`` holds exactly one row per
    non-null kickoff of the same matches, so the result is the same and no
    shuffle is needed.
    """
    cols = ["match_id", "home_name", "homegoalcount", "awaygoalcount", "away_name", "stadium_name"]
    if time is not None:
        return matches.join(time.select("date_unix", "ko_ts"), "date_unix").select(*cols, "ko_ts", "date_unix")
    return matches.where(F.col("date_unix").isNotNull()).select(
        *cols, kickoff_timestamp("date_unix").alias("ko_ts"), "date_unix"
    )


def list_matches(details: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`match_details` by kickoff, then match id."""
    return top_k(details, [F.asc("date_unix"), F.asc("match_id")], n).select(
        "rank", "match_id", "home_name", "homegoalcount", "awaygoalcount", "away_name",
        "stadium_name", "ko_ts",
    )


def kickoff_slot_counts(matches: DataFrame) -> DataFrame:
    """Matches per UTC (weekday, hour) of kickoff, Sunday = 1."""
    parts = calendar_parts(kickoff_timestamp("date_unix"))
    return (
        matches.where(F.col("date_unix").isNotNull())
        .select(parts["weekday"].alias("weekday"), parts["hour"].alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def stadium_attendance(matches: DataFrame) -> DataFrame:
    """Per stadium: matches with a known crowd, the mean and the largest."""
    known = matches.where(F.col("attendance").isNotNull() & (F.col("attendance") >= 0))
    return known.groupBy("stadium_name").agg(
        F.count(F.lit(1)).alias("matches_with_attendance"),
        F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"),
    )
