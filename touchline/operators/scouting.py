"""Scouting reports joining goals to players.

Goals are aggregated per player id *before* any join, so the join sees one
row per player, not one per goal; a prolific (or placeholder) scorer id that
holds a large share of the goals is reduced by partial aggregation first.
Top-k reports attach names after the limit, joining at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import is_own_goal
from touchline.operators.ranking import top_k


def _names_for(ids: DataFrame, players: DataFrame) -> DataFrame:
    """``ids`` left-joined to ``players.known_as``.

    ``ids`` is a small, size-bounded result (a top-k), so it is broadcast
    into an inner join that streams over ``players``; the outer join that
    keeps unknown ids then runs on at most ``k`` rows per side.
    """
    found = players.select("player_id", "known_as").join(
        F.broadcast(ids.select("player_id")), "player_id"
    )
    return ids.join(found, "player_id", "left")


def scorer_counts(goals: DataFrame) -> DataFrame:
    """Goals per scorer id (every goal, every kind)."""
    return goals.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("goals")
    )


def goals_per_scorer(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Goals per player name; namesakes merge, unknown scorers drop out."""
    per_player = scorer_counts(goals).join(players.select("player_id", "known_as"), "player_id")
    return per_player.groupBy(F.col("known_as").alias("name")).agg(
        F.sum("goals").alias("goals_scored")
    )


def top_scorers(goals: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with most goals (ties by name, NULL name last)."""
    per_name = goals_per_scorer(goals, players)
    order = [F.desc("goals_scored"), F.col("name").asc_nulls_last()]
    return top_k(per_name, order, k).select("rank", "name", "goals_scored")


def goals_with_scorers(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Each goal with its scorer's record; goals by unknown players drop out."""
    return goals.join(
        players.select("player_id", "known_as", "position", "nationality"), "player_id"
    ).select(
        "goal_id", "match_id", "player_id", "minute", "stoppage", "side",
        "known_as", "position", "nationality",
    )


def goals_with_names(goals: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Every goal with the names of its teams, scorer and assister; a name is null where no record exists."""
    named = goals
    for column, key, records, name, label in (
        ("homeid", "team_id", teams, "name", "home_team"), ("awayid", "team_id", teams, "name", "away_team"),
        ("player_id", "player_id", players, "known_as", "scorer"), ("assist_player_id", "player_id", players, "known_as", "assister"),
    ):
        named = named.join(records.select(F.col(key).alias(column), F.col(name).alias(label)), column, "left")
    return named.select("goal_id", "match_id", "date_unix", "home_team", "away_team", "scorer", "assister")


def credited_goals(goals: DataFrame) -> DataFrame:
    """Goals that credit a scorer: everything but own goals."""
    return goals.where(~is_own_goal("extra"))


def points_won_by_scorers(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """``player_id, known_as, goals, points_won``: what each scorer's goals were worth in completed matches.

    A player's goals win a side the points that it would not have without them:
    3 for a win, 1 for a draw.  Own goals credit nobody but stay in the score.
    Everything is decided inside the match row, so only one row for each scorer of a match is shuffled.
    """
    home, away = (F.coalesce(c, F.array().cast("array<struct<player_id:bigint,extra:string>>")) for c in ("home", "away"))

    def points(own: Column, other: Column) -> Column:
        return F.when(own > other, 3).when(own == other, 1).otherwise(0)

    def side(own: Column, other: Column) -> Column:
        credited = F.filter(own, lambda g: ~is_own_goal(g["extra"]) & g["player_id"].isNotNull())
        scorers = F.transform(credited, lambda g: g["player_id"])

        def won(player: Column) -> Column:
            goals = F.size(F.filter(scorers, lambda p: p == player))
            return F.struct(player.alias("player_id"), goals.alias("goals"), (points(F.size(own), F.size(other)) - points(F.size(own) - goals, F.size(other))).alias("points"))

        return F.transform(F.array_distinct(scorers), won)

    fields = "array<struct<player_id:bigint,extra:string>>"
    lists = [F.transform(c, lambda g: F.struct(g["player_id"].alias("player_id"), g["extra"].alias("extra"))).cast(fields).alias(n)
             for c, n in (("team_a_goal_details", "home"), ("team_b_goal_details", "away"))]
    scored = deliveries.where(F.col("status") == "complete").select(*lists).select(F.inline(F.concat(side(home, away), side(away, home))))
    totals = scored.groupBy("player_id").agg(F.sum("goals").alias("goals"), F.sum("points").alias("points_won"))
    return totals.join(players.select("player_id", "known_as"), "player_id", "left").select("player_id", "known_as", "goals", "points_won")


def season_scorer_leaders(goals: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """``competition_id, rank, name, goals_scored``: the ``k`` names with most goals in every competition season.

    Counts as :func:`top_scorers` does, but within the season.  Every task keeps only its ``k`` best names of a season before they are shuffled.
    """
    per_player = goals.where(F.col("player_id").isNotNull()).groupBy("competition_id", "player_id").agg(F.count(F.lit(1)).alias("goals"))
    per_name = per_player.join(players.select("player_id", "known_as"), "player_id").groupBy("competition_id", F.col("known_as").alias("name")).agg(F.sum("goals").alias("goals_scored"))
    order = Window.partitionBy("competition_id").orderBy(F.desc("goals_scored"), F.col("name").asc_nulls_last())
    return per_name.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("competition_id", "rank", "name", "goals_scored")


def _has_assist(col: Column) -> Column:
    return col.isNotNull() & (col != -1)


def involvement_counts(goals: DataFrame) -> DataFrame:
    """Goals and assists per player id; own goals credit nobody."""
    credited = credited_goals(goals)
    credits = F.array(
        F.struct(F.col("player_id").alias("pid"), F.lit(1).alias("g"), F.lit(0).alias("a")),
        F.struct(
            F.when(_has_assist(F.col("assist_player_id")), F.col("assist_player_id")).alias("pid"),
            F.lit(0).alias("g"),
            F.lit(1).alias("a"),
        ),
    )
    rows = credited.select(F.inline(credits)).where(F.col("pid").isNotNull())
    return rows.groupBy(F.col("pid").alias("player_id")).agg(
        F.sum("g").cast("bigint").alias("goals"), F.sum("a").cast("bigint").alias("assists")
    )


def goal_involvement(goals: DataFrame, players: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` players by goals plus assists (ties: goals, then id)."""
    counts = involvement_counts(goals).withColumn("involvement", F.col("goals") + F.col("assists"))
    order = [F.desc("involvement"), F.desc("goals"), F.asc("player_id")]
    best = top_k(counts, order, k)
    return _names_for(best, players).select(
        "rank", "player_id", "known_as", "goals", "assists", "involvement"
    ).orderBy("rank")


def assist_leaders(goals: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` assist providers (ties by id)."""
    assists = credited_goals(goals).where(_has_assist(F.col("assist_player_id"))).groupBy(
        F.col("assist_player_id").alias("player_id")
    ).agg(F.count(F.lit(1)).alias("assists"))
    best = top_k(assists, [F.desc("assists"), F.asc("player_id")], k)
    return _names_for(best, players).select("rank", "player_id", "known_as", "assists").orderBy("rank")


def hat_tricks(goals: DataFrame, players: DataFrame, min_goals: int = 3) -> DataFrame:
    """Every (match, player) with at least ``min_goals`` credited goals."""
    per = credited_goals(goals).where(F.col("player_id").isNotNull()).groupBy(
        "match_id", "player_id"
    ).agg(F.count(F.lit(1)).alias("goals")).where(F.col("goals") >= min_goals)
    return per.join(players.select("player_id", "known_as"), "player_id", "left").select(
        "match_id", "player_id", "goals", "known_as"
    )


def scorer_assist_pairs(goals: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` assister-to-scorer pairs by goals."""
    pairs = credited_goals(goals).where(
        _has_assist(F.col("assist_player_id")) & F.col("player_id").isNotNull()
    ).groupBy("assist_player_id", "player_id").agg(F.count(F.lit(1)).alias("goals"))
    order = [F.desc("goals"), F.asc("assist_player_id"), F.asc("player_id")]
    return top_k(pairs, order, k).select("rank", "assist_player_id", "player_id", "goals")


def _credited_by_attribute(goals: DataFrame, players: DataFrame, attribute: str) -> DataFrame:
    per_player = credited_goals(goals).where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("goals")
    )
    joined = per_player.join(players.select("player_id", attribute), "player_id")
    return joined.groupBy(attribute).agg(
        F.sum("goals").alias("goals"), F.count(F.lit(1)).alias("scorers")
    )


def position_goal_share(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Credited goals and scorers per position, with the share of goals."""
    per = _credited_by_attribute(goals, players, "position")
    # One row per position (a handful) reaches this window.
    total = F.sum("goals").over(Window.partitionBy(F.lit(0)))
    return per.withColumn("share", F.col("goals") / total).select("position", "goals", "scorers", "share")


def nationality_goal_leaders(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Credited goals and distinct scorers per nationality."""
    return _credited_by_attribute(goals, players, "nationality").select("nationality", "goals", "scorers")


def namesake_report(players: DataFrame) -> DataFrame:
    """Names (exact text) held by two or more player ids."""
    return players.where(F.col("known_as").isNotNull()).groupBy("known_as").agg(
        F.count(F.lit(1)).alias("players"), F.min("player_id").alias("min_player_id")
    ).where(F.col("players") >= 2)


def unknown_scorers(goals: DataFrame, player_docs: DataFrame) -> DataFrame:
    """Scorer and assister ids with no player record, with their counts."""
    refs = goals.select(
        F.inline(
            F.array(
                F.struct(F.col("player_id").alias("pid"), F.lit(1).alias("g"), F.lit(0).alias("a")),
                F.struct(
                    F.when(_has_assist(F.col("assist_player_id")), F.col("assist_player_id")).alias("pid"),
                    F.lit(0).alias("g"),
                    F.lit(1).alias("a"),
                ),
            )
        )
    ).where(F.col("pid").isNotNull())
    counts = refs.groupBy(F.col("pid").alias("player_id")).agg(
        F.sum("g").cast("bigint").alias("goals"), F.sum("a").cast("bigint").alias("assists")
    )
    known = player_docs.select(F.col("id").alias("player_id"))
    return counts.join(known, "player_id", "left_anti")


def club_history(player_docs: DataFrame) -> DataFrame:
    """Each (player, club) pair with its first and last season year."""
    return player_docs.groupBy(
        F.col("id").alias("player_id"), "club_team_id"
    ).agg(
        F.min("ending_year").alias("first_year"),
        F.max("ending_year").alias("last_year"),
        F.count_distinct("competition_id").alias("seasons"),
    )
