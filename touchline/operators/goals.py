"""Goal analytics.

Reports that need a match's goals *in order* (running score, first goal,
comebacks) work on the goal lists of each match document with array
functions: :func:`touchline.operators.star.ordered_goals` sorts the two lists
inside the row, so no shuffle or window is needed.  Reports over all goals
aggregate the ``goals`` table with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import goal_kind
from touchline.operators.star import ordered_goals


def _count_side(goals: Column, upto: Column, side: str) -> Column:
    """Goals of ``side`` among the first ``upto`` elements of ``goals``."""
    return F.size(F.filter(F.slice(goals, 1, upto), lambda g: g["side"] == side))


def _running_diffs(goals: Column) -> Column:
    """Home minus away score after each goal, in order."""
    return F.transform(
        goals, lambda g, i: _count_side(goals, i + 1, "home") - _count_side(goals, i + 1, "away")
    )


def goal_timeline(deliveries: DataFrame) -> DataFrame:
    """Every goal in clock order with the running score after it.

    Ordering and ``goal_id`` are those of the ``goals`` table; own goals
    count for the side whose list holds them.
    """
    ordered = deliveries.select(F.col("id").alias("match_id"), ordered_goals().alias("goals"))
    exploded = ordered.select("match_id", "goals", F.posexplode("goals").alias("idx", "g"))
    upto = F.col("idx") + 1
    return exploded.select(
        "match_id",
        (F.col("match_id") * 1000 + upto).alias("goal_id"),
        upto.cast("int").alias("seq"),
        F.col("g.time").alias("time"),
        F.col("g.side").alias("side"),
        _count_side(F.col("goals"), upto, "home").cast("int").alias("home_score"),
        _count_side(F.col("goals"), upto, "away").cast("int").alias("away_score"),
    )


def comeback_wins(deliveries: DataFrame) -> DataFrame:
    """Completed matches won by a side that trailed after some goal."""
    done = deliveries.where(F.col("status") == "complete").select(
        F.col("id").alias("match_id"), "homeID", "awayID", ordered_goals().alias("goals")
    )
    diffs = done.select("match_id", "homeID", "awayID", _running_diffs(F.col("goals")).alias("d"))
    final = F.try_element_at(F.col("d"), F.lit(-1))
    scored = diffs.where(F.size("d") > 0).select(
        "match_id", "homeID", "awayID", final.alias("final"),
        F.array_min("d").alias("lowest"), F.array_max("d").alias("highest"),
    )
    winners = scored.where(F.col("final") != 0).select(
        "match_id",
        F.when(F.col("final") > 0, F.lit("home")).otherwise(F.lit("away")).alias("winner_side"),
        F.when(F.col("final") > 0, F.col("homeID")).otherwise(F.col("awayID")).alias("winner_team_id"),
        F.when(F.col("final") > 0, -F.col("lowest")).otherwise(F.col("highest")).cast("int").alias("max_deficit"),
    )
    return winners.where(F.col("max_deficit") > 0)


def first_goal_outcomes(deliveries: DataFrame) -> DataFrame:
    """How often the side scoring first wins, draws or loses.

    The result comes from the lengths of the two goal lists.
    """
    done = deliveries.where(F.col("status") == "complete").select(
        ordered_goals().alias("goals"),
        F.size(F.coalesce("team_a_goal_details", F.array())).alias("home_n"),
        F.size(F.coalesce("team_b_goal_details", F.array())).alias("away_n"),
    )
    firsts = done.where(F.size("goals") > 0).select(
        F.col("goals")[0]["side"].alias("first_side"),
        F.when(F.col("goals")[0]["side"] == "home", F.col("home_n") - F.col("away_n"))
        .otherwise(F.col("away_n") - F.col("home_n"))
        .alias("lead"),
    )
    return firsts.groupBy("first_side").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("lead") > 0).alias("won"),
        F.count_if(F.col("lead") == 0).alias("drawn"),
        F.count_if(F.col("lead") < 0).alias("lost"),
    )


def goal_kind_mix(goals: DataFrame) -> DataFrame:
    """Per competition: goals split into regular, penalty, own goal and other."""
    kind = goal_kind("extra")
    return goals.select("competition_id", kind.alias("kind")).groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.col("kind") == "regular").alias("regular"),
        F.count_if(F.col("kind") == "penalty").alias("penalty"),
        F.count_if(F.col("kind") == "own_goal").alias("own_goal"),
        F.count_if(F.col("kind") == "other").alias("other"),
    )


#: Fifteen-minute bands of the match clock; stoppage goals go with their
#: minute, so 45+ is in 31-45 and 90+ in 76-90.
MINUTE_BANDS = [
    (1, 15, "01-15"),
    (16, 30, "16-30"),
    (31, 45, "31-45"),
    (46, 60, "46-60"),
    (61, 75, "61-75"),
    (76, 90, "76-90"),
]


def minute_band(minute: Column) -> Column:
    band = F.when(minute.isNull() | (minute < 1), F.lit("unknown"))
    for lo, hi, label in MINUTE_BANDS:
        band = band.when(minute.between(lo, hi), F.lit(label))
    return band.otherwise(F.lit("91+"))


def goals_by_minute_band(goals: DataFrame) -> DataFrame:
    """Goals per fifteen-minute band and their share of all goals."""
    per_band = goals.select(minute_band(F.col("minute")).alias("band")).groupBy("band").agg(
        F.count(F.lit(1)).alias("goals")
    )
    # At most eight rows reach this window.
    total = F.sum("goals").over(Window.partitionBy(F.lit(0)))
    return per_band.withColumn("share", F.col("goals") / total)


def approx_distinct_scorers(goals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per competition: goals with a known scorer and a HyperLogLog++ estimate
    of distinct scorers (relative standard deviation ``rsd``).

    Each group keeps a fixed-size sketch, so a competition with a huge share
    of the goals costs no more memory than a small one.
    """
    return goals.where(F.col("player_id").isNotNull()).groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.approx_count_distinct("player_id", rsd).alias("distinct_scorers"),
    )


def goal_minute_quantiles(goals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per competition: approximate median and 90th percentile goal minute.

    ``percentile_approx`` keeps a bounded quantile summary per group; its
    rank error is at most ``n / accuracy``.
    """
    timed = goals.where(F.col("minute").isNotNull())
    agg = timed.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.percentile_approx("minute", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "competition_id", "goals",
        F.col("q")[0].cast("int").alias("median_minute"),
        F.col("q")[1].cast("int").alias("p90_minute"),
    )
