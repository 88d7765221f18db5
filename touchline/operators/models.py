"""Learned estimates: missing crowds and match outcome probabilities."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.results import completed, team_match_rows

# -- attendance ------------------------------------------------------------------

#: A mean of few matches leans on the wider one as if that were so many more matches.
LEANING = 2.0


def _leaning(targets: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """``targets`` with ``estimate`` moved towards the training mean of their ``key``, the further the more matches it has."""
    own = train.groupBy(key).agg(F.sum("attendance").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    moved = (F.coalesce("__sum", F.lit(0)) + LEANING * F.col("estimate")) / (F.coalesce("__n", F.lit(0)) + LEANING)
    return targets.join(own, key, "left").withColumn("estimate", moved).drop("__sum", "__n")


def attendance_imputation(matches: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Estimate unknown crowds (NULL or negative attendance).

    Known crowds with ``match_id % holdout_mod == 0`` are held out and
    predicted too, to measure the error.  The estimate starts at the training
    median and moves towards the means of the competition, the home team and
    at last the stadium: crowds are mostly a property of the ground.  Every
    step is a grouped mean joined back on its key.
    """
    known = F.col("attendance").isNotNull() & (F.col("attendance") >= 0)
    held = known & (F.col("match_id") % holdout_mod == 0)
    labelled = matches.withColumn("held_out", held).withColumn("known", known)
    train = labelled.where(F.col("known") & ~F.col("held_out"))
    targets = labelled.where(~F.col("known") | F.col("held_out"))
    # One number: the training median, the estimate of last resort.
    median = train.agg(F.percentile_approx("attendance", 0.5, 10000).cast("double")).first()[0]
    scored = targets.withColumn("estimate", F.lit(float(median or 0.0)))
    for key in ("competition_id", "homeid", "stadium_name"):
        scored = _leaning(scored, train, key)
    return scored.select("match_id", "held_out", F.greatest("estimate", F.lit(0.0)).alias("predicted_attendance"))


# -- outcome forecast ---------------------------------------------------------------

#: Kick-offs before this instant (UTC) train the model; later ones are forecast.
FORECAST_CUTOFF = _dt.datetime(2023, 7, 1, tzinfo=_dt.timezone.utc)

_FEATURES = [
    "home_ppg", "away_ppg", "home_gd", "away_gd", "home_n", "away_n", "home_home_ppg", "away_away_ppg",
]


def prior_form(matches: DataFrame) -> DataFrame:
    """Per match, each side's record over matches kicked off strictly earlier.

    Windows per team range over ``date_unix`` up to one second before the
    kickoff, so a match never sees its own result or any match at the same
    instant.
    """
    rows = team_match_rows(completed(matches).where(F.col("date_unix").isNotNull())).withColumn(
        "gd", F.col("goals_for") - F.col("goals_against")
    )
    before = Window.partitionBy("team_id").orderBy("date_unix").rangeBetween(Window.unboundedPreceding, -1)
    same_side = Window.partitionBy("team_id", "side").orderBy("date_unix").rangeBetween(Window.unboundedPreceding, -1)
    with_form = rows.select(
        "match_id", "side",
        F.count(F.lit(1)).over(before).alias("n"),
        F.sum("points").over(before).alias("pts"),
        F.sum("gd").over(before).alias("gds"),
        F.count(F.lit(1)).over(same_side).alias("side_n"),
        F.sum("points").over(same_side).alias("side_pts"),
    )

    def per_game(total, count, prior):
        # Shrink towards a neutral prior with two pseudo-matches.
        return (F.coalesce(F.col(total), F.lit(0)) + F.lit(2 * prior)) / (F.col(count) + F.lit(2))

    feats = with_form.select(
        "match_id", "side", "n",
        per_game("pts", "n", 1.35).alias("ppg"),
        per_game("gds", "n", 0.0).alias("gdpg"),
        per_game("side_pts", "side_n", 1.35).alias("side_ppg"),
    )
    home = F.col("side") == "home"
    return feats.groupBy("match_id").agg(
        F.max(F.when(home, F.col("ppg"))).alias("home_ppg"),
        F.max(F.when(~home, F.col("ppg"))).alias("away_ppg"),
        F.max(F.when(home, F.col("gdpg"))).alias("home_gd"),
        F.max(F.when(~home, F.col("gdpg"))).alias("away_gd"),
        F.max(F.when(home, F.log1p("n"))).alias("home_n"),
        F.max(F.when(~home, F.log1p("n"))).alias("away_n"),
        F.max(F.when(home, F.col("side_ppg"))).alias("home_home_ppg"),
        F.max(F.when(~home, F.col("side_ppg"))).alias("away_away_ppg"),
    )


def match_outcome_forecast(matches: DataFrame, cutoff: _dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Home win, draw and away win probabilities for matches from ``cutoff`` on.

    A multinomial logistic regression (Spark MLlib) is trained on earlier
    matches, with features from :func:`prior_form` only.
    """
    cut = int(cutoff.timestamp())
    done = completed(matches).where(F.col("date_unix").isNotNull())
    outcome = (
        F.when(F.col("homegoalcount") > F.col("awaygoalcount"), 0)
        .when(F.col("homegoalcount") == F.col("awaygoalcount"), 1)
        .otherwise(2)
        .cast("double")
    )
    labelled = done.select("match_id", "date_unix", outcome.alias("label")).join(prior_form(matches), "match_id")
    data = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(labelled.fillna(0.0, _FEATURES))
    train = data.where(F.col("date_unix") < cut)
    test = data.where(F.col("date_unix") >= cut)
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.001).fit(train)
    probs = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        "match_id",
        probs[0].alias("p_home"),
        probs[1].alias("p_draw"),
        probs[2].alias("p_away"),
    )
