"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as Parquet (``match_docs.parquet``,
``player_docs.parquet``...).  Every job reads the whole landed tables; jobs
that store tables write them under a fresh folder in the session's shared
checkpoint location and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import goals as goal_ops
from touchline.operators import graph as graph_ops
from touchline.operators import leagues as league_ops
from touchline.operators import models as model_ops
from touchline.operators import quality as quality_ops
from touchline.operators import ratings as rating_ops
from touchline.operators import requests as request_ops
from touchline.operators import results as result_ops
from touchline.operators import scouting as scouting_ops
from touchline.operators import star
from touchline.operators import strength as strength_ops
from touchline.operators.deliveries import current_deliveries
from touchline.plans import loads, merge
from touchline.plans.workspace import new_run_dir
from touchline.schemas import FEED_RECORD, MATCHES_COLUMNS, SEASON_ROW
from touchline.sources import feeds
from touchline.sources.readers import read_table, scan_id_list, table_path
from touchline.streaming.ingest import IngestLayout, ingest_matches
from touchline.streaming.replace import replace_days
from touchline.streaming.standings import stream_standings
from touchline.streaming.totals import stream_daily_totals
from touchline.sources.sinks import read_csv, read_json_lines, write_csv, write_json_lines


logger = logging.getLogger(__name__)


GOAL_LISTS = ("team_a_goal_details", "team_b_goal_details")
#: What most reports on results need of a match document.
RESULT = ("competition_id", "homeID", "awayID", "homeGoalCount", "awayGoalCount", "date_unix", "status")


class Landed:
    """The landed tables under ``data_dir`` and the star tables built from them.

    Each property builds a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def current(self) -> DataFrame:
        return current_deliveries(self.table("match_docs"))

    def reading(self, *columns: str) -> DataFrame:
        """The current deliveries with no other columns than these and those that every delivery needs."""
        return current_deliveries(self.table("match_docs"), list(columns))

    @property
    def matches(self) -> DataFrame:
        return star.matches_dim(self.current)

    def matches_with(self, *columns: str) -> DataFrame:
        """``matches`` with no other columns than those made from these columns of the match documents."""
        return star.matches_dim(self.reading(*columns))

    @property
    def results(self) -> DataFrame:
        return self.matches_with(*RESULT)

    @property
    def goals(self) -> DataFrame:
        return star.goals_fact(self.reading("competition_id", "homeID", "awayID", "date_unix", *GOAL_LISTS))

    @property
    def time(self) -> DataFrame:
        return star.time_dim(self.reading("date_unix"))

    @property
    def players(self) -> DataFrame:
        return star.players_dim(self.table("player_docs"))

    @property
    def teams(self) -> DataFrame:
        return star.teams_dim(self.table("team_docs"))

    @property
    def unwrapped(self) -> DataFrame:
        return feeds.unwrap_responses(self.table("feed_pages"))


# -- star tables -----------------------------------------------------------

def match_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed match documents into ``matches``, ``time`` and ``goals``
    (partitioned by ``match_date``) and return the stored ``matches``."""
    layout = loads.StarLayout(new_run_dir(spark, "star"))
    loads.load_matches(Landed(spark, data_dir).table("match_docs"), layout)
    return spark.read.parquet(layout.path("matches")).select(*MATCHES_COLUMNS)


def goals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goals fact table of the current deliveries."""
    return Landed(spark, data_dir).goals


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension: one calendar row per distinct kickoff."""
    return Landed(spark, data_dir).time


def files_to_named_goals(spark: SparkSession, landing: dict[str, str]) -> DataFrame:
    """Load landed JSON files of matches, teams and players (see :func:`loads.load_files`)
    into a new star schema and list every goal with its teams and players named.

    Records that can't be read are logged by file and stay in the run's ``staging/rejects``.
    """
    root = new_run_dir(spark, "landed-files")
    layout = loads.StarLayout(f"{root}/star")
    rejects = loads.load_files(spark, landing, layout, f"{root}/staging")
    for table, n in rejects.groupBy("table").count().collect():
        logger.warning("%d unreadable records of %s are listed in %s/staging/rejects", n, table, root)
    goals, teams, players = (spark.read.parquet(layout.path(t)) for t in ("goals", "teams", "players"))
    return scouting_ops.goals_with_names(goals, teams, players)


def team_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store ``teams``; return the stored table."""
    layout = loads.StarLayout(new_run_dir(spark, "teams"))
    loads.load_teams(Landed(spark, data_dir).table("team_docs"), layout)
    return spark.read.parquet(layout.path("teams"))


def player_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store ``players``; return the stored table."""
    layout = loads.StarLayout(new_run_dir(spark, "players"))
    loads.load_players(Landed(spark, data_dir).table("player_docs"), layout)
    return spark.read.parquet(layout.path("players"))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, register the star tables and report every check.

    Returns the report; a failed check is reported, not raised, so the report
    can be inspected (``loads.nightly_run(strict=True)`` raises).
    """
    landed = Landed(spark, data_dir)
    root = new_run_dir(spark, "nightly")
    return loads.nightly_run(
        spark,
        landed.table("match_docs"),
        landed.table("team_docs"),
        landed.table("player_docs"),
        landed.table("quality_checks"),
        loads.StarLayout(f"{root}/star"),
        f"{root}/check_report",
        strict=False,
    )


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and register the five star tables, then count each by name in SQL."""
    landed = Landed(spark, data_dir)
    layout = loads.StarLayout(new_run_dir(spark, "catalog"))
    loads.load_matches(landed.table("match_docs"), layout)
    loads.load_teams(landed.table("team_docs"), layout)
    loads.load_players(landed.table("player_docs"), layout)
    loads.register_tables(spark, layout)
    counts = [
        spark.sql(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM `{t}`")
        for t in loads.STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and dangling references across the star tables.

    Each table is built once, and its keys are kept for all checks.
    """
    landed = Landed(spark, data_dir)
    docs = landed.reading("competition_id", "homeID", "awayID", "date_unix", *GOAL_LISTS).checkpoint()
    keys = lambda table, *columns: table.select(*columns).checkpoint()
    return quality_ops.key_integrity_report(
        keys(star.matches_dim(docs), "match_id", "homeid", "awayid", "date_unix"),
        keys(star.goals_fact(docs), "goal_id", "match_id", "player_id", "assist_player_id"),
        keys(star.time_dim(docs), "date_unix"), keys(landed.teams, "team_id"), keys(landed.players, "player_id", "club_team_id"),
    )


# -- feeds -----------------------------------------------------------------

def feed_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap usable archived responses into records, landed as JSON Lines."""
    out = f"{new_run_dir(spark, 'feed-records')}/records"
    write_json_lines(Landed(spark, data_dir).unwrapped, out)
    return read_json_lines(spark, out, FEED_RECORD)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived response that cannot be used, with its reason."""
    return feeds.feed_rejects(Landed(spark, data_dir).table("feed_pages"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and JSON types that each endpoint delivers, and since when."""
    return feeds.field_profile(Landed(spark, data_dir).table("feed_pages"))


def league_season_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the league list into seasons and export it as CSV."""
    out = f"{new_run_dir(spark, 'league-seasons')}/seasons_csv"
    write_csv(league_ops.league_seasons(Landed(spark, data_dir).table("league_list")), out)
    return read_csv(spark, out, SEASON_ROW)


def league_matches_high_scoring(spark: SparkSession, data_dir: str, min_goals: int = 3) -> DataFrame:
    """League-feed matches with at least ``min_goals`` goals, with labels."""
    return league_ops.league_matches_high_scoring(Landed(spark, data_dir).unwrapped, min_goals)


def day_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids announced by each archived day summary, and whether each landed."""
    landed = Landed(spark, data_dir)
    summaries = landed.unwrapped.where(F.col("endpoint") == "todays-matches")
    announced = summaries.select(
        F.to_date(F.try_to_timestamp(feeds.request_param(F.col("request"), "date"), F.lit("yyyy-MM-dd"))).alias("day"),
        F.get_json_object("record", "$.id").try_cast("bigint").alias("match_id"),
    ).where(F.col("match_id").isNotNull()).distinct()
    landed_ids = landed.table("match_docs").select(F.col("id").alias("match_id")).distinct()
    found = landed_ids.withColumn("landed", F.lit(True))
    return announced.join(found, "match_id", "left").select(
        "day", "match_id", F.coalesce("landed", F.lit(False)).alias("landed")
    )


def competition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league-list season: matches, completed matches and average goals."""
    landed = Landed(spark, data_dir)
    return league_ops.competition_summary(landed.table("league_list"), landed.matches_with("competition_id", "status"))


# -- match reports -----------------------------------------------------------

def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, score, stadium and UTC kickoff of every match with a kickoff."""
    return result_ops.match_details(Landed(spark, data_dir).matches_with("home_name", "homeGoalCount", "awayGoalCount", "away_name", "stadium_name", "date_unix")).drop("date_unix")


def list_matches(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` matches by kickoff."""
    return result_ops.list_matches(result_ops.match_details(Landed(spark, data_dir).matches_with("home_name", "homeGoalCount", "awayGoalCount", "away_name", "stadium_name", "date_unix")), n)


def high_scoring_matches(spark: SparkSession, data_dir: str, min_goals: int = 3) -> DataFrame:
    """Matches with at least ``min_goals`` goals."""
    return result_ops.high_scoring_matches(Landed(spark, data_dir).matches_with("home_name", "away_name", "homeGoalCount", "awayGoalCount"), min_goals)


def matches_on_day(spark: SparkSession, data_dir: str, day: _dt.date | str = "2023-03-04") -> DataFrame:
    """Matches kicking off on one UTC day."""
    return result_ops.matches_on(Landed(spark, data_dir).matches_with("date_unix", "home_name", "away_name", "status"), day)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.home_advantage(Landed(spark, data_dir).results)


def team_form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.team_form(Landed(spark, data_dir).results, 5)


def cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.cumulative_points(Landed(spark, data_dir).results)


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return result_ops.team_performance(landed.matches_with(*RESULT, "team_a_xg", "team_b_xg"), landed.teams)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.league_standings(Landed(spark, data_dir).results)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.head_to_head(Landed(spark, data_dir).results)


def clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.clean_sheets(Landed(spark, data_dir).results)


def xg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.xg_performance(Landed(spark, data_dir).matches_with(*RESULT, "team_a_xg", "team_b_xg"))


def stadium_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.stadium_attendance(Landed(spark, data_dir).matches_with("stadium_name", "attendance"))


def biggest_wins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return result_ops.biggest_wins(Landed(spark, data_dir).matches_with("home_name", "away_name", "homeGoalCount", "awayGoalCount", "status"), k)


def kickoff_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_ops.kickoff_slot_counts(Landed(spark, data_dir).matches_with("date_unix"))


def missing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality_ops.missing_teams(landed.matches_with("homeID", "awayID"), landed.table("team_docs"))


def match_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_ops.match_consistency_check(Landed(spark, data_dir).reading("homeGoalCount", "awayGoalCount", "date_unix", "status", *GOAL_LISTS))


def daily_batch_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every daily batch as it stood at the morning deadline, and whether it passed.

    The whole report is written first; with ``strict`` a day that did not pass then ends the run with :class:`loads.ChecksFailed`.
    """
    report = f"{new_run_dir(spark, 'batch-audit')}/report"
    quality_ops.daily_batch_audit(Landed(spark, data_dir).table("match_docs")).write.parquet(report)
    stored = spark.read.parquet(report)
    if strict and not stored.where("not passed").isEmpty():
        raise loads.ChecksFailed(f"daily batches failed; report at {report}")
    return stored


def fetch_plan(spark: SparkSession, data_dir: str, team_watchlist: str, player_watchlist: str, quota: int = request_ops.QUOTA) -> DataFrame:
    """The next API requests: announced matches that never landed, and teams and players without a record.

    The watch lists are CSV files with a header row (``teamID`` and ``player_id``).
    """
    landed = Landed(spark, data_dir)
    matches = day_match_ids(spark, data_dir).where("not landed").select(F.col("match_id").alias("id"))
    gaps = quality_ops.watchlist_gaps(
        scan_id_list(spark, team_watchlist, "teamID"), scan_id_list(spark, player_watchlist, "player_id"),
        landed.table("team_docs"), landed.table("player_docs"))
    teams = gaps.where("entity = 'team'").select("id").unionByName(missing_teams(spark, data_dir).select(F.col("team_id").alias("id")))
    players = gaps.where("entity = 'player'").select("id").unionByName(unknown_scorers(spark, data_dir).select(F.col("player_id").alias("id")))
    return request_ops.fetch_plan(matches, teams, players, quota)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_ops.delivery_changes(Landed(spark, data_dir).table("match_docs"))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_ops.late_delivery_report(Landed(spark, data_dir).table("match_docs"))


# -- goal reports ------------------------------------------------------------

def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.goal_timeline(Landed(spark, data_dir).reading(*GOAL_LISTS))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.comeback_wins(Landed(spark, data_dir).reading("homeID", "awayID", "status", *GOAL_LISTS))


def first_goal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.first_goal_outcomes(Landed(spark, data_dir).reading("status", *GOAL_LISTS))


def goal_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.goal_kind_mix(Landed(spark, data_dir).goals)


def goals_by_minute_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.goals_by_minute_band(Landed(spark, data_dir).goals)


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.approx_distinct_scorers(Landed(spark, data_dir).goals)


def goal_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_ops.goal_minute_quantiles(Landed(spark, data_dir).goals)


# -- scouting ------------------------------------------------------------------

def top_scorers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` player names with most goals: the flagship scouting query."""
    landed = Landed(spark, data_dir)
    return scouting_ops.top_scorers(landed.goals, landed.players, k)


def goals_per_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.goals_per_scorer(landed.goals, landed.players)


def goals_with_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.goals_with_scorers(landed.goals, landed.players)


def goal_involvement(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.goal_involvement(landed.goals, landed.players, k)


def points_won_by_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.points_won_by_scorers(landed.reading("status", *GOAL_LISTS), landed.players)


def season_scorer_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.season_scorer_leaders(landed.goals, landed.players, k)


def assist_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.assist_leaders(landed.goals, landed.players, k)


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.hat_tricks(landed.goals, landed.players)


def scorer_assist_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return scouting_ops.scorer_assist_pairs(Landed(spark, data_dir).goals, k)


def position_goal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.position_goal_share(landed.goals, landed.players)


def nationality_goal_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.nationality_goal_leaders(landed.goals, landed.players)


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scouting_ops.namesake_report(Landed(spark, data_dir).players)


def unknown_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return scouting_ops.unknown_scorers(landed.goals, landed.table("player_docs"))


def club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scouting_ops.club_history(Landed(spark, data_dir).table("player_docs"))


# -- watch lists -----------------------------------------------------------------

def watchlist_team_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality_ops.watchlist_team_documents(landed.table("team_watchlist"), landed.table("team_docs"))


def watchlist_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality_ops.watchlist_player_documents(landed.table("player_watchlist"), landed.table("player_docs"))


def watchlist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality_ops.watchlist_gaps(
        landed.table("team_watchlist"), landed.table("player_watchlist"),
        landed.table("team_docs"), landed.table("player_docs"),
    )


# -- streaming -------------------------------------------------------------------

def match_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed match documents as a restartable stream; return the
    stored ``matches`` (each match from its first delivery)."""
    layout = IngestLayout(new_run_dir(spark, "ingest"))
    ingest_matches(spark, table_path(data_dir, "match_docs"), layout)
    return spark.read.parquet(layout.star.path("matches")).select(*MATCHES_COLUMNS)


def day_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a stream, then replace every day touched by a corrected
    match with the latest deliveries; return the resulting ``matches``."""
    layout = IngestLayout(new_run_dir(spark, "replace"))
    ingest_matches(spark, table_path(data_dir, "match_docs"), layout)
    replace_days(spark, Landed(spark, data_dir).table("match_docs"), layout.star, layout.held_back)
    return spark.read.parquet(layout.star.path("matches")).select(*MATCHES_COLUMNS)


def daily_goal_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily match and goal totals from the delivery stream, with a two-day
    lateness allowance after each kickoff day."""
    root = new_run_dir(spark, "daily-totals")
    return stream_daily_totals(
        spark, table_path(data_dir, "match_docs"), f"{root}/counted", f"{root}/_checkpoint"
    )


def standings_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """League standings kept current from the delivery stream by upserting
    each match's latest result."""
    root = new_run_dir(spark, "standings")
    return stream_standings(
        spark, table_path(data_dir, "match_docs"), f"{root}/latest", f"{root}/_checkpoint"
    )


# -- merges, graphs and models ---------------------------------------------------------

def player_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the player records season by season (one batch per ending year,
    newest first) into a stored players table; return the final table."""
    docs = Landed(spark, data_dir).table("player_docs")
    state_path = f"{new_run_dir(spark, 'player-merge')}/players"
    years = [r["ending_year"] for r in docs.select("ending_year").distinct().collect()]
    for year in sorted(years, key=lambda y: (y is None, -(y or 0))):
        batch = docs.where(F.col("ending_year").isNull() if year is None else F.col("ending_year") == year)
        merge.merge_player_batch(batch, state_path)
    return merge.stored_players(spark, state_path)


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of teams linked by chains of matches."""
    return graph_ops.team_components(Landed(spark, data_dir).matches_with("homeID", "awayID"))


def team_attack_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence strength of every team, adjusted for its opponents."""
    return strength_ops.team_attack_defence(Landed(spark, data_dir).results)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo rating of every team after its last completed match."""
    return rating_ops.elo_ratings(Landed(spark, data_dir).results)


def team_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo rating of each team after every match, for charts of strength over time."""
    return rating_ops.rating_history(Landed(spark, data_dir).results)


def attendance_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated crowds for matches with unknown (and held-out) attendance."""
    return model_ops.attendance_imputation(Landed(spark, data_dir).matches_with("attendance", "stadium_name", "homeID", "competition_id"))


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome probabilities for recent matches from pre-kickoff form."""
    return model_ops.match_outcome_forecast(Landed(spark, data_dir).results)
