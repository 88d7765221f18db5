"""Jobs without a SQL statement, checked against plain-Python versions."""

import collections
import json
import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from touchline.operators import ratings
from touchline.plans import jobs
from touchline.sources import feeds

from tests.conftest import data_dir

CURRENT_SQL = """
SELECT * FROM read_parquet('{d}/match_docs.parquet')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
  homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST,
  status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST,
  team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST,
  competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST,
  stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
  len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
"""


def current(scale):
    return duckdb.sql(CURRENT_SQL.format(d=data_dir(scale)))


def sequential_elo(games):
    """``(team, match): (kickoff, number, rating)`` of updates made one by one."""
    rating, played, history = collections.defaultdict(lambda: 1500.0), collections.Counter(), {}
    for m, h, a, hg, ag, at in sorted(games, key=lambda g: (g[5], g[0])):
        if h != a:
            gain = 20 * ((1.0 if hg > ag else 0.5 if hg == ag else 0.0) - 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400)))
            for team, change in ((h, gain), (a, -gain)):
                rating[team] += change
                played[team] += 1
                history[team, m] = at, played[team], rating[team]
    return history


def assert_rated(spark, games):
    matches = spark.createDataFrame(
        [(*g, "complete") for g in games],
        "match_id bigint, homeid bigint, awayid bigint, homegoalcount bigint, awaygoalcount bigint, date_unix bigint, status string",
    )
    want = sequential_elo(games)
    got = {(r.team_id, r.match_id): (r.date_unix, r.match_number, r.rating) for r in ratings.rating_history(matches).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row == (*want[key][:2], pytest.approx(want[key][2], abs=1e-7))
    last = {}
    for (team, _), (_, n, rating) in sorted(got.items(), key=lambda x: x[1][1]):
        last[team] = rating, n
    assert {r.team_id: (r.rating, r.matches) for r in ratings.elo_ratings(matches).collect()} == last


def test_ratings_match_sequential_updates(spark):
    # Made-up fixtures: five teams, repeated pairings, a shared kickoff and a self-match.
    assert_rated(spark, [
        (1, 1, 2, 2, 1, 100), (2, 3, 4, 0, 0, 100), (3, 1, 3, 0, 3, 200), (4, 2, 4, 1, 1, 200),
        (5, 4, 1, 2, 0, 300), (6, 5, 5, 1, 0, 300), (7, 2, 3, 4, 2, 400), (8, 5, 1, 1, 1, 400),
        (9, 1, 2, 0, 1, 500), (10, 3, 5, 2, 2, 500),
    ])
    assert_rated(spark, [])


def test_ratings_through_one_long_chain_of_matches(spark):
    # Made up: four teams play 400 matches, every one of which depends on the one before.
    assert_rated(spark, [(i, i % 4, (i + 1) % 4, i * 7 % 5, i * 3 % 4, i // 2) for i in range(400)])


def test_ratings_of_landed_matches(spark, settled_dir):
    folder = settled_dir("odd")
    games = [g for g in duckdb.sql(f"""
        SELECT id, homeID, awayID, homeGoalCount, awayGoalCount, date_unix FROM (SELECT * FROM '{folder}/match_docs.parquet'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST) = 1) WHERE status = 'complete'""").fetchall() if None not in g]
    want = sequential_elo(games)
    got = jobs.team_rating_history(spark, folder).collect()
    assert {(r.team_id, r.match_id): (r.date_unix, r.match_number, round(r.rating, 5)) for r in got} == {k: (*v[:2], round(v[2], 5)) for k, v in want.items()}


def test_ratings_write_little_for_each_match(spark):
    # Made up: a hundred teams play 5,000 matches.
    matches = spark.range(5000).selectExpr(
        "id AS match_id", "id % 100 AS homeid", "(id + 1 + id DIV 100) % 100 AS awayid", "id * 7 % 5 AS homegoalcount", "id * 3 % 4 AS awaygoalcount", "id DIV 50 AS date_unix", "'complete' AS status")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    assert ratings.rating_history(matches).count() == 2 * matches.where("homeid <> awayid").count()
    assert size() - before < 250 * 5000


def test_components_match_union_find(spark):
    scale = "odd"
    got = {r.team_id: r.component_id for r in jobs.team_components(spark, data_dir(scale)).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, a in current(scale).select("homeID, awayID").fetchall():
        for t in (h, a):
            if t is not None:
                parent.setdefault(t, t)
        if h is not None and a is not None:
            rh, ra = find(h), find(a)
            if rh != ra:
                parent[max(rh, ra)] = min(rh, ra)
    groups = collections.defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: min(members) for members in groups.values() for t in members}
    assert got == want


def test_forecast_beats_base_rates(spark):
    scale = "sf0.01"
    preds = {r.match_id: r for r in jobs.match_outcome_forecast(spark, data_dir(scale)).collect()}
    done = current(scale).filter(
        "status = 'complete' AND homeGoalCount IS NOT NULL AND awayGoalCount IS NOT NULL AND date_unix IS NOT NULL"
    ).select("id, date_unix, homeGoalCount, awayGoalCount").fetchall()
    cut = 1688169600
    outcome = lambda h, a: 0 if h > a else 1 if h == a else 2
    train = collections.Counter(outcome(h, a) for _, d, h, a in done if d < cut)
    base = [train[i] / sum(train.values()) for i in range(3)]
    test = [(m, outcome(h, a)) for m, d, h, a in done if d >= cut]
    assert set(preds) == {m for m, _ in test}
    model_loss = base_loss = 0.0
    for m, y in test:
        p = preds[m]
        probs = [p.p_home, p.p_draw, p.p_away]
        assert all(0 <= x <= 1 for x in probs) and sum(probs) == pytest.approx(1, abs=1e-6)
        model_loss -= math.log(max(probs[y], 1e-15))
        base_loss -= math.log(base[y])
    assert model_loss < base_loss


def test_attendance_estimates_beat_the_median(spark):
    scale = "sf0.01"
    got = {r.match_id: r for r in jobs.attendance_imputation(spark, data_dir(scale)).collect()}
    rows = current(scale).select("id, attendance").fetchall()
    known = {m: a for m, a in rows if a is not None and a >= 0}
    held = {m: a for m, a in known.items() if m % 10 == 0}
    train = sorted(a for m, a in known.items() if m % 10 != 0)
    median = train[len(train) // 2]
    assert set(got) == {m for m, a in rows if m not in known or m in held}
    assert all(r.predicted_attendance >= 0 and r.held_out == (r.match_id in held) for r in got.values())
    model = sum(abs(got[m].predicted_attendance - a) for m, a in held.items())
    assert model < sum(abs(median - a) for a in held.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_unwrap_and_rejects_partition_the_fetches(spark, scale):
    pages = duckdb.sql(f"SELECT fetch_id, status_code, body FROM read_parquet('{data_dir(scale)}/feed_pages.parquet')").fetchall()
    want_rows, want_rejects = {}, {}
    for fid, code, body in pages:
        doc = None
        try:
            doc = json.loads(body) if body else None
        except ValueError:
            doc = None
        if code != 200:
            want_rejects[fid] = "http_status"
        elif body is None or not body.strip():
            want_rejects[fid] = "empty"
        elif not isinstance(doc, dict) or not isinstance(doc.get("data"), (list, dict)):
            want_rejects[fid] = "malformed"
        elif doc.get("success") is False:
            want_rejects[fid] = "api_error"
        else:
            data = doc["data"] if isinstance(doc["data"], list) else [doc["data"]]
            for i, rec in enumerate(data):
                want_rows[(fid, i)] = (rec, doc.get("pager"))
    rejects = {r.fetch_id: r.reason for r in jobs.feed_rejects(spark, data_dir(scale)).collect()}
    assert rejects == want_rejects
    got = jobs.feed_unwrap(spark, data_dir(scale)).collect()
    assert len(got) == len(want_rows)
    for r in got:
        rec, pager = want_rows[(r.fetch_id, r.record_index)]
        assert json.loads(r.record) == rec
        assert (json.loads(r.pager) if r.pager is not None else None) == pager


def test_unwrap_keeps_text_and_nulls(spark):
    # Made-up response bodies for the test.
    rows = [
        (1, "team", "team_id=1", 200, '{"success": true, "data": {"id": 1, "name": "Ştefan Ørsted", "x": null}}'),
        (2, "team", "team_id=2", 200, '{"success": true, "data": []}'),
        (3, "team", "team_id=3", 200, '{"success": "false", "data": [1]}'),
        (4, "team", "team_id=4", 200, '{"success": true, "data": [1, 2'),
    ]
    df = spark.createDataFrame(rows, "fetch_id bigint, endpoint string, request string, status_code int, body string")
    df = df.withColumn("fetched_at", F.current_timestamp())
    got = feeds.unwrap_responses(df).orderBy("fetch_id", "record_index").collect()
    assert [(r.fetch_id, json.loads(r.record)) for r in got] == [
        (1, {"id": 1, "name": "Ştefan Ørsted", "x": None}), (3, 1),
    ]
    assert "Ştefan Ørsted" in got[0].record
    assert {r.fetch_id: r.reason for r in feeds.feed_rejects(df).collect()} == {4: "malformed"}
