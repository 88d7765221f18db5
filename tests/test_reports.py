"""Reports without a SQL statement, against plain Python over the same tables or over rows made up for the test."""

import datetime as dt
import json
from collections import Counter, defaultdict
from urllib.parse import parse_qs

import duckdb
import pytest
from pyspark.sql import functions as F
from touchline.operators.ranking import numbered
from touchline.operators.requests import fetch_plan
from touchline.plans import jobs

from tests.conftest import data_dir


def current(folder):
    return duckdb.sql(f"""SELECT * FROM '{folder}/match_docs.parquet'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST) = 1""").to_arrow_table().to_pylist()


def own_goal(goal):
    return (goal["extra"] or "").strip().upper() == "(OG)"


def players(folder):
    rows = duckdb.sql(f"SELECT * FROM '{folder}/player_docs.parquet'").to_arrow_table().to_pylist()
    order = ("last_match_timestamp", "ending_year", "competition_id", "club_team_id", "age", "known_as")
    low = lambda v: (v is not None, v)
    names = {}
    for r in sorted(rows, key=lambda r: [low(r[c]) for c in order]):
        names[r["id"]] = r["known_as"]
    return names


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_points_won_by_scorers(spark, settled_dir, scale):
    folder = settled_dir(scale)
    goals, won, names = Counter(), Counter(), players(folder)
    points = lambda a, b: 3 if a > b else int(a == b)
    for m in current(folder):
        if m["status"] == "complete":
            lists = [m["team_a_goal_details"] or [], m["team_b_goal_details"] or []]
            for own, other in (lists, lists[::-1]):
                mine = Counter(g["player_id"] for g in own if not own_goal(g) and g["player_id"] is not None)
                for p, n in mine.items():
                    goals[p] += n
                    won[p] += points(len(own), len(other)) - points(len(own) - n, len(other))
    got = {r[0]: tuple(r[1:]) for r in jobs.points_won_by_scorers(spark, folder).collect()}
    assert got == {p: (names.get(p), n, won[p]) for p, n in goals.items()}
    assert all(0 <= w <= 3 * n for _, n, w in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_season_scorer_leaders(spark, settled_dir, scale):
    folder = settled_dir(scale)
    count, names = defaultdict(Counter), players(folder)
    for m in current(folder):
        for g in (m["team_a_goal_details"] or []) + (m["team_b_goal_details"] or []):
            if g["player_id"] in names:
                count[m["competition_id"]][names[g["player_id"]]] += 1
    want = {(c, i + 1, name, n) for c, per in count.items() for i, (name, n) in enumerate(sorted(per.items(), key=lambda x: (-x[1], x[0]))[:5])}
    assert {tuple(r) for r in jobs.season_scorer_leaders(spark, folder).collect()} == want


def feed_records(folder):
    """Every usable archived response with each of its records."""
    for page in duckdb.sql(f"SELECT * FROM '{folder}/feed_pages.parquet' WHERE status_code = 200").to_arrow_table().to_pylist():
        try:
            body = json.loads(page["body"] or "")
        except json.JSONDecodeError:
            continue
        if isinstance(body, dict) and isinstance(body.get("data"), (list, dict)) and body.get("success") is not False:
            for record in body["data"] if isinstance(body["data"], list) else [body["data"]]:
                yield page, record


def test_field_profile(spark):
    folder = data_dir("sf0.001")
    kind = lambda v: {type(None): "null", str: "string", bool: "boolean", list: "array", dict: "object"}.get(type(v), "number")
    seen = defaultdict(list)
    for page, record in feed_records(folder):
        for field, value in (record.items() if isinstance(record, dict) else ()):
            seen[page["endpoint"], field, kind(value)].append(page["fetched_at"].replace(tzinfo=None))
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.feed_field_profile(spark, folder).collect()}
    assert got == {k: (len(at), min(at), max(at)) for k, at in seen.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_announced_matches(spark, scale):
    folder = data_dir(scale)
    landed = {r[0] for r in duckdb.sql(f"SELECT id FROM '{folder}/match_docs.parquet'").fetchall()}
    want = {(dt.date.fromisoformat(parse_qs(page["request"])["date"][0]), record["id"], record["id"] in landed)
            for page, record in feed_records(folder) if page["endpoint"] == "todays-matches" and record.get("id") is not None}
    got = [tuple(r) for r in jobs.day_match_ids(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_high_scoring_league_matches(spark, scale):
    folder, want = data_dir(scale), Counter()
    label = lambda form, *parts: None if None in parts else form.format(*parts)
    for page, m in feed_records(folder):
        if page["endpoint"] == "league-matches" and (m.get("totalGoalCount") or 0) >= 3:
            home, away, hg, ag = (m.get(c) for c in ("home_name", "away_name", "homeGoalCount", "awayGoalCount"))
            want[page["fetch_id"], m.get("id"), label("{} vs {}", home, away), label("{} {}-{} {}", home, hg, ag, away), hg, ag, m["totalGoalCount"]] += 1
    assert Counter(tuple(r) for r in jobs.league_matches_high_scoring(spark, folder).collect()) == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_deliveries(spark, settled_dir, scale):
    folder, by_id, want = settled_dir(scale), defaultdict(list), {}
    for d in duckdb.sql(f"SELECT * FROM '{folder}/match_docs.parquet'").to_arrow_table().to_pylist():
        by_id[d["id"]].append(d)
    total = lambda d: -1 if d["totalGoalCount"] is None else d["totalGoalCount"]
    for i, docs in by_id.items():
        versions = {repr({k: v for k, v in d.items() if k != "landed_at"}) for d in docs}
        if len(versions) > 1:
            first, last = min(docs, key=lambda d: (d["landed_at"], -total(d))), max(docs, key=lambda d: (d["landed_at"], total(d)))
            at = [d["landed_at"].replace(tzinfo=None) for d in (first, last)]
            want[i] = (len(docs), len(versions), *at, first["status"], last["status"], first["totalGoalCount"] != last["totalGoalCount"])
    assert {r[0]: tuple(r[1:]) for r in jobs.delivery_changes(spark, folder).collect()} == want and want


def test_field_types(spark):
    # Made up for the test: every JSON type, a missing member and names that differ in case and spaces.
    records = [{"a": 1, "A": 1.5, " a": "12", "n": None}, {"a": True, "o": {"x": 1}, "l": [1]}, 5, {"a": 1e300}]
    page = (1, "team", "", dt.datetime(2024, 1, 1), 200, json.dumps({"success": True, "data": records}))
    pages = spark.createDataFrame([page], "fetch_id long, endpoint string, request string, fetched_at timestamp, status_code int, body string")
    from touchline.sources.feeds import field_profile

    assert {tuple(r[1:4]) for r in field_profile(pages).collect()} == {
        ("a", "number", 2), ("A", "number", 1), (" a", "string", 1), ("n", "null", 1), ("a", "boolean", 1), ("o", "object", 1), ("l", "array", 1)}


def test_requests_are_planned_in_full_hours(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    got = sorted(tuple(r) for r in fetch_plan(ids(5, 3, 3, None), ids(3, 9), ids(2**40, 1), quota=2).collect())
    assert got == [(1, 1, "match", 3, "match_id=3"), (2, 1, "match", 5, "match_id=5"), (3, 2, "team", 3, "team_id=3"),
                   (4, 2, "team", 9, "team_id=9"), (5, 3, "player", 1, "player_id=1"), (6, 3, "player", 2**40, f"player_id={2**40}")]
    assert fetch_plan(ids(), ids(), ids()).collect() == []


def test_rows_are_numbered_over_all_tasks(spark):
    shuffled = spark.range(10_000).select((F.col("id") * 7919 % 10_007).alias("v"))
    got = [r["v"] for r in numbered(shuffled, ["v"], "n").orderBy("n").collect()]
    assert got == sorted(got) and len(got) == 10_000


def test_only_needed_columns_are_read(spark):
    plan = jobs.kickoff_slot_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"id", "landed_at", "totalGoalCount", "date_unix"}
