"""Star-schema operators on small documents built here."""

import datetime as dt

import pytest
from pyspark.sql import Row

from touchline.operators import deliveries, star
from touchline.schemas import MATCH_DOC, PLAYER_DOC

LANDED = dt.datetime(2022, 2, 7, 6, 0)


def goal(pid, t, assist=-1, extra=None):
    return Row(player_id=pid, assist_player_id=assist, time=t, extra=extra)


def match(mid, home, away, landed=LANDED, total=None, status="complete", date_unix=1644148800):
    home = home if home is None else list(home)
    away = away if away is None else list(away)
    hg = len(home or [])
    ag = len(away or [])
    return (mid, 1, 2, 100, "H", "A", hg, ag, hg + ag if total is None else total, date_unix, status,
            "Ground", "", -1, 1.0, 0.5, home, away, landed)


def docs(spark, rows):
    return spark.createDataFrame(rows, MATCH_DOC)


def test_goals_are_numbered_by_clock_then_side_then_position(spark):
    home = [goal(1, "90+3"), goal(2, "7"), goal(3, "?"), goal(4, "46")]
    away = [goal(5, "45+3"), goal(6, "56"), goal(5, "45+3")]
    g = star.goals_fact(docs(spark, [match(10, home, away)])).orderBy("goal_id").collect()
    assert [(r.goal_id, r.player_id, r.side, r.minute, r.stoppage) for r in g] == [
        (10001, 2, "home", 7, 0), (10002, 5, "away", 45, 3), (10003, 5, "away", 45, 3),
        (10004, 4, "home", 46, 0), (10005, 6, "away", 56, 0), (10006, 1, "home", 90, 3),
        (10007, 3, "home", None, None),
    ]


def test_empty_and_null_lists_give_no_goals(spark):
    rows = [match(1, [], []), match(2, None, None), match(3, None, [goal(9, "12")])]
    g = star.goals_fact(docs(spark, rows)).collect()
    assert [(r.match_id, r.side) for r in g] == [(3, "away")]
    assert star.goals_fact(docs(spark, [])).count() == 0


def test_too_many_goals_fail(spark):
    rows = [match(1, [goal(1, "10")] * 1000, [])]
    with pytest.raises(Exception, match="999"):
        star.goals_fact(docs(spark, rows)).collect()


def test_current_delivery_is_latest_then_most_goals(spark):
    later = LANDED + dt.timedelta(days=1)
    rows = [
        match(1, [], [], status="incomplete"),
        match(1, [goal(1, "3")], [], landed=later),
        match(2, [goal(1, "3")], [], total=1),
        match(2, [goal(1, "3")], [], total=5),
    ]
    cur = deliveries.current_deliveries(docs(spark, rows)).orderBy("id").collect()
    assert [(r.id, r.totalGoalCount, r.landed_at) for r in cur] == [(1, 1, later), (2, 5, LANDED)]
    first = deliveries.first_deliveries(docs(spark, rows)).orderBy("id").collect()
    assert [(r.id, r.status, r.totalGoalCount) for r in first] == [(1, "incomplete", 0), (2, "complete", 5)]


def test_shared_kickoff_gives_one_time_row(spark):
    rows = [match(1, [], []), match(2, [], []), match(3, [], [], date_unix=None)]
    t = star.time_dim(docs(spark, rows)).collect()
    assert len(t) == 1 and t[0].date_unix == 1644148800


def test_player_record_is_most_recent(spark):
    recs = [
        (7, "A", "B", "AB", "Forward", "X", 20, 11, "180", "70", 0, 2021, 1),
        (7, "A", "B", "AB", "Forward", "X", 21, 12, "", None, 1600000000, 2020, 2),
        (7, "A", "B", "AB", "Forward", "X", 21, 12, "", None, 1600000000, 2020, 2),
        (8, "C", "D", "CD", None, "Y", 30, 13, "0", " 80 ", 0, 2019, 3),
    ]
    players = star.players_dim(spark.createDataFrame(recs, PLAYER_DOC)).orderBy("player_id").collect()
    assert [(p.player_id, p.club_team_id, p.age, p.height, p.weight) for p in players] == [
        (7, 12, 21, None, None), (8, 13, 30, 0, 80),
    ]
