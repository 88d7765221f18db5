"""Reading JSON files without being told their layout.  All records are made up for the test."""

import json

from touchline.plans.jobs import files_to_named_goals
from touchline.schemas import TEAM_DOC
from touchline.sources.readers import scan_records


def test_every_record_is_read_or_reported(spark, tmp_path):
    team = lambda i: {"id": i, "name": f"Ä {i}\n\"[", "english_name": None, "country": "x", "continent": None, "founded": "1900", "more": [{"id": 99}]}
    files = {
        "lines": "\n".join(json.dumps(team(i)) for i in range(5)) + "\n\n",
        "broken-lines": "\n".join(['{"id": 1', json.dumps(team(10)), '{"id": 2} x', json.dumps([team(11), team(12)]), '{"id": "no number"}']),
        "broken-edges": "\n".join(['{"id": 3', json.dumps(team(13)), '{"id": 4']),
        "array": json.dumps([team(20), team(21)]),
        "one": json.dumps(team(30)),
        "tall": json.dumps([team(40), team(41)], indent=1),
        "tall-one": "\n" + json.dumps(team(50), indent=4),
        "compact": "[\n" + json.dumps(team(60)) + ",\n" + json.dumps(team(61)) + "\n]",
        "torn": json.dumps([team(70), team(71)], indent=1)[:-40],
        "nothing": "", "blank": " \n\n", "no-records": "[]", "text": "<html>\nno json\n</html>",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.json").write_text(text)
    rows = scan_records(spark, str(tmp_path), TEAM_DOC).collect()
    good = [r for r in rows if r["unreadable"] is None]
    assert sorted(r["id"] for r in good) == [0, 1, 2, 3, 4, 10, 11, 12, 13, 20, 21, 30, 40, 41, 50, 60, 61]
    assert all(r["name"] == f"Ä {r['id']}\n\"[" for r in good)
    bad = sorted((r["file"].rsplit("/", 1)[1], r["unreadable"]) for r in rows if r["unreadable"] is not None)
    assert bad == [("broken-edges.json", '{"id": 3'), ("broken-edges.json", '{"id": 4'), ("broken-lines.json", '{"id": 1'), ("broken-lines.json", '{"id": 2} x'),
                   ("broken-lines.json", '{"id":"no number"}'), ("text.json", files["text"]), ("torn.json", files["torn"])]


def test_text_is_not_moved_to_find_its_layout(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1}\n{"id": 2}')
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the files were large
    try:
        plan = scan_records(spark, str(tmp_path), TEAM_DOC)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_files_become_named_goals(spark, tmp_path):
    goal = lambda player, assist: {"player_id": player, "assist_player_id": assist, "time": "5", "extra": None, "type": None}
    match = {"id": 1, "homeID": 10, "awayID": 11, "landed_at": "2020-01-02T03:04:05.000006Z", "totalGoalCount": 3, "date_unix": 7, "status": "complete",
             "team_a_goal_details": [goal(5, -1), goal(6, 5)], "team_b_goal_details": [goal(None, None)]}
    player = {"id": 5, "known_as": " Ann ", "competition_id": 1, "last_match_timestamp": 3, "ending_year": 2020, "club_team_id": 10, "age": 20}
    landed = {"match_docs": [match], "team_docs": [{"id": 10, "name": "Home"}], "player_docs": [player, {**player, "last_match_timestamp": 2, "known_as": "old"}]}
    for name, records in landed.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(json.dumps(records * 2, indent=2))
        (tmp_path / name / "b.json").write_text(json.dumps(records[0]) + "\n{")
    got = sorted(tuple(r) for r in files_to_named_goals(spark, {n: str(tmp_path / n) for n in landed}).collect())
    assert got == [(1001, 1, 7, "Home", None, " Ann ", None), (1002, 1, 7, "Home", None, None, " Ann "), (1003, 1, 7, "Home", None, None, None)]
