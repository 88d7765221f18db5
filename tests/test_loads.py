"""Loading landed files, loading again after corrections, and exporting text and times unchanged.  All records are made up for the test."""

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from touchline.schemas import MATCH_DOC
from touchline.sources.readers import scan_matches


def doc(match_id, landed, kickoff=1_600_000_000, goals=0):
    scored = [{"player_id": 7, "assist_player_id": -1, "time": str(n + 1), "extra": None, "type": None} for n in range(goals)]
    own = {"id": match_id, "homeID": 1, "awayID": 2, "competition_id": 3, "home_name": "Ä", "homeGoalCount": goals, "awayGoalCount": 0, "totalGoalCount": goals,
           "date_unix": kickoff, "status": "complete", "team_a_goal_details": scored, "team_b_goal_details": [], "landed_at": f"2020-09-{landed:02d}T08:00:00Z"}
    return {f.name: own.get(f.name) for f in MATCH_DOC.fields}


def frame(spark, tmp_path_factory, docs):
    path = tmp_path_factory.mktemp("docs") / "a.json"
    path.write_text("\n".join(map(json.dumps, docs)))
    return scan_matches(spark, str(path))


def test_no_record_of_a_json_file_is_lost(spark, tmp_path):
    docs = [doc(i, 1) for i in range(3)]
    forms = {"lines": ("json", "\n".join(map(json.dumps, docs))), "array": ("json", json.dumps(docs)), "one": ("json", json.dumps(docs[0])),
             "pretty": ("json_document", json.dumps(docs, indent=2)), "pretty-one": ("json_document", json.dumps(docs[0], indent=2))}
    for name, (fmt, text) in forms.items():
        (tmp_path / f"{name}.json").write_text(text)
        got = sorted(r["id"] for r in scan_matches(spark, str(tmp_path / f"{name}.json"), fmt).collect())
        assert got == ([0] if "one" in name else [0, 1, 2]), name
    for name, fmt in (("lines", "json_document"), ("pretty", "json")):
        with pytest.raises((PySparkException, Py4JJavaError), match="FAILFAST"):
            scan_matches(spark, str(tmp_path / f"{name}.json"), fmt).collect()

