"""Which API requests come next, and when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import numbered

#: Requests that the API answers in an hour.
QUOTA = 180
#: Endpoints in the order of their requests.
ENDPOINTS = ("match", "team", "player")


def fetch_plan(matches: DataFrame, teams: DataFrame, players: DataFrame, quota: int = QUOTA) -> DataFrame:
    """``position, hour, endpoint, id, request``: one request for every distinct id to fetch, in hours of ``quota`` requests.

    Each input has a column ``id``; null ids need no request.
    """
    wanted = [ids.where("id is not null").select(F.lit(i).alias("turn"), F.lit(name).alias("endpoint"), "id")
              for i, (name, ids) in enumerate(zip(ENDPOINTS, (matches, teams, players), strict=True))]
    plan = numbered(reduce(DataFrame.unionByName, wanted).distinct(), ["turn", "id"], "position")
    request = F.concat("endpoint", F.lit("_id="), F.col("id").cast("string"))
    return plan.select("position", (F.floor((F.col("position") - 1) / quota) + 1).alias("hour"), "endpoint", "id", request.alias("request"))
