"""Elo ratings, updated match by match through the whole history.

Elo is a recurrence: what a match is worth depends on both teams' ratings
before it, and so on all their earlier matches.  Here all matches are worked
on together instead of one after the other.  A pass replays the matches of
every team against the ratings that its opponents were last found to have,
and so finds anew what it had itself before each match.  A match is final once
those before it are, so the passes end, and they end at the ratings of
one-by-one updates: no others stay as they are.  Since one match moves ratings
little, passes agree long before the longest chain of matches is through.

Teams are dealt into buckets, whose matches stay where they are.  All that
travels in a pass are ratings, packed into one row for each two buckets.  Both
know the order of the matches between their teams, so a rating needs no key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.results import completed
from touchline.plans.workspace import new_run_dir

#: Matches of a bucket's teams, at most about; fewer buckets send fewer and larger rows to each other.
BUCKET = 250_000
LEAST_BUCKETS = 16
#: Passes between two checkpoints, where the end is looked for.
PASSES = 4

RATINGS = "to int, sender int, ratings binary"
HISTORY = "team_id long, match_id long, date_unix long, match_number long, rating double"

#: Ratings travel in whole multiples of this.
STEP = 2.0 ** -32


def packed(ratings: np.ndarray) -> bytes:
    """The first bytes of all ratings, then their second ones, and so on: those of high order are alike and compress well."""
    return np.rint(ratings / STEP).astype("int64").view("uint8").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "uint8").reshape(8, -1).T).view("int64").ravel() * STEP


class Replay:
    """The matches of a bucket's teams, replayed against the ratings that other buckets sent."""

    def __init__(self, bucket: pa.Table, sent: pa.Table, k: float, start: float):
        sides = pa.RecordBatch.from_struct_array(bucket.column("sides").combine_chunks().flatten())
        at_home = sides.column("at_home").to_numpy(zero_copy_only=False)
        match_id = pc.fill_null(sides.column("match_id"), np.iinfo("int64").min).to_numpy()
        order = np.lexsort((at_home, match_id, sides.column("date_unix").to_numpy()))
        self.sides, at_home, match_id = sides.take(pa.array(order)), at_home[order], match_id[order]
        self.other = self.sides.column("other").to_numpy()
        score, sign = self.sides.column("score").to_numpy(), np.where(at_home, 1.0, -1.0)

        opponent = np.full(len(order), start)
        if sent.num_rows:
            # A match inside the bucket stands here twice, and either side takes what the other one sent.
            match = np.cumsum(np.diff(match_id, prepend=match_id[0]) != 0)
            ratings = sent.sort_by("sender").column("ratings").to_pylist()
            opponent[np.lexsort((~at_home, match, self.other))] = np.concatenate([*map(unpacked, ratings)])

        _, team = np.unique(self.sides.column("team_id").to_numpy(), return_inverse=True)
        by_team, played = np.argsort(team, kind="stable"), np.bincount(team)
        self.number = np.empty(len(order), "int64")
        self.number[by_team] = np.arange(len(order)) - np.repeat(np.cumsum(played) - played, played)
        self.before, self.after, rating = np.empty(len(order)), np.empty(len(order)), np.full(len(played), start)
        # The first matches of all teams, then their second ones, and so on.
        for now in np.split(np.argsort(self.number, kind="stable"), np.cumsum(np.bincount(self.number))[:-1]):
            mine = self.before[now] = rating[team[now]]
            expected = 1 / (1 + 10 ** (sign[now] * (opponent[now] - mine) / 400))
            self.after[now] = rating[team[now]] = mine + sign[now] * k * (score[now] - expected)


def rating_history(matches: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """``team_id, match_id, date_unix, match_number, rating`` for both teams of every completed match with a kickoff.

    ``rating`` is the team's rating right after the match.  Matches apply in
    order of ``date_unix`` then ``match_id``, which has to be unique; a team
    against itself is skipped.  Later matches never change earlier ratings.
    """
    score = F.when(F.col("homegoalcount") > F.col("awaygoalcount"), 1.0).when(F.col("homegoalcount") == F.col("awaygoalcount"), 0.5).otherwise(0.0)
    games = completed(matches).where(F.col("date_unix").isNotNull() & (F.col("homeid") != F.col("awayid"))).select(
        "match_id", "date_unix", "homeid", "awayid", score.alias("score")).checkpoint()
    n = LEAST_BUCKETS + 2 * games.count() // BUCKET

    def side(team: str, opponent: str, at_home: bool):
        bucket, other = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c in (team, opponent))
        return F.struct(bucket.alias("bucket"), F.struct(F.col(team).alias("team_id"), "match_id", "date_unix", F.lit(at_home).alias("at_home"), "score", other.alias("other")).alias("side"))

    sides = games.select(F.inline(F.array(side("homeid", "awayid", True), side("awayid", "homeid", False))))
    buckets = sides.repartition(n, "bucket").groupBy("bucket").agg(F.collect_list("side").alias("sides")).persist(StorageLevel.MEMORY_AND_DISK)
    buckets.count()  # only once they are stored is it known that they need no further shuffle

    def ratings_before(key: tuple, bucket: pa.Table, sent: pa.Table) -> pa.Table:
        replay = Replay(bucket, sent, k, start)
        order = np.argsort(replay.other, kind="stable")
        to, first = np.unique(replay.other[order], return_index=True)
        ratings = [packed(r) for r in np.split(replay.before[order], first[1:])]
        return pa.table({"to": pa.array(to, pa.int32()), "sender": pa.array([key[0].as_py()] * len(to), pa.int32()), "ratings": pa.array(ratings, pa.binary())})

    def ratings_after(bucket: pa.Table, sent: pa.Table) -> pa.Table:
        replay = Replay(bucket, sent, k, start)
        ids = {c: replay.sides.column(c) for c in ("team_id", "match_id", "date_unix")}
        return pa.table({**ids, "match_number": replay.number + 1, "rating": replay.after})

    def replayed(sent: DataFrame, what, schema: str) -> DataFrame:
        return buckets.groupBy("bucket").cogroup(sent.groupBy("to")).applyInArrow(what, schema)

    sent, before, now = matches.sparkSession.createDataFrame([], RATINGS), None, 0
    while now != before:
        for _ in range(PASSES):
            sent = replayed(sent, ratings_before, RATINGS)
        sent = sent.checkpoint()
        before, now = now, sent.agg(F.bit_xor(F.xxhash64("to", "sender", "ratings"))).first()[0]
    path = new_run_dir(matches.sparkSession, "ratings")
    replayed(sent, ratings_after, HISTORY).write.parquet(path)
    buckets.unpersist()
    return matches.sparkSession.read.schema(HISTORY).parquet(path)


def elo_ratings(matches: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """``team_id, rating, matches``: where every team's :func:`rating_history` ends."""
    return rating_history(matches, k, start).groupBy("team_id").agg(
        F.max_by("rating", "match_number").alias("rating"), F.max("match_number").alias("matches"))
