"""League tables as they stood before each match.

A running sum per team gives its standing (points, goal difference, goals) before each of its
matches.  Standings change only with matches, so a league's season is kept as its changes: each
match moves a team from one standing to the next.  A position is one more than the number of
teams that earlier days have moved to a better standing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.session import ship_package, store

LEAGUE = ("season", "league_code")
ORDER = ("points", "difference", "scored")


def _side(team: str, other: str, won: str):
    result, scored = F.col("result"), F.coalesce(f"{team}_goals", F.lit(0))
    return F.struct(F.lit(team).alias("side"), F.col(f"{team}_team").alias("team"), F.lit(1).alias("played"),
                    F.when(result == won, 3).when(result == "D", 1).otherwise(0).alias("points"),
                    (scored - F.coalesce(f"{other}_goals", F.lit(0))).alias("difference"), scored.alias("scored"))


def sides_before(matches: DataFrame) -> DataFrame:
    """Both sides of each match with what they had played and reached on earlier days.

    ``moves`` holds the standings between which the match moves the team, with a change of -1 and 1
    team, and for its first match also the standing in which it starts the season, on day 0.
    """
    day = F.unix_date("date")
    sides = matches.select("match_id", *LEAGUE, day.alias("day"), F.inline(F.array(_side("home", "away", "H"), _side("away", "home", "A"))))
    team = Window.partitionBy(*LEAGUE, "team").orderBy("day")
    earlier = team.rangeBetween(Window.unboundedPreceding, -1)
    so_far = team.rowsBetween(Window.unboundedPreceding, 0)

    def move(change: int, on, value):
        return F.struct(on.alias("day"), *[value(c).cast("long").alias(c) for c in ORDER], F.lit(change).alias("change"))

    after = F.col("day") + 1
    left = move(-1, after, lambda c: F.col(f"__{c}") - F.col(c))
    reached = move(1, after, lambda c: F.col(f"__{c}"))
    start = move(1, F.lit(-2**31), lambda c: F.lit(0))
    return (sides.withColumns({f"__{c}": F.sum(c).over(so_far) for c in ("played", *ORDER)})
            .withColumn("moves", F.when(F.col("__played") == 1, F.array(start, left, reached)).otherwise(F.array(left, reached)))
            .select("match_id", "side", *LEAGUE, "day", "moves",
                    *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long").alias(c) for c in ("played", *ORDER)]))


def teams_above(day: np.ndarray, place: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Per row, the sum of ``change`` over rows of the same or an earlier day with a smaller ``place``.

    Earlier days are added up in spans of 1, 2, 4, ... days, each sorted by place once.
    """
    day = np.unique(day, return_inverse=True)[1].astype("int64")
    width = int(place.max()) + 1
    total = np.zeros(len(day), dtype="int64")

    def add(span: np.ndarray, wanted: np.ndarray, rows: np.ndarray) -> None:
        key = span * width + place
        order = np.argsort(key, kind="stable")
        sums = np.concatenate([[0], np.cumsum(change[order])])
        start, end = (np.searchsorted(key[order], wanted * width + p) for p in (0, place[rows]))
        total[rows] += sums[end] - sums[start]

    add(day, day, np.arange(len(day)))
    span = day
    while span.max() > 0:
        odd = np.flatnonzero(span % 2 == 1)
        add(span, span[odd] - 1, odd)
        span = span // 2
    return total


def _positions(season: pd.DataFrame) -> pd.DataFrame:
    """Positions of the standings asked for in one season of a league, from its changes."""
    place = season.groupby([-season[c] for c in ORDER], sort=True).ngroup().to_numpy()
    above = teams_above(season["day"].to_numpy(), place, season["change"].to_numpy())
    found = season.assign(position=1 + above, teams=season["change"].sum())
    return found.loc[season["asked"], [*LEAGUE, "day", *ORDER, "position", "teams"]]


def standings_before(matches: DataFrame) -> DataFrame:
    """Played matches, points and position of both sides before each match.

    ``matches`` has match_id, date, season, league_code, teams, goals and result; those
    without a date, season or league are left out.  A null goal counts as none, and points follow
    the result.  Sides level on points, goal difference and goals share a position.
    """
    ship_package(matches.sparkSession)
    matches = matches.dropna(subset=["date", *LEAGUE])
    sides = store(sides_before(matches))
    standing = [*LEAGUE, "day", *ORDER]
    moves = sides.select(*LEAGUE, F.inline("moves")).withColumn("asked", F.lit(False))
    asked = sides.select(*standing, F.lit(0).alias("change"), F.lit(True).alias("asked"))
    # Only numbers reach a season's task: one row for each standing that changed or is asked for on a day.
    changes = moves.unionByName(asked).groupBy(*standing).agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    places = changes.where("asked or change != 0").groupBy(*LEAGUE).applyInPandas(
        _positions, "season string, league_code string, day int, points long, difference long, scored long, position long, teams long")
    placed = sides.drop("moves").join(places, standing)

    def of(side: str, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column))).cast("int")

    both = placed.groupBy("match_id").agg(F.max("teams").cast("int").alias("teams"), *[
        of(side, c).alias(f"{side}_{c}") for side in ("home", "away") for c in ("played", "points", "position")])
    return matches.select("match_id", "date", *LEAGUE, "home_team", "away_team").join(both, "match_id")
