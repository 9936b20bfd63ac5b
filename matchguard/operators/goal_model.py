"""Goals expected from the attack and defence of both teams.

Goals are Poisson counts whose logarithmic rate is the sum of a level, the home side's
advantage, the scoring team's attack and the other team's defence.  Half the sum of the
squares of all of these is added to the deviance, so the fit always exists and is unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.functions.columns import flag
from matchguard.session import materialize, ship_package

PAIR = ("league_code", "season", "home_team", "away_team")


def fit_rates(home: np.ndarray, away: np.ndarray, matches: np.ndarray, home_goals: np.ndarray,
              away_goals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected goals of both sides for each pair of teams (numbered from 0).

    Newton's method; each step is solved by conjugate gradients, so memory grows with the
    pairs and not with the square of the teams.
    """
    n, teams = len(home), int(max(home.max(), away.max())) + 1
    at_home = np.repeat([1.0, 0.0], n)
    attack, defence = np.concatenate([home, away]), np.concatenate([away, home])
    count, goals = np.tile(matches, 2).astype(float), np.concatenate([home_goals, away_goals]).astype(float)

    def combine(x: np.ndarray) -> np.ndarray:
        return x[0] + at_home * x[1] + x[2:2 + teams][attack] + x[2 + teams:][defence]

    def gather(v: np.ndarray) -> np.ndarray:
        return np.concatenate([[v.sum(), v @ at_home], np.bincount(attack, v, teams), np.bincount(defence, v, teams)])

    def cost(x: np.ndarray) -> float:
        rate = combine(x)
        return float(count @ np.exp(np.minimum(rate, 700)) - goals @ rate + x @ x / 2)

    x = np.zeros(2 + 2 * teams)
    for _ in range(100):
        expected = count * np.exp(combine(x))
        slope = gather(expected - goals) + x
        size = slope @ slope
        if size < 1e-22 * (1 + goals.sum()) ** 2:
            break
        step, rest, left = np.zeros_like(x), -slope, size
        way = rest.copy()
        for _ in range(2 * len(x)):
            bent = gather(expected * combine(way)) + way
            length = left / (way @ bent)
            step += length * way
            rest -= length * bent
            before, left = left, rest @ rest
            if left < 1e-20 * size:
                break
            way = rest + left / before * way
        now, scale = cost(x), 1.0
        while cost(x + scale * step) > now + 1e-12 * abs(now) and scale > 1e-9:
            scale /= 2
        x = x + scale * step
    rate = np.exp(combine(x))
    return rate[:n], rate[n:]


def _fit(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, _ = pd.factorize(pd.concat([pairs["home_team"], pairs["away_team"]]))
    home, away = fit_rates(teams[:len(pairs)], teams[len(pairs):], *(pairs[c].to_numpy() for c in ("n", "home_goals", "away_goals")))
    return pairs[list(PAIR)].assign(expected_home_goals=home, expected_away_goals=away)


def expected_goals(matches: DataFrame, threshold: float) -> DataFrame:
    """Actual against expected goals of each match with both goals known.

    Each league and season is fitted apart, in one task, from one row for each pair of teams
    that met there.  The flag is raised where a side's goals are more than ``threshold`` off.
    """
    ship_package(matches.sparkSession)
    known = materialize(matches.where("home_goals is not null and away_goals is not null")
                        .select("match_id", *PAIR, "home_goals", "away_goals"))
    pairs = known.groupBy(*PAIR).agg(F.count("*").alias("n"), F.sum("home_goals").alias("home_goals"),
                                     F.sum("away_goals").alias("away_goals"))
    rates = pairs.groupBy("league_code", "season").applyInPandas(
        _fit, "league_code string, season string, home_team string, away_team string,"
              " expected_home_goals double, expected_away_goals double")
    off = {side: F.col(f"{side}_goals") - F.col(f"expected_{side}_goals") for side in ("home", "away")}
    return known.join(rates, list(PAIR)).select(
        "match_id", "season", "league_code", "home_goals", "away_goals", "expected_home_goals", "expected_away_goals",
        off["home"].alias("home_deviation"), off["away"].alias("away_deviation"),
        flag(F.greatest(F.abs(off["home"]), F.abs(off["away"])) > threshold).alias("flag_goals_deviation"))
