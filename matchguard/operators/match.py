"""Per-match derived features: goals, halves, shots and discipline.

Narrow projections only.  League totals of fouls, corners and cards keep
NULL when a part is missing; the cup variant counts a missing part as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.functions.columns import goals_int, null_sum

MATCH_FEATURE_COLUMNS = (
    "total_goals", "goal_difference", "ht_total_goals", "second_half_home_goals",
    "second_half_away_goals", "ht_result_changed", "total_shots", "shot_accuracy_home",
    "shot_accuracy_away", "total_fouls", "total_cards", "total_corners",
)


def _num(df: DataFrame, name: str):
    """Column as a number; landed goal text is parsed, numbers pass through."""
    if name not in df.columns:
        return None
    if dict(df.dtypes)[name] == "string":
        return goals_int(name)
    return F.col(name)


def with_match_features(df: DataFrame) -> DataFrame:
    """Add goal, half, shot and discipline features to league rows."""
    cols = set(df.columns)
    hg, ag = _num(df, "home_goals"), _num(df, "away_goals")
    hh, ha = _num(df, "ht_home_goals"), _num(df, "ht_away_goals")
    out = {}
    if hg is not None and ag is not None:
        out["total_goals"] = hg + ag
        out["goal_difference"] = hg - ag
    if hh is not None and ha is not None:
        out["ht_total_goals"] = hh + ha
        if hg is not None and ag is not None:
            out["second_half_home_goals"] = hg - hh
            out["second_half_away_goals"] = ag - ha
    if "result" in cols and "ht_result" in cols:
        out["ht_result_changed"] = F.coalesce(
            F.col("ht_result") != F.col("result"), F.lit(False)).cast("int")
    if {"home_shots", "away_shots"} <= cols:
        out["total_shots"] = F.col("home_shots") + F.col("away_shots")
    for side in ("home", "away"):
        if {f"{side}_shots", f"{side}_shots_on_target"} <= cols:
            shots = F.col(f"{side}_shots")
            out[f"shot_accuracy_{side}"] = (
                F.col(f"{side}_shots_on_target").cast("double")
                / F.when(shots == 0, F.lit(1.0)).otherwise(shots.cast("double")))
    if {"home_fouls", "away_fouls"} <= cols:
        out["total_fouls"] = F.col("home_fouls") + F.col("away_fouls")
    if {"home_yellow_cards", "away_yellow_cards"} <= cols:
        parts = [F.col("home_yellow_cards"), F.col("away_yellow_cards")]
        if {"home_red_cards", "away_red_cards"} <= cols:
            parts += [F.col("home_red_cards"), F.col("away_red_cards")]
        out["total_cards"] = null_sum(parts)
    if {"home_corners", "away_corners"} <= cols:
        out["total_corners"] = F.col("home_corners") + F.col("away_corners")
    return df.withColumns(out)


def match_features(stage: DataFrame) -> DataFrame:
    """One row per landed row: ``row_id`` and the match feature columns."""
    return with_match_features(stage).select("row_id", *MATCH_FEATURE_COLUMNS)


# DuckDB statement of the match features over the landed table.
_GOAL = "TRY_CAST(trunc(TRY_CAST(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS DOUBLE)) AS INTEGER)"


def goal_sql(c: str) -> str:
    return _GOAL.format(c=c)


MATCH_FEATURES_SQL = f"""
WITH g AS (
  SELECT *, {goal_sql('home_goals')} AS hg, {goal_sql('away_goals')} AS ag,
         {goal_sql('ht_home_goals')} AS hh, {goal_sql('ht_away_goals')} AS ha
  FROM league_matches
)
SELECT row_id,
  hg + ag AS total_goals, hg - ag AS goal_difference, hh + ha AS ht_total_goals,
  hg - hh AS second_half_home_goals, ag - ha AS second_half_away_goals,
  CASE WHEN coalesce(ht_result <> result, false) THEN 1 ELSE 0 END AS ht_result_changed,
  home_shots + away_shots AS total_shots,
  home_shots_on_target / CASE WHEN home_shots = 0 THEN 1.0 ELSE home_shots END AS shot_accuracy_home,
  away_shots_on_target / CASE WHEN away_shots = 0 THEN 1.0 ELSE away_shots END AS shot_accuracy_away,
  home_fouls + away_fouls AS total_fouls,
  home_yellow_cards + away_yellow_cards + home_red_cards + away_red_cards AS total_cards,
  home_corners + away_corners AS total_corners
FROM g
"""
