"""Integrity score: blending the three model outputs of a scoring run.

The anomaly decision is min-max normalized per run (one row per run,
broadcast), blended with the two classifier probabilities into a 0-100
score, and banded into alert levels on the unrounded score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchguard.config import ALERT_LEVELS, DEFAULT_THRESHOLDS, Thresholds
from matchguard.functions.columns import goals_int, round_half_even, strip
from matchguard.operators.cleaning import keep_first

SCORE_COLUMNS = ("integrity_score", "alert_level", "iso_score", "rf_score", "lr_score")


def alert_level(raw: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Band of an unrounded score: <= 30 normal, <= 60 monitor, <= 80 suspicious."""
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(raw <= t.band_normal, ALERT_LEVELS[0])
            .when(raw <= t.band_monitor, ALERT_LEVELS[1])
            .when(raw <= t.band_suspicious, ALERT_LEVELS[2])
            .otherwise(ALERT_LEVELS[3]))


def normalized_anomaly(decision: str = "iso_decision"):
    """Expressions for ``1 - (d - min) / (max - min + 1e-8)`` over a batch."""
    mn, mx = F.col("__dmin"), F.col("__dmax")
    return 1.0 - (F.col(decision) - mn) / (mx - mn + 1e-8)


def blend(df: DataFrame, group: list[str], t: Thresholds = DEFAULT_THRESHOLDS,
          decision: str = "iso_decision", rf: str = "rf_proba", lr: str = "lr_proba") -> DataFrame:
    """Add score columns; the anomaly is normalized within each ``group`` batch."""
    if group:
        bounds = df.groupBy(*group).agg(F.min(decision).alias("__dmin"),
                                        F.max(decision).alias("__dmax"))
        # One row per batch (scoring run): a few rows, broadcast.
        j = df.join(F.broadcast(bounds), group, "left")
    else:
        j = df.withColumns({"__dmin": df.agg(F.min(decision)).scalar(),
                            "__dmax": df.agg(F.max(decision)).scalar()})
    iso = normalized_anomaly(decision)
    raw = 100.0 * (t.weight_iso * iso + t.weight_rf * F.col(rf) + t.weight_lr * F.col(lr))
    raw = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    raw = F.when(iso.isNull() | F.col(rf).isNull() | F.col(lr).isNull(),
                 F.lit(None).cast("double")).otherwise(raw)
    return j.withColumns({
        "integrity_score": round_half_even(raw, 2),
        "alert_level": alert_level(raw, t),
        "iso_score": round_half_even(iso * 100.0, 2),
        "rf_score": round_half_even(F.col(rf) * 100.0, 2),
        "lr_score": round_half_even(F.col(lr) * 100.0, 2),
    }).drop("__dmin", "__dmax")


def latest_deliveries(batches: DataFrame) -> DataFrame:
    """One output row per (run, row): the lowest ``score_id`` of repeated deliveries."""
    return keep_first(batches, ["run_id", "row_id"], ["score_id"])


def match_side(stage: DataFrame) -> DataFrame:
    """Display fields of a landed row for the score table."""
    return stage.select(
        F.col("row_id"), "date",
        strip("home_team").alias("home_team"), strip("away_team").alias("away_team"),
        goals_int("home_goals").alias("home_goals"), goals_int("away_goals").alias("away_goals"),
        F.upper(strip("result")).alias("result"), "season", "league_code")


BLEND_COLUMNS = ("run_id", "match_id", "date", "home_team", "away_team", "integrity_score",
                 "alert_level", "iso_score", "rf_score", "lr_score", "home_goals", "away_goals",
                 "result", "season", "league_code")


def blend_scores(batches: DataFrame, stage: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Score table of every run: one row per (run, landed row)."""
    kept = latest_deliveries(batches)
    scored = blend(kept, ["run_id"], t)
    return (scored.join(match_side(stage), "row_id", "left")
            .withColumn("match_id", F.col("row_id"))
            .select(*BLEND_COLUMNS))


def one_run(scores: DataFrame, run_id: int | None = None) -> DataFrame:
    """Rows of one run; by default the largest ``run_id`` (a one-row semi-join)."""
    if run_id is not None:
        return scores.where(F.col("run_id") == run_id)
    latest = scores.agg(F.max("run_id").alias("run_id"))
    return scores.join(F.broadcast(latest), "run_id", "left_semi")


# DuckDB statement of the blended score table.
BLEND_SCORES_SQL = r"""
WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) AS rn
                 FROM score_batches) WHERE rn = 1
), b AS (
  SELECT run_id, min(iso_decision) AS dmin, max(iso_decision) AS dmax FROM k GROUP BY run_id
), s AS (
  SELECT k.*, 1 - (iso_decision - dmin) / (dmax - dmin + 1e-8) AS iso FROM k JOIN b USING (run_id)
), r AS (
  SELECT *, CASE WHEN iso IS NULL OR rf_proba IS NULL OR lr_proba IS NULL THEN NULL
                 ELSE least(greatest(100 * (0.35 * iso + 0.40 * rf_proba + 0.25 * lr_proba), 0), 100) END AS raw
  FROM s
)
SELECT r.run_id, r.row_id AS match_id, m.date,
  regexp_replace(m.home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS home_team,
  regexp_replace(m.away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS away_team,
  round_even(raw, 2) AS integrity_score,
  CASE WHEN raw IS NULL THEN NULL WHEN raw <= 30 THEN 'normal' WHEN raw <= 60 THEN 'monitor'
       WHEN raw <= 80 THEN 'suspicious' ELSE 'high_alert' END AS alert_level,
  round_even(iso * 100, 2) AS iso_score, round_even(rf_proba * 100, 2) AS rf_score,
  round_even(lr_proba * 100, 2) AS lr_score,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(m.home_goals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS home_goals,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(m.away_goals, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS away_goals,
  upper(regexp_replace(m.result, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS result, m.season, m.league_code
FROM r LEFT JOIN league_matches m ON m.row_id = r.row_id
"""
