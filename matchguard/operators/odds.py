"""Betting-odds features of a league match row.

Consensus prices, opening-to-closing movement of the closing-line bookmaker,
implied and normalized probabilities, the favourite (expected result) and
whether the landed result was a surprise.  All are narrow projections: no
shuffle, computed inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchguard.functions.columns import null_mean, safe_div

OUTCOMES = ("home", "draw", "away")

_DERIVED_PREFIXES = ("avg_odds_", "odds_movement_", "implied_prob_", "norm_prob_", "shot_accuracy_")
# Words that mark a home/away column as a match statistic, not a price.
_NOT_PRICE_WORDS = ("team", "goal", "shot", "corner", "foul", "card")

ODDS_FEATURE_COLUMNS = (
    [f"avg_odds_{o}" for o in OUTCOMES]
    + [f"odds_movement_{o}" for o in OUTCOMES]
    + ["odds_movement_abs_max"]
    + [f"implied_prob_{o}" for o in OUTCOMES]
    + ["overround"]
    + [f"norm_prob_{o}" for o in OUTCOMES]
    + ["expected_result", "result_surprise"]
)


def consensus_price_columns(df: DataFrame, outcome: str) -> list[str]:
    """Numeric price columns ending in ``_<outcome>``, in frame order.

    For home and away, names holding a statistic word are left out.
    """
    numeric = {f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType,
                                          T.LongType, T.DecimalType))}
    cols = []
    for name in df.columns:
        if not name.endswith(f"_{outcome}") or name not in numeric:
            continue
        if name.startswith(_DERIVED_PREFIXES):
            continue
        if outcome != "draw" and any(w in name for w in _NOT_PRICE_WORDS):
            continue
        cols.append(name)
    return cols


def with_odds_features(df: DataFrame, price_columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Add the odds feature columns to landed league rows.

    Prices are used as landed (0 and negative included).  ``price_columns``
    may give an explicit consensus column list per outcome.
    """
    cols = set(df.columns)
    out = {}
    for o in OUTCOMES:
        names = (price_columns or {}).get(o) or consensus_price_columns(df, o)
        out[f"avg_odds_{o}"] = null_mean([F.col(n).cast("double") for n in names])
    for o in OUTCOMES:
        if f"ps_{o}" in cols and f"ps_close_{o}" in cols:
            opening = F.col(f"ps_{o}")
            out[f"odds_movement_{o}"] = safe_div(F.col(f"ps_close_{o}") - opening, opening)
        else:
            out[f"odds_movement_{o}"] = F.lit(None).cast("double")
    df = df.withColumns(out)

    moves = [F.abs(F.col(f"odds_movement_{o}")) for o in OUTCOMES]
    implied = {o: safe_div(F.lit(1.0), F.col(f"avg_odds_{o}")) for o in OUTCOMES}
    df = df.withColumns({"odds_movement_abs_max": F.greatest(*moves)}
                        | {f"implied_prob_{o}": implied[o] for o in OUTCOMES})

    ih, id_, ia = (F.col(f"implied_prob_{o}") for o in OUTCOMES)
    total = ih + id_ + ia
    df = df.withColumns({
        "overround": total - 1.0,
        "norm_prob_home": safe_div(ih, total),
        "norm_prob_draw": safe_div(id_, total),
        "norm_prob_away": safe_div(ia, total),
    })
    h, d, a = (F.col(f"norm_prob_{o}") for o in OUTCOMES)
    expected = (F.when(h.isNull() | d.isNull() | a.isNull(), F.lit(None).cast("string"))
                .when((h >= d) & (h >= a), "H")
                .when(d >= a, "D")
                .otherwise("A"))
    df = df.withColumn("expected_result", expected)
    landed = F.col("result") if "result" in cols else F.lit(None).cast("string")
    return df.withColumn(
        "result_surprise",
        F.when(F.coalesce(landed == F.col("expected_result"), F.lit(False)), 0).otherwise(1))


def odds_features(stage: DataFrame) -> DataFrame:
    """One row per landed row: ``row_id`` and the odds feature columns."""
    return with_odds_features(stage).select("row_id", *ODDS_FEATURE_COLUMNS)


# DuckDB statement of the odds features over the landed table, used to test
# the Spark operator.  Consensus columns are the full landed price list.
def _avg_sql(cols: list[str]) -> str:
    num = " + ".join(f"coalesce({c}, 0)" for c in cols)
    den = " + ".join(f"({c} IS NOT NULL)::INT" for c in cols)
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _odds_features_sql(source: str = "league_matches") -> str:
    def prices(o):
        base = [f"{b}_{o}" for b in ("b365", "bw", "iw", "ps", "wh", "vc")] + [f"ps_close_{o}"]
        return base + [f"max_{o}", f"avg_{o}", f"bb_max_{o}", f"bb_avg_{o}"]

    return f"""
WITH a AS (
  SELECT *,
    {_avg_sql(prices('home'))} AS avg_odds_home,
    {_avg_sql(prices('draw'))} AS avg_odds_draw,
    {_avg_sql(prices('away'))} AS avg_odds_away,
    CASE WHEN ps_home = 0 THEN NULL ELSE (ps_close_home - ps_home) / ps_home END AS odds_movement_home,
    CASE WHEN ps_draw = 0 THEN NULL ELSE (ps_close_draw - ps_draw) / ps_draw END AS odds_movement_draw,
    CASE WHEN ps_away = 0 THEN NULL ELSE (ps_close_away - ps_away) / ps_away END AS odds_movement_away
  FROM {source}
), b AS (
  SELECT *,
    CASE WHEN avg_odds_home = 0 THEN NULL ELSE 1.0 / avg_odds_home END AS implied_prob_home,
    CASE WHEN avg_odds_draw = 0 THEN NULL ELSE 1.0 / avg_odds_draw END AS implied_prob_draw,
    CASE WHEN avg_odds_away = 0 THEN NULL ELSE 1.0 / avg_odds_away END AS implied_prob_away,
    greatest(abs(odds_movement_home), abs(odds_movement_draw), abs(odds_movement_away)) AS odds_movement_abs_max
  FROM a
), c AS (
  SELECT *,
    implied_prob_home + implied_prob_draw + implied_prob_away - 1 AS overround,
    implied_prob_home / nullif(implied_prob_home + implied_prob_draw + implied_prob_away, 0) AS norm_prob_home,
    implied_prob_draw / nullif(implied_prob_home + implied_prob_draw + implied_prob_away, 0) AS norm_prob_draw,
    implied_prob_away / nullif(implied_prob_home + implied_prob_draw + implied_prob_away, 0) AS norm_prob_away
  FROM b
), d AS (
  SELECT *,
    CASE WHEN norm_prob_home IS NULL OR norm_prob_draw IS NULL OR norm_prob_away IS NULL THEN NULL
         WHEN norm_prob_home >= norm_prob_draw AND norm_prob_home >= norm_prob_away THEN 'H'
         WHEN norm_prob_draw >= norm_prob_away THEN 'D' ELSE 'A' END AS expected_result
  FROM c
)
SELECT row_id, avg_odds_home, avg_odds_draw, avg_odds_away,
  odds_movement_home, odds_movement_draw, odds_movement_away, odds_movement_abs_max,
  implied_prob_home, implied_prob_draw, implied_prob_away, overround,
  norm_prob_home, norm_prob_draw, norm_prob_away, expected_result,
  CASE WHEN coalesce(result = expected_result, false) THEN 0 ELSE 1 END AS result_surprise
FROM d
"""


ODDS_FEATURES_SQL = _odds_features_sql()
