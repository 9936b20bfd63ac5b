"""Rule flags of a processed match and their total.

Each flag is 0/1 and a NULL input gives 0.  A flag whose input column is
absent from the frame is left out.  The card flag needs the table-wide mean
and sample deviation of ``total_cards``: one global aggregate used as a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_THRESHOLDS, FLAG_COLUMNS, Thresholds
from matchguard.functions.columns import flag


def with_flags(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
               flags: tuple[str, ...] = FLAG_COLUMNS,
               stats_source: DataFrame | None = None) -> DataFrame:
    """Add the flags and their total.

    ``stats_source`` holds the same rows as ``df`` before columns that the
    card statistics do not need were added (for example before the form
    join), so the one-row statistics subquery does not replay that work.
    """
    cols = set(df.columns)
    t = thresholds
    out = {}
    if "flag_odds_movement" in flags and "odds_movement_abs_max" in cols:
        out["flag_odds_movement"] = flag(F.abs(F.col("odds_movement_abs_max")) > t.odds_movement)
    if "flag_result_surprise" in flags and "result_surprise" in cols:
        out["flag_result_surprise"] = flag(F.col("result_surprise") == 1)
    if "flag_streak_break" in flags and "home_win_streak" in cols:
        out["flag_streak_break"] = flag((F.col("home_win_streak") >= t.streak_break)
                                        & (F.col("result") == "A"))
    for side in ("home", "away"):
        name = f"flag_goals_anomaly_{side}"
        if name in flags and f"{side}_avg_goals_scored" in cols:
            out[name] = flag(F.col(f"{side}_goals")
                             > t.goals_anomaly_factor * F.col(f"{side}_avg_goals_scored"))
    if "flag_ht_result_changed" in flags and "ht_result_changed" in cols:
        out["flag_ht_result_changed"] = flag(F.col("ht_result_changed") == 1)
    df = df.withColumns(out)

    if "flag_cards_anomaly" in flags and "total_cards" in cols:
        stats = (stats_source if stats_source is not None else df).agg(F.struct(
                                F.avg("total_cards").alias("m"),
                                F.stddev_samp("total_cards").alias("s"))).scalar()
        mean, sd = stats["m"], stats["s"]
        z = F.try_divide(F.col("total_cards") - mean, sd)
        df = df.withColumn("flag_cards_anomaly",
                           F.when(sd > 0, flag(z > t.cards_z)).otherwise(F.lit(0)))
    present = [f for f in flags if f in df.columns]
    total = F.lit(0)
    for f in present:
        total = total + F.col(f)
    return df.withColumn("total_flags", total.cast("int"))


def integrity_flags(processed: DataFrame) -> DataFrame:
    return processed.select("match_id", *FLAG_COLUMNS, "total_flags")


# DuckDB statement of the flags over a relation ``{src}`` that already has
# the features and form columns.
FLAGS_TEMPLATE = """
WITH cs AS (SELECT avg(total_cards) AS cm, stddev_samp(total_cards) AS csd FROM {src}),
f AS (
  SELECT {src}.*,
    CASE WHEN coalesce(abs(odds_movement_abs_max) > 0.15, false) THEN 1 ELSE 0 END AS flag_odds_movement,
    CASE WHEN coalesce(result_surprise = 1, false) THEN 1 ELSE 0 END AS flag_result_surprise,
    CASE WHEN coalesce(home_win_streak >= 5 AND result = 'A', false) THEN 1 ELSE 0 END AS flag_streak_break,
    CASE WHEN coalesce(home_goals > 4 * home_avg_goals_scored, false) THEN 1 ELSE 0 END AS flag_goals_anomaly_home,
    CASE WHEN coalesce(away_goals > 4 * away_avg_goals_scored, false) THEN 1 ELSE 0 END AS flag_goals_anomaly_away,
    CASE WHEN coalesce(ht_result_changed = 1, false) THEN 1 ELSE 0 END AS flag_ht_result_changed,
    CASE WHEN cs.csd > 0 AND coalesce((total_cards - cs.cm) / cs.csd > 2, false) THEN 1 ELSE 0 END AS flag_cards_anomaly
  FROM {src} CROSS JOIN cs
)
SELECT *, (flag_odds_movement + flag_result_surprise + flag_streak_break + flag_goals_anomaly_home
  + flag_goals_anomaly_away + flag_ht_result_changed + flag_cards_anomaly)::INTEGER AS total_flags
FROM f
"""
