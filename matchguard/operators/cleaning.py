"""Cleaning of landed match rows.

Steps, in order: drop incomplete rows, strip team names, coerce goals,
normalize the result, floor negative prices at zero, keep the first row per
match.  The dedupe is an aggregate of the minimum ``(order, row)`` struct per
key, so duplicates of a hot match collapse in the map-side partial aggregate
before any shuffle instead of piling into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchguard.functions.columns import goals_int, has_text, strip

_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType, T.ShortType)
GOAL_COLUMNS = ("home_goals", "away_goals", "ht_home_goals", "ht_away_goals")


def price_columns(df: DataFrame) -> list[str]:
    """Numeric columns that hold a price or probability.

    Names ending in ``_home``, ``_draw`` or ``_away``, or containing ``odds``
    or ``prob``.
    """
    out = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, _NUMERIC):
            continue
        n = f.name
        if n.endswith(("_home", "_draw", "_away")) or "odds" in n or "prob" in n:
            out.append(n)
    return out


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing a team, a goal count or the result (null or blank)."""
    required = [c for c in ("home_team", "away_team", "home_goals", "away_goals", "result")
                if c in df.columns]
    cond = F.lit(True)
    for c in required:
        if dict(df.dtypes)[c] == "string":
            cond = cond & has_text(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_teams_results(df: DataFrame) -> DataFrame:
    out = {c: strip(c) for c in ("home_team", "away_team") if c in df.columns}
    out["result"] = F.upper(strip("result"))
    return df.withColumns(out).where(F.col("result").isin("H", "A", "D"))


def coerce_goals(df: DataFrame) -> DataFrame:
    """Goal text to integers; unreadable text becomes NULL and the row stays."""
    return df.withColumns({c: goals_int(c) for c in GOAL_COLUMNS
                           if c in df.columns and dict(df.dtypes)[c] == "string"})


def clip_prices(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Floor negative prices at 0; NULL stays NULL."""
    cols = columns if columns is not None else price_columns(df)
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0).cast(dict(df.dtypes)[c]))
                           .otherwise(F.col(c)) for c in cols})


def keep_first(df: DataFrame, keys: list[str], order: list[str],
               unique: list[str] | None = None) -> DataFrame:
    """Keep, per key (NULLs equal), the row with the smallest ``order`` tuple.

    ``unique`` names columns that settle equal ``order`` values (default: none).
    Reads its input once: Spark cuts each key to its first row before the
    shuffle, so a hot key sends one row per task.
    """
    first = Window.partitionBy(*keys).orderBy(*order, *(u for u in unique or [] if u not in order))
    return df.withColumn("__nth", F.row_number().over(first)).where("__nth = 1").drop("__nth")


def clean_values(df: DataFrame) -> DataFrame:
    """The value rewrites of cleaning: stripped names, normalized result, goals, prices."""
    return clip_prices(coerce_goals(normalize_teams_results(df)))


def clean_league_rows(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """All cleaning steps in order; ``order`` picks the first row of a match."""
    df = drop_incomplete(df)
    df = normalize_teams_results(df)
    df = coerce_goals(df)
    df = clip_prices(df)
    return keep_first(df, ["date", "home_team", "away_team"], order or ["row_id"])


CLEAN_COLUMNS = ("match_id", "date", "season", "league_code", "home_team", "away_team",
                 "home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "result",
                 "ps_home", "ps_close_home", "b365_home")


def clean_matches(stage: DataFrame) -> DataFrame:
    """Cleaned landed league rows, one per match, with ``match_id = row_id``."""
    return clean_league_rows(stage).withColumn("match_id", F.col("row_id"))


# DuckDB statement of the cleaning over the landed table.  ``{extra}`` lets
# callers carry more columns through; ``{source}`` names the input relation.
CLEAN_MATCHES_TEMPLATE = r"""
WITH s AS (
  SELECT *,
    regexp_replace(home_team, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS ht_s,
    regexp_replace(away_team, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS at_s,
    upper(regexp_replace(result, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS res_s
  FROM {source}
), k AS (
  SELECT * FROM s
  WHERE coalesce(ht_s, '') <> '' AND coalesce(at_s, '') <> ''
    AND coalesce(regexp_replace(home_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') <> ''
    AND coalesce(regexp_replace(away_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') <> ''
    AND coalesce(res_s, '') <> '' AND res_s IN ('H', 'A', 'D')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, ht_s, at_s ORDER BY row_id) AS rn FROM k
)
SELECT row_id AS match_id, date, season, league_code, ht_s AS home_team, at_s AS away_team,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(home_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS home_goals,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(away_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS away_goals,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(ht_home_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS ht_home_goals,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(ht_away_goals, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS ht_away_goals,
  res_s AS result,
  CASE WHEN ps_home < 0 THEN 0 ELSE ps_home END AS ps_home,
  CASE WHEN ps_close_home < 0 THEN 0 ELSE ps_close_home END AS ps_close_home,
  CASE WHEN b365_home < 0 THEN 0 ELSE b365_home END AS b365_home{extra}
FROM r WHERE rn = 1
"""

CLEAN_MATCHES_SQL = CLEAN_MATCHES_TEMPLATE.format(source="league_matches", extra="")
