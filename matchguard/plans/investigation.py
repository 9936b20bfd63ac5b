"""Evidence for investigators: late money, repeated alerts, stakes, unlikely goals and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_THRESHOLDS
from matchguard.functions.columns import blank_to_null
from matchguard.functions.distributions import binomial_tail_udf
from matchguard.operators import drift, goal_model, scoring, standings
from matchguard.operators.cleaning import keep_first
from matchguard.operators.scoring import BLEND_SCORES_SQL
from matchguard.operators.statistics import false_discovery_rate
from matchguard.plans.ingest import processed_merged_league
from matchguard.plans.league import processed_league
from matchguard.plans.league_sql import PROCESSED_LEAGUE_SQL
from matchguard.plans.scores import score_table
from matchguard.session import materialize, ship_package

OUTCOMES = {"home": "H", "draw": "D", "away": "A"}


def late_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and direction of late price moves: foretold and actual wins, and returns of a bet.

    Prices that fell by more than the movement threshold from opening to closing are
    ``shortened``, those that rose by more have ``drifted``.  Only matches with all six
    prices count; each gives three outcomes.
    """
    prices = [f"{source}_{o}" for source in ("ps", "ps_close") for o in OUTCOMES]
    matches = processed_league(spark, data_dir, "league_code", "result", *prices)
    for price in prices:
        matches = matches.where((F.col(price) > 0) & (F.col(price) < float("inf")))    # not NaN either
    total = {source: sum((1 / F.col(f"{source}_{o}") for o in OUTCOMES), F.lit(0.0)) for source in ("ps", "ps_close")}
    outcomes = matches.select("league_code", F.inline(F.array(*[F.struct(
        F.col(f"ps_{o}").alias("opening"), F.col(f"ps_close_{o}").alias("closing"),
        (1 / F.col(f"ps_{o}") / total["ps"]).alias("open_prob"), (1 / F.col(f"ps_close_{o}") / total["ps_close"]).alias("close_prob"),
        (F.col("result") == won).cast("int").alias("won")) for o, won in OUTCOMES.items()])))
    change, limit = (F.col("closing") - F.col("opening")) / F.col("opening"), DEFAULT_THRESHOLDS.odds_movement
    move = F.when(change < -limit, "shortened").when(change > limit, "drifted").otherwise("steady")
    return outcomes.groupBy("league_code", move.alias("move")).agg(
        F.count("*").alias("outcomes"), F.avg("open_prob").alias("open_prob"), F.avg("close_prob").alias("close_prob"),
        F.avg("won").alias("won_share"), F.avg(F.col("won") * F.col("opening") - 1).alias("open_return"),
        F.avg(F.col("won") * F.col("closing") - 1).alias("close_return"))


def alert_excess(scores: DataFrame) -> DataFrame:
    """Teams against the alert rate of their league, with the chance of as many alerts or more.

    ``scores`` are those of one run.  A match that was landed twice counts once.
    """
    ship_package(scores.sparkSession)
    match = ["date", "home_team", "away_team"]
    kept = keep_first(scores.where("alert_level is not null").select("match_id", *match, "league_code", "alert_level"),
                      match, ["match_id"])
    matches = materialize(kept.withColumn("alert", F.col("alert_level").isin("suspicious", "high_alert").cast("long")))
    rates = matches.groupBy(F.col("league_code").alias("league")).agg(F.avg("alert").alias("rate"))
    teams = (matches.select("league_code", "alert", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
             .where(blank_to_null("team").isNotNull())
             .groupBy("league_code", "team").agg(F.count("*").alias("matches"), F.sum("alert").alias("alerts")))
    known = teams.join(F.broadcast(rates), F.col("league_code").eqNullSafe(F.col("league")))     # one row per league
    known = materialize(known.select("league_code", "team", "matches", "alerts", (F.col("matches") * F.col("rate")).alias("expected_alerts"),
                                     binomial_tail_udf("alerts", "matches", "rate").alias("p_value")))
    return false_discovery_rate(known, "p_value").select(*known.columns, "q_value")


def team_alert_excess(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Teams whose matches raise alerts more often than their league explains, for one run."""
    return alert_excess(scoring.one_run(score_table(spark, data_dir), run_id))


def standings_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """League position of both sides before each match, which shows how much was at stake."""
    return standings.standings_before(processed_league(
        spark, data_dir, "match_id", "date", *standings.LEAGUE, "home_team", "away_team", "home_goals", "away_goals", "result"))


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals of each side against those expected from both teams' strength that season."""
    return goal_model.expected_goals(processed_league(
        spark, data_dir, "match_id", *goal_model.PAIR, "home_goals", "away_goals"), DEFAULT_THRESHOLDS.goals_deviation)


def scorer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each scorer feature in newly landed matches has moved from the stage's, per league."""
    matches = processed_merged_league(spark, data_dir)
    return drift.feature_drift(matches.withColumn("is_new", F.col("src_rank") == 1), "is_new")


# DuckDB statements of the views above.
LATE_MONEY_SQL = f"""
WITH p AS (SELECT c.league_code, c.result, m.* EXCLUDE (league_code, result)
           FROM ({PROCESSED_LEAGUE_SQL}) c JOIN league_matches m ON m.row_id = c.match_id
           WHERE {" AND ".join(f"m.{s}_{o} > 0 AND isfinite(m.{s}_{o})" for s in ("ps", "ps_close") for o in OUTCOMES)}),
t AS (SELECT *, 1 / ps_home + 1 / ps_draw + 1 / ps_away AS t1,
        1 / ps_close_home + 1 / ps_close_draw + 1 / ps_close_away AS t2 FROM p),
o AS ({" UNION ALL ".join(f"SELECT league_code, ps_{o} AS o, ps_close_{o} AS c, t1, t2, (result = '{w}')::INT AS won FROM t"
                          for o, w in OUTCOMES.items())})
SELECT league_code, CASE WHEN (c - o) / o < -0.15 THEN 'shortened' WHEN (c - o) / o > 0.15 THEN 'drifted' ELSE 'steady' END AS move,
  count(*) AS outcomes, avg(1 / o / t1) AS open_prob, avg(1 / c / t2) AS close_prob, avg(won) AS won_share,
  avg(CASE won WHEN 1 THEN o - 1 ELSE -1 END) AS open_return, avg(CASE won WHEN 1 THEN c - 1 ELSE -1 END) AS close_return
FROM o GROUP BY ALL
"""

TEAM_ALERT_EXCESS_SQL = f"""
WITH b AS ({BLEND_SCORES_SQL}),
m AS (SELECT *, (alert_level IN ('suspicious', 'high_alert'))::INT AS alert
      FROM b WHERE run_id = (SELECT max(run_id) FROM b) AND alert_level IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY date, home_team, away_team ORDER BY match_id) = 1),
r AS (SELECT league_code, avg(alert) AS r FROM m GROUP BY league_code),
t AS (SELECT league_code, team, count(*) AS n, sum(alert)::BIGINT AS k
      FROM (SELECT match_id, league_code, alert, home_team AS team FROM m
            UNION SELECT match_id, league_code, alert, away_team FROM m)
      WHERE trim(team) <> '' GROUP BY league_code, team),
p AS (SELECT t.*, r, CASE WHEN k = 0 OR r = 1 THEN 1 ELSE least(1, list_sum(list_transform(range(k, n + 1),
        lambda i: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln(r) + (n - i) * ln(1 - r))))) END AS p
      FROM t JOIN r ON t.league_code IS NOT DISTINCT FROM r.league_code),
c AS (SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS rate FROM p)
SELECT league_code, team, n AS matches, k AS alerts, n * r AS expected_alerts, p AS p_value,
  min(rate) OVER (ORDER BY p RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q_value
FROM c
"""

STANDINGS_BEFORE_MATCH_SQL = f"""
WITH p AS (SELECT * FROM ({PROCESSED_LEAGUE_SQL}) WHERE date IS NOT NULL),
s AS (SELECT season, league_code, date, home_team AS team, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
        coalesce(home_goals, 0) AS f, coalesce(away_goals, 0) AS a FROM p
      UNION ALL SELECT season, league_code, date, away_team, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END,
        coalesce(away_goals, 0), coalesce(home_goals, 0) FROM p),
g AS (SELECT * FROM (SELECT DISTINCT season, league_code, team FROM s)
      JOIN (SELECT DISTINCT season, league_code, date FROM s) USING (season, league_code)),
t AS (SELECT season, league_code, team, g.date, count(s.points)::INT AS played, coalesce(sum(s.points), 0)::INT AS points,
        coalesce(sum(f - a), 0) AS difference, coalesce(sum(f), 0) AS scored
      FROM g LEFT JOIN s USING (season, league_code, team) WHERE s.date < g.date GROUP BY ALL
      UNION ALL SELECT season, league_code, team, date, 0, 0, 0, 0 FROM g
      WHERE NOT EXISTS (FROM s WHERE (s.season, s.league_code, s.team) = (g.season, g.league_code, g.team) AND s.date < g.date)),
r AS (SELECT *, rank() OVER (PARTITION BY season, league_code, date ORDER BY points DESC, difference DESC, scored DESC)::INT AS position,
        count(*) OVER (PARTITION BY season, league_code, date)::INT AS teams FROM t)
SELECT match_id, p.date, p.season, p.league_code, home_team, away_team, h.teams, h.played AS home_played, h.points AS home_points,
  h.position AS home_position, a.played AS away_played, a.points AS away_points, a.position AS away_position
FROM p JOIN r h ON (h.season, h.league_code, h.date, h.team) = (p.season, p.league_code, p.date, p.home_team)
JOIN r a ON (a.season, a.league_code, a.date, a.team) = (p.season, p.league_code, p.date, p.away_team)
"""
