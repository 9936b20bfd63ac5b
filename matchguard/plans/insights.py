"""Further views of matches and scores: referees, bookmakers, alerts and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.config import BOOKMAKERS
from matchguard.functions.columns import blank_to_null, flag, goals_int, strip
from matchguard.operators import cleaning, form
from matchguard.operators.cleaning import CLEAN_MATCHES_SQL
from matchguard.operators.scoring import BLEND_SCORES_SQL
from matchguard.plans.league import processed_league
from matchguard.plans.league_sql import PROCESSED_LEAGUE_SQL
from matchguard.plans.scores import score_table
from matchguard.session import materialize
from matchguard.sources import league_csv, tables


def referee_card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of each match against its referee's own average, and a flag above two deviations.

    Referees are averaged first and joined back, so the matches of a busy one never meet
    in one task.  Matches without a referee have no average.
    """
    matches = materialize(processed_league(spark, data_dir, "match_id", "referee", "total_cards").select(
        "match_id", blank_to_null("referee").alias("referee"), "total_cards"))
    averages = matches.where(F.col("referee").isNotNull()).groupBy("referee").agg(
        F.count("total_cards").alias("referee_matches"), F.avg("total_cards").alias("referee_avg_cards"),
        F.stddev_samp("total_cards").alias("deviation"))
    excess = F.col("total_cards") - F.col("referee_avg_cards")
    return matches.join(averages, "referee", "left").select(
        "match_id", "referee", "total_cards", "referee_matches", "referee_avg_cards", excess.alias("excess_cards"),
        flag(F.try_divide(excess, F.col("deviation")) > 2).alias("flag_referee_cards"))


def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well opening and closing prices foretold results, per source and league.

    A source's prices count where all three are finite and above 0; their inverses,
    scaled to sum 1, are its probabilities of a home win, a draw and an away win.
    """
    def prices(source: str):
        return F.struct(F.lit(source).alias("source"), *[
            F.col(f"{source}_{o}").alias(name) for o, name in (("home", "h"), ("draw", "d"), ("away", "a"))])

    columns = [f"{s}_{o}" for s in (*BOOKMAKERS, "ps_close") for o in ("home", "draw", "away")]
    rows = processed_league(spark, data_dir, "league_code", "result", *columns).select(
        "league_code", "result", F.inline(F.array(*[prices(s) for s in (*BOOKMAKERS, "ps_close")])))
    for price in ("h", "d", "a"):
        # NaN sorts above infinity, so it fails the second test.
        rows = rows.where((F.col(price) > 0) & (F.col(price) < float("inf")))
    total = 1 / F.col("h") + 1 / F.col("d") + 1 / F.col("a")
    rows = rows.withColumn("total", total)
    outcomes = {"H": "h", "D": "d", "A": "a"}
    error = sum((F.pow(1 / F.col(price) / F.col("total") - (F.col("result") == outcome).cast("int"), 2)
                 for outcome, price in outcomes.items()), F.lit(0.0))
    won = F.when(F.col("result") == "H", F.col("h")).when(F.col("result") == "D", F.col("d")).otherwise(F.col("a"))
    favourite = (F.when((F.col("h") <= F.col("d")) & (F.col("h") <= F.col("a")), "H")
                 .when(F.col("d") <= F.col("a"), "D").otherwise("A"))
    return rows.groupBy("source", "league_code").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(F.col("total") - 1).alias("overround"),
        F.avg(error).alias("brier_score"), F.avg(-F.log(1 / won / F.col("total"))).alias("log_loss"),
        F.avg((favourite == F.col("result")).cast("double")).alias("favourite_share"))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches that became an alert, or stopped being one, with each scoring run.

    A match is compared with the latest earlier run that gave it a level.
    """
    runs = Window.partitionBy("match_id").orderBy("run_id")
    scores = score_table(spark, data_dir).where(F.col("alert_level").isNotNull())
    alert = F.col("alert_level").isin("suspicious", "high_alert")
    rows = scores.withColumn("alert", alert).withColumns({
        "previous_run_id": F.lag("run_id").over(runs), "previous_level": F.lag("alert_level").over(runs),
        "previous_score": F.lag("integrity_score").over(runs),
        "before": F.coalesce(F.lag("alert").over(runs), F.lit(False))})
    return rows.where(F.col("alert") != F.col("before")).select(
        "run_id", "match_id", F.when(F.col("alert"), "raised").otherwise("cleared").alias("change"), "date",
        "home_team", "away_team", "season", "league_code", "alert_level", "integrity_score", "previous_run_id",
        "previous_level", "previous_score")


def team_form_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form before each cleaned match, with a history that starts anew every season.

    Matches without a season share a history of their own.
    """
    clean = cleaning.clean_matches(tables.league_stage(spark, data_dir))
    keyed = clean.withColumn("season_key", F.coalesce(F.concat(F.lit("="), "season"), F.lit("")))
    found = form.form_columns(keyed, extra_partition=("season_key",))
    season = F.when(F.col("season_key") != "", F.expr("substring(season_key, 2)"))
    return found.select("match_id", season.alias("season"), *form.FORM_COLUMNS)


def corrections(stage: DataFrame, lines: DataFrame) -> DataFrame:
    """Each landed copy of a match whose score or result differs from the copy before it.

    Copies are stage rows and the lines of every landing, in order of landing, stage rows
    first.  Copies without a date, teams, both goals or a result are left out.
    """
    landed = league_csv.typed_rows(league_csv.split_lines(lines, every_landing=True))
    fields = ("date", "season", "league_code", "landed_at", "home_team", "away_team", "home_goals", "away_goals",
              "result")
    copies = stage.select(F.lit(0).alias("nth"), F.lit("stage").alias("source"), F.col("row_id").alias("source_id"),
                          *fields).unionByName(
        landed.select(F.lit(1).alias("nth"), F.lit("landing").alias("source"), F.col("line_id").alias("source_id"),
                      *fields))
    copies = copies.withColumns({
        "home_team": blank_to_null("home_team"), "away_team": blank_to_null("away_team"),
        "home_goals": goals_int("home_goals"), "away_goals": goals_int("away_goals"),
        "result": F.upper(strip("result"))}).where(F.col("result").isin("H", "A", "D")).dropna(
        subset=["date", "home_team", "away_team", "home_goals", "away_goals"])
    values = ("home_goals", "away_goals", "result")
    order = Window.partitionBy("date", "home_team", "away_team").orderBy("landed_at", "nth", "source_id")
    before = copies.withColumn("old", F.lag(F.struct(*values)).over(order))
    return before.where(F.col("old").isNotNull() & (F.col("old") != F.struct(*values))).select(
        "source", "source_id", "date", "home_team", "away_team", "season", "league_code", "landed_at",
        *[c for v in values for c in (F.col("old")[v].alias(f"old_{v}"), F.col(v).alias(f"new_{v}"))])


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of corrected league results over the stage and all landings."""
    return corrections(tables.league_stage(spark, data_dir), tables.league_lines(spark, data_dir))


# DuckDB statements of the views above.
REFEREE_CARD_PROFILE_SQL = rf"""
WITH p AS (SELECT q.match_id, q.total_cards,
             nullif(regexp_replace(m.referee, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') AS referee
           FROM ({PROCESSED_LEAGUE_SQL}) q JOIN league_matches m ON m.row_id = q.match_id),
r AS (SELECT referee, count(total_cards) AS n, avg(total_cards) AS m, stddev_samp(total_cards) AS s
      FROM p WHERE referee IS NOT NULL GROUP BY referee)
SELECT match_id, p.referee, total_cards, n AS referee_matches, m AS referee_avg_cards,
  total_cards - m AS excess_cards,
  coalesce(CASE WHEN s > 0 THEN (total_cards - m) / s > 2 END, false)::INTEGER AS flag_referee_cards
FROM p LEFT JOIN r ON p.referee = r.referee
"""

BOOKMAKER_ACCURACY_SQL = "WITH p AS (SELECT c.league_code, c.result, m.* EXCLUDE (league_code, result) FROM (" + (
    PROCESSED_LEAGUE_SQL) + ") c JOIN league_matches m ON m.row_id = c.match_id), s AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source, league_code, result, {s}_home AS h, {s}_draw AS d, {s}_away AS a FROM p"
    for s in (*BOOKMAKERS, "ps_close")) + """
), v AS (SELECT *, 1 / h + 1 / d + 1 / a AS t FROM s
         WHERE h > 0 AND d > 0 AND a > 0 AND isfinite(h) AND isfinite(d) AND isfinite(a))
SELECT source, league_code, count(*) AS matches, avg(t - 1) AS overround,
  avg((1 / h / t - (result = 'H')::INT) ** 2 + (1 / d / t - (result = 'D')::INT) ** 2
      + (1 / a / t - (result = 'A')::INT) ** 2) AS brier_score,
  avg(-ln(1 / CASE result WHEN 'H' THEN h WHEN 'D' THEN d ELSE a END / t)) AS log_loss,
  avg((result = CASE WHEN h <= least(d, a) THEN 'H' WHEN d <= a THEN 'D' ELSE 'A' END)::INT) AS favourite_share
FROM v GROUP BY source, league_code
"""

ALERT_CHANGES_SQL = f"""
WITH s AS (SELECT *, alert_level IN ('suspicious', 'high_alert') AS alert FROM ({BLEND_SCORES_SQL})
           WHERE alert_level IS NOT NULL),
l AS (SELECT *, lag(run_id) OVER w AS previous_run_id, lag(alert_level) OVER w AS previous_level,
        lag(integrity_score) OVER w AS previous_score, coalesce(lag(alert) OVER w, false) AS before
      FROM s WINDOW w AS (PARTITION BY match_id ORDER BY run_id))
SELECT run_id, match_id, CASE WHEN alert THEN 'raised' ELSE 'cleared' END AS change, date, home_team, away_team,
  season, league_code, alert_level, integrity_score, previous_run_id, previous_level, previous_score
FROM l WHERE alert <> before
"""

# Adding the season to the team names starts a new history with each season.
TEAM_FORM_BY_SEASON_SQL = f"""
WITH clean AS ({CLEAN_MATCHES_SQL}),
seasonal AS (SELECT * REPLACE (concat(season, '|', home_team) AS home_team, concat(season, '|', away_team) AS away_team)
             FROM clean)
SELECT f.*, c.season FROM ({form.TEAM_FORM_TEMPLATE.format(clean='seasonal')}) f JOIN clean c USING (match_id)
"""
