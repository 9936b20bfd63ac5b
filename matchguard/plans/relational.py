"""The relational tables of the integrity screen and their data-quality report.

Wide processed rows are split into ``matches``, ``betting_odds`` (one row
per match and bookmaker with an opening price), ``match_stats`` and
``integrity_scores``.  The constraint report counts violations of the
declared not-null, check, primary-key and foreign-key rules with one
aggregate per table and anti-joins for the foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import ALERT_LEVELS, BOOKMAKERS, FLAG_COLUMNS
from matchguard.functions.columns import number_or_null
from matchguard.operators import reports, scoring
from matchguard.plans.league import processed_league
from matchguard.plans.scores import score_table
from matchguard.session import output_root, write_table

# Columns of processed matches that the tables below are made of.
SOURCE_COLUMNS = {"odds_movement_home", "odds_movement_draw", "odds_movement_away", "b365_over25", "b365_under25",
                  "ps_close_home", "ps_close_draw", "ps_close_away", *FLAG_COLUMNS,
                  *(f"{b}_{o}" for b in BOOKMAKERS for o in ("home", "draw", "away"))}

MATCH_COLUMNS = ("match_id", "season", "league_code", "date", "time", "home_team", "away_team",
                 "home_goals", "away_goals", "result", "ht_home_goals", "ht_away_goals",
                 "ht_result", "referee")
STATS_SIDES = ("shots", "shots_on_target", "corners", "fouls", "yellow_cards", "red_cards")
ODDS_COLUMNS = ("match_id", "bookmaker", "home_win_odds", "draw_odds", "away_win_odds",
                "over25_odds", "under25_odds", "home_win_close", "draw_close", "away_win_close",
                "odds_movement_home", "odds_movement_draw", "odds_movement_away")


def _col(df: DataFrame, name: str, dtype: str = "double"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def matches_table(processed: DataFrame) -> DataFrame:
    return processed.select(*[_col(processed, c, "string") for c in MATCH_COLUMNS])


def match_stats_table(processed: DataFrame) -> DataFrame:
    return processed.select("match_id", *[_col(processed, f"{side}_{k}", "int")
                                          for side in ("home", "away") for k in STATS_SIDES])


def betting_odds_table(processed: DataFrame) -> DataFrame:
    """One row per match and bookmaker that has at least one opening price."""
    def book(b: str):
        is_b365, is_ps = b == "b365", b == "ps"
        over = number_or_null(_col(processed, "b365_over25", "string")) if is_b365 else F.lit(None)
        under = number_or_null(_col(processed, "b365_under25", "string")) if is_b365 else F.lit(None)
        return F.struct(
            F.lit(b).alias("bookmaker"),
            _col(processed, f"{b}_home").alias("home_win_odds"),
            _col(processed, f"{b}_draw").alias("draw_odds"),
            _col(processed, f"{b}_away").alias("away_win_odds"),
            over.cast("double").alias("over25_odds"), under.cast("double").alias("under25_odds"),
            *[(_col(processed, f"ps_close_{o}") if is_ps else F.lit(None).cast("double"))
              .alias(f"{name}_close") for o, name in (("home", "home_win"), ("draw", "draw"),
                                                       ("away", "away_win"))],
            *[(_col(processed, f"odds_movement_{o}") if is_ps else F.lit(None).cast("double"))
              .alias(f"odds_movement_{o}") for o in ("home", "draw", "away")])

    rows = processed.select("match_id", F.inline(F.array(*[book(b) for b in BOOKMAKERS])))
    return rows.where(F.col("home_win_odds").isNotNull() | F.col("draw_odds").isNotNull()
                      | F.col("away_win_odds").isNotNull()).select(*ODDS_COLUMNS)


def integrity_scores_table(processed: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores of one run with the flags raised as JSON reasons; sub-scores default to 0."""
    reasons = reports.alert_reasons(processed).select("match_id", "reasons_json")
    return (scores.join(reasons, "match_id", "left")
            .select("match_id", "integrity_score", "alert_level",
                    *[F.lit(0.0).alias(c) for c in ("odds_score", "form_score", "goals_score",
                                                     "cards_score", "timing_score")],
                    F.col("iso_score"), F.col("rf_score"), F.col("lr_score"),
                    F.coalesce(F.col("reasons_json"), F.lit("[]")).alias("alert_reasons"),
                    F.lit(False).alias("reviewed")))


def relational_tables(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Write the four tables; return ``betting_odds``."""
    processed = _source_rows(spark, data_dir)
    root = output_root(spark)
    write_table(matches_table(processed), root, "matches")
    write_table(match_stats_table(processed), root, "match_stats")
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    write_table(integrity_scores_table(processed, scores), root, "integrity_scores")
    return write_table(betting_odds_table(processed), root, "betting_odds").select(*ODDS_COLUMNS)


def _source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the stored processed table that the tables need."""
    processed = processed_league(spark, data_dir)
    wanted = {*SOURCE_COLUMNS, *MATCH_COLUMNS, *(f"{s}_{k}" for s in ("home", "away") for k in STATS_SIDES)}
    return processed.select(*[c for c in processed.columns if c in wanted])


def violations(matches: DataFrame, odds: DataFrame, scores: DataFrame) -> DataFrame:
    """Violations per declared constraint, 0 when none."""
    valid = ["H", "A", "D"]
    m = matches.agg(
        F.count_if(F.col("season").isNull()).alias("matches_season_not_null"),
        F.count_if(F.col("date").isNull()).alias("matches_date_not_null"),
        F.count_if(F.col("home_team").isNull()).alias("matches_home_team_not_null"),
        F.count_if(F.col("away_team").isNull()).alias("matches_away_team_not_null"),
        F.count_if(F.col("result").isNotNull() & ~F.col("result").isin(valid)).alias("matches_result_check"),
        F.count_if(F.col("ht_result").isNotNull() & ~F.col("ht_result").isin(valid))
        .alias("matches_ht_result_check"))
    dup = (matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("matches_pk")))
    keys = matches.select("match_id").distinct()
    odds_fk = odds.join(keys, "match_id", "left_anti").agg(F.count(F.lit(1)).alias("betting_odds_fk"))
    scores_fk = scores.join(keys, "match_id", "left_anti").agg(
        F.count(F.lit(1)).alias("integrity_scores_fk"))
    s = scores.agg(
        F.count_if(F.col("integrity_score").isNull()).alias("integrity_scores_score_not_null"),
        F.count_if(F.col("alert_level").isNotNull() & ~F.col("alert_level").isin(list(ALERT_LEVELS)))
        .alias("integrity_scores_alert_check"))
    one = m.select("*", dup.scalar().alias("matches_pk"), odds_fk.scalar().alias("betting_odds_fk"),
                   scores_fk.scalar().alias("integrity_scores_fk"),
                   s.select("integrity_scores_score_not_null").scalar().alias("integrity_scores_score_not_null"),
                   s.select("integrity_scores_alert_check").scalar().alias("integrity_scores_alert_check"))
    names = ["matches_season_not_null", "matches_date_not_null", "matches_home_team_not_null",
             "matches_away_team_not_null", "matches_result_check", "matches_ht_result_check",
             "matches_pk", "betting_odds_fk", "integrity_scores_fk",
             "integrity_scores_score_not_null", "integrity_scores_alert_check"]
    one = one.select(*[F.coalesce(F.col(n).cast("long"), F.lit(0)).alias(n) for n in names])
    return one.unpivot([], names, "constraint_name", "violations")


def constraint_violations(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Data-quality report over the relational tables built from processed matches."""
    processed = _source_rows(spark, data_dir)
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    return violations(matches_table(processed), betting_odds_table(processed),
                      integrity_scores_table(processed, scores))
