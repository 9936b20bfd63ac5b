"""Registered report queries over the processed feeds and the score table.

Each function takes ``(spark, data_dir)``, builds the processed feed(s) it
needs from the raw tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.config import EXPECTED_LEAGUES, FLAG_COLUMNS
from matchguard.functions.histogram import equal_width_histogram, fixed_edge_histogram
from matchguard.functions.quantiles import exact_quantiles
from matchguard.functions.ranks import prefix_counts
from matchguard.functions.columns import strip
from matchguard.operators import cleaning, labels, reports, scoring, statistics
from matchguard.operators.cup import readable
from matchguard.operators.form import team_season_form as season_form
from matchguard.plans.cup import processed_cup
from matchguard.plans.league import processed_league
from matchguard.plans.scores import score_histogram, score_table
from matchguard.session import materialize
from matchguard.sources import tables

# ---------------------------------------------------------------------------
# League reports
# ---------------------------------------------------------------------------


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each flag fires, and how many matches carry any flag."""
    return reports.flag_summary(processed_league(spark, data_dir, *FLAG_COLUMNS, "total_flags"))


def flag_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per number of flags (0-5 always shown), with the share at 3+."""
    return reports.flag_count_distribution(processed_league(spark, data_dir, "total_flags"))


def flags_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flags per match by league, highest first."""
    return reports.flags_by_league(processed_league(spark, data_dir, "league_code", "total_flags"))


def odds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of each consensus price."""
    return reports.odds_summary(processed_league(spark, data_dir, "avg_odds_home", "avg_odds_draw", "avg_odds_away"))


def movement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the largest price movement and its count above 15%."""
    return reports.movement_profile(processed_league(spark, data_dir, "odds_movement_abs_max"))


def winsorized_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest price movement capped at its 99th percentile, in 50 bins."""
    return reports.winsorized_histogram(processed_league(spark, data_dir, "odds_movement_abs_max"))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time result against half-time change."""
    return reports.contingency_table(processed_league(spark, data_dir, "result", "ht_result_changed"))


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of result and half-time change."""
    return statistics.chi_square(reports.contingency_table(processed_league(spark, data_dir, "result", "ht_result_changed")))


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the seven flags."""
    return statistics.flag_correlation(processed_league(spark, data_dir, *FLAG_COLUMNS))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts for goals, cards, movement, fouls."""
    return statistics.iqr_outliers(processed_league(spark, data_dir, *statistics.OUTLIER_MEASURES))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-score outlier counts for goals, cards, movement, fouls."""
    return statistics.zscore_outliers(processed_league(spark, data_dir, *statistics.OUTLIER_MEASURES))


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """U test of the largest movement, surprise versus expected results."""
    return statistics.mann_whitney(processed_league(spark, data_dir, "odds_movement_abs_max", "result_surprise"))


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """H test of flags per match across leagues."""
    return statistics.kruskal_wallis(processed_league(spark, data_dir, "league_code", "total_flags"))


def spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of goals, cards, fouls and corners, pairwise."""
    return statistics.spearman_pairs(processed_league(
        spark, data_dir, *{c for pair in statistics.SPEARMAN_PAIRS for c in pair}))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of total goals per league and season."""
    return statistics.normality_test(processed_league(spark, data_dir, "match_id", "league_code", "season", "total_goals"))


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raised flags per match, as an array and as JSON text."""
    return reports.alert_reasons(processed_league(spark, data_dir, "match_id", *FLAG_COLUMNS))


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """An exact-size seeded sample of processed league matches."""
    return reports.seeded_sample(processed_league(spark, data_dir, "match_id", "date"), n, seed).select("match_id", "date")


def movement_quantiles_approx(spark: SparkSession, data_dir: str,
                              qs=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate movement percentiles (rank error 1/accuracy) per league, and of all matches with a NULL league."""
    return movement_quantiles(processed_league(spark, data_dir, "league_code", "odds_movement_abs_max"), qs, accuracy)


def movement_quantiles(matches: DataFrame, qs=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``odds_movement_abs_max``; matches without a league count among all matches only."""
    per = matches.where(F.col("odds_movement_abs_max").isNotNull()).rollup("league_code").agg(
        F.grouping("league_code").alias("all"),
        F.percentile_approx("odds_movement_abs_max", list(qs), accuracy).alias("v"))
    return per.where((F.col("all") == 1) & F.col("v").isNotNull() | F.col("league_code").isNotNull()).select("league_code", F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))))


def team_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: record, goals, averages, last five and closing streaks."""
    return season_form(processed_league(
        spark, data_dir, "match_id", "date", "season", "home_team", "away_team", "home_goals", "away_goals", "result"))


# ---------------------------------------------------------------------------
# Both feeds
# ---------------------------------------------------------------------------


def _feeds(spark: SparkSession, data_dir: str, *league_columns: str) -> list[tuple[str, DataFrame]]:
    return [("league", processed_league(spark, data_dir, *league_columns)), ("cup", processed_cup(spark, data_dir))]


def _teams(df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array("home_team", "away_team")).alias("team")).where(
        F.col("team").isNotNull())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range and distinct seasons, leagues, stadiums, countries, teams."""
    out = []
    for feed, df in _feeds(spark, data_dir, "date", "season", "league_code", "home_team", "away_team"):
        d = F.to_date("date")
        base = df.agg(F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"),
                      F.max(d).alias("last_date"), F.countDistinct("season").alias("seasons"),
                      *([F.countDistinct("league_code").alias("leagues")] if feed == "league"
                        else [F.lit(None).cast("long").alias("leagues")]),
                      *([F.countDistinct(F.when(F.col("stadium") != "", F.col("stadium"))).alias("stadiums"),
                         F.countDistinct(F.when(F.col("country") != "", F.col("country"))).alias("countries")]
                        if feed == "cup" else
                        [F.lit(None).cast("long").alias("stadiums"),
                         F.lit(None).cast("long").alias("countries")]))
        teams = _teams(df).agg(F.countDistinct("team")).scalar()
        out.append(base.select(F.lit(feed).alias("feed"), "*", teams.alias("teams")))
    return out[0].unionByName(out[1])


def goal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total, home and away goals and the largest total per feed."""
    parts = [df.agg(F.lit(feed).alias("feed"), F.avg("total_goals").alias("mean_total_goals"),
                    F.avg("home_goals").alias("mean_home_goals"),
                    F.avg("away_goals").alias("mean_away_goals"),
                    F.max("total_goals").cast("int").alias("max_total_goals"))
             for feed, df in _feeds(spark, data_dir, "total_goals", "home_goals", "away_goals")]
    return parts[0].unionByName(parts[1])


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each result and each half-time-change value per feed."""
    parts = []
    for feed, df in _feeds(spark, data_dir, "result", "ht_result_changed"):
        long = df.select(F.inline(F.array(
            F.struct(F.lit("result").alias("measure"), F.col("result").alias("value")),
            F.struct(F.lit("ht_result_changed").alias("measure"),
                     F.col("ht_result_changed").cast("string").alias("value")))))
        counts = long.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(
            F.count(F.lit(1)).alias("matches"))
        n = df.agg(F.count(F.lit(1))).scalar()
        parts.append(counts.select(
            F.lit(feed).alias("feed"), "measure", "value", "matches",
            (F.col("matches") * 100.0 / n).alias("pct")))
    return parts[0].unionByName(parts[1])


def team_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team names over home and away sides of each feed."""
    parts = [_teams(df).distinct().select(F.lit(feed).alias("feed"), "team")
             for feed, df in _feeds(spark, data_dir, "home_team", "away_team")]
    return parts[0].unionByName(parts[1])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins behind the charts: cup goals, cards, possession; league home price."""
    c = materialize(processed_cup(spark, data_dir).select("total_goals", "total_cards",
                                                          "home_possession"))
    lg = processed_league(spark, data_dir, "avg_odds_home")
    parts = [
        fixed_edge_histogram(c, "total_goals", [float(i) for i in range(12)])
        .select(F.lit("cup_total_goals").alias("measure"), "*"),
        fixed_edge_histogram(c, "total_cards", [float(i) for i in range(15)])
        .select(F.lit("cup_total_cards").alias("measure"), "*"),
        equal_width_histogram(c, "home_possession", 20)
        .select(F.lit("cup_home_possession").alias("measure"), "*"),
        equal_width_histogram(lg, "avg_odds_home", 50)
        .select(F.lit("league_avg_odds_home").alias("measure"), "*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Cup reports
# ---------------------------------------------------------------------------


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and maximum of known cup attendance."""
    c = materialize(processed_cup(spark, data_dir).select("attendance"))
    n, (median,) = exact_quantiles(c, "attendance", [0.5])
    known = c.where(F.col("attendance").isNotNull())
    return known.agg(F.count(F.lit(1)).alias("known"), F.avg("attendance").alias("mean_attendance"),
                     F.lit(median).cast("double").alias("median_attendance"),
                     F.max("attendance").cast("int").alias("max_attendance"))


def top_home_teams(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The fifteen teams that hosted most cup matches."""
    c = processed_cup(spark, data_dir).where(F.col("home_team").isNotNull())
    counts = c.groupBy("home_team").agg(F.count(F.lit(1)).alias("home_matches"))
    order = [F.desc("home_matches"), F.asc("home_team")]
    top = counts.orderBy(*order).limit(k)
    # Ranks the k rows of a top-k result.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "home_team", "home_matches")


# ---------------------------------------------------------------------------
# Stage reports
# ---------------------------------------------------------------------------


def distinct_counts_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct teams and referees per league and season."""
    stage = tables.league_stage(spark, data_dir)
    teams = (stage.select("league_code", "season",
                          F.explode(F.array(strip("home_team"), strip("away_team"))).alias("team"))
             .groupBy("league_code", "season")
             .agg(F.approx_count_distinct("team", rsd).alias("teams")))
    per = stage.groupBy("league_code", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("referee", rsd).alias("referees"))
    return per.join(teams, ["league_code", "season"], "left").select(
        "league_code", "season", "rows", F.coalesce(F.col("teams"), F.lit(0)).alias("teams"),
        "referees")


def season_dimension(spark: SparkSession, n: int, as_of: dt.date, first_year: int) -> DataFrame:
    """The n latest seasons up to ``as_of``, not before ``first_year``, oldest first."""
    last = as_of.year - (1 if as_of.month < 7 else 0)
    first = max(first_year, last - n + 1)
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("y"))
    return years.select(
        (F.col("y") - F.lit(first) + 1).cast("int").alias("position"),
        F.concat_ws("-", F.col("y").cast("string"), (F.col("y") + 1).cast("string")).alias("season"),
        F.concat(F.substring(F.col("y").cast("string"), 3, 2),
                 F.substring((F.col("y") + 1).cast("string"), 3, 2)).alias("season_code"),
        F.col("y"))


def select_recent_seasons(spark: SparkSession, data_dir: str, n: int = 5,
                          as_of: dt.date = dt.date(2026, 1, 4), first_year: int = 2014) -> DataFrame:
    """Last N seasons up to a date, with codes and stage rows per season."""
    seasons = season_dimension(spark, n, as_of, first_year)
    counts = (tables.league_stage(spark, data_dir)
              .join(F.broadcast(seasons.select("season")), "season", "left_semi")
              .groupBy("season").agg(F.count(F.lit(1)).alias("rows")))
    return (seasons.join(counts, "season", "left")
            .select("position", "season", "season_code",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def source_coverage(spark: SparkSession, data_dir: str, n: int = 5,
                    as_of: dt.date = dt.date(2026, 1, 4), league_first_year: int = 2014,
                    cup_first_year: int = 2015, fast: bool = True) -> DataFrame:
    """Expected season-league files and cup days with no usable landed data."""
    lseasons = season_dimension(spark, n, as_of, league_first_year)
    expected = lseasons.select("season", "season_code", F.explode(
        F.array(*[F.lit(c) for c in EXPECTED_LEAGUES])).alias("league_code"))
    stage_cov = tables.league_stage(spark, data_dir).select("season", "league_code").distinct()
    lines = tables.league_lines(spark, data_dir).where(F.col("line_no") >= 1)
    m = F.regexp_extract("path", r"(\d{4})/([^/]+)\.csv$", 0)
    line_cov = lines.select(F.regexp_extract("path", r"(\d{4})/[^/]+\.csv$", 1).alias("season_code"),
                            F.regexp_extract("path", r"\d{4}/([^/]+)\.csv$", 1).alias("league_code"),
                            m.alias("__m")).where(F.col("__m") != "").drop("__m").distinct()
    missing = (expected.join(stage_cov, ["season", "league_code"], "left_anti")
               .join(line_cov, ["season_code", "league_code"], "left_anti"))
    league_gaps = missing.select(F.lit("league").alias("feed"), "season", "league_code",
                                 F.lit(None).cast("date").alias("day"))

    cseasons = season_dimension(spark, n, as_of, cup_first_year)
    start = F.make_date(F.col("y"), F.lit(9), F.lit(1))
    end = F.least(F.make_date(F.col("y") + 1, F.lit(6), F.lit(1)), F.lit(as_of))
    days = cseasons.where(start <= end).select(
        "season", F.explode(F.sequence(start, end)).alias("day"))
    if fast:
        days = days.where(F.weekday("day") <= 3)
    docs = tables.cup_days(spark, data_dir).where(readable()).select("day").distinct()
    cup_gaps = days.join(docs, "day", "left_anti").select(
        F.lit("cup").alias("feed"), "season", F.lit(None).cast("string").alias("league_code"), "day")
    return league_gaps.unionByName(cup_gaps)


# ---------------------------------------------------------------------------
# Score-joined views
# ---------------------------------------------------------------------------


def detail_highlights(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Drill-down highlight marks and score bands per scored match of one run."""
    scores = scoring.one_run(score_table(spark, data_dir), run_id).select(
        "match_id", "iso_score", "rf_score", "lr_score")
    matches = processed_league(spark, data_dir, "match_id", "total_goals", "odds_movement_abs_max", "result_surprise",
                               "ht_result_changed", "total_cards", "home_win_streak", "total_flags")
    joined = scores.join(matches, "match_id", "inner")
    return reports.detail_highlights(joined)


def odds_vs_goals(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42,
                  run_id: int | None = None) -> DataFrame:
    """A seeded sample of matches with movement and goals, joined to their score."""
    p = processed_league(spark, data_dir, "match_id", "odds_movement_abs_max", "total_goals", "league_code").where(
        F.col("odds_movement_abs_max").isNotNull() & F.col("total_goals").isNotNull())
    sample = reports.seeded_sample(p, n, seed).select(
        "match_id", "odds_movement_abs_max", "total_goals", "league_code")
    scores = scoring.one_run(score_table(spark, data_dir), run_id).select(
        "match_id", "integrity_score", "alert_level")
    # The sample holds at most n rows: a bounded broadcast.
    return (scores.join(F.broadcast(sample), "match_id", "inner")
            .where(F.col("integrity_score").isNotNull())
            .select("match_id", "odds_movement_abs_max", "total_goals", "integrity_score",
                    "alert_level", "league_code"))


DETAIL_FEATURES = ("odds_movement_abs_max", "total_goals", "total_cards", "result_surprise",
                   "ht_result_changed", "total_flags", "home_shots", "away_shots", "home_corners",
                   "away_corners", "home_yellow_cards", "away_yellow_cards", "home_red_cards",
                   "away_red_cards", "home_win_streak", "away_loss_streak")


def match_detail(spark: SparkSession, data_dir: str, picks: DataFrame | None = None,
                 run_id: int | None = None) -> DataFrame:
    """Scores, result and sixteen feature fields for picked (date, home, away) keys."""
    key = ["date", "home_team", "away_team"]
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    if picks is None:
        picks = scores.select(*key).distinct()
    score_side = cleaning.keep_first(
        scores.select(*key, "match_id", "iso_score", "rf_score", "lr_score", "result",
                      "home_goals", "away_goals"), key, ["match_id"]).drop("match_id")
    feature_side = cleaning.keep_first(
        processed_league(spark, data_dir, *key, "match_id", "ht_result", *DETAIL_FEATURES),
        key, ["match_id"]).drop("match_id")
    cond_s = [picks[c] == score_side[c] for c in key]
    cond_f = [picks[c] == feature_side[c] for c in key]
    j = picks.alias("p").join(score_side.alias("s"), cond_s, "left").join(
        feature_side.alias("f"), cond_f, "left")
    return j.select(*[F.col(f"p.{c}") for c in key],
                    "s.iso_score", "s.rf_score", "s.lr_score", "s.result", "s.home_goals",
                    "s.away_goals", "f.ht_result", *[F.col(f"f.{c}") for c in DETAIL_FEATURES])


def grouped_histogram(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Home price by surprise (40 bins per group) and score by alert level (width 5)."""
    p = processed_league(spark, data_dir, "result_surprise", "avg_odds_home").where(F.col("result_surprise").isNotNull()).withColumn(
        "grp", F.col("result_surprise").cast("string"))
    odds = equal_width_histogram(p, "avg_odds_home", 40, group="grp").select(
        F.lit("odds_by_surprise").alias("chart"), "grp", "bin", "lower", "upper", "matches")
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    return odds.unionByName(score_histogram(scores))


def _scored_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = scoring.latest_deliveries(tables.score_batches(spark, data_dir))
    lab = materialize(labels.synthetic_labels(processed_league(spark, data_dir, "match_id", "total_flags", "odds_movement_abs_max", "total_goals")))
    j = kept.join(lab.withColumnRenamed("match_id", "row_id"), "row_id", "inner")
    return j.select("run_id", "label", F.inline(F.array(
        F.struct(F.lit("rf").alias("model"), F.col("rf_proba").alias("proba")),
        F.struct(F.lit("lr").alias("model"), F.col("lr_proba").alias("proba"))))).where(
        F.col("proba").isNotNull())


def auc_table(scored: DataFrame, group: list[str]) -> DataFrame:
    """ROC area per group by the rank-sum over distinct scores (ties count half)."""
    counts = scored.groupBy(*group, "proba").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    ranked = prefix_counts(counts, group, "proba", ["neg"])
    return ranked.groupBy(*group).agg(
        (F.sum("pos") + F.sum("neg")).alias("rows"), F.sum("pos").alias("positives"),
        F.sum("neg").alias("__neg"),
        F.sum(F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))).alias("__w"),
    ).select(*group, F.col("rows").cast("long"), F.col("positives").cast("long"),
             F.when((F.col("positives") > 0) & (F.col("__neg") > 0),
                    F.col("__w") / (F.col("positives").cast("double") * F.col("__neg"))).otherwise(F.lit(0.0))
             .alias("auc"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each run's forest and logistic probabilities against the labels."""
    return auc_table(materialize(_scored_with_labels(spark, data_dir)), ["run_id", "model"])


def confusion_metrics(scored: DataFrame, group: list[str], threshold: float = 0.5) -> DataFrame:
    pred = (F.col("proba") > threshold).cast("int")
    c = scored.groupBy(*group).agg(
        F.count_if((pred == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((pred == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if((pred == 0) & (F.col("label") == 1)).alias("fn"),
        F.count_if((pred == 0) & (F.col("label") == 0)).alias("tn"))

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    n = tp + fp + fn + tn
    return c.select(*group, "tp", "fp", "fn", "tn", p1.alias("precision"), r1.alias("recall"),
                    f1.alias("f1"), div(tp + tn, n).alias("accuracy"),
                    ((f1 + f0) / 2.0).alias("macro_f1"),
                    div(f1 * (tp + fn) + f0 * (tn + fp), n).alias("weighted_f1"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F-scores and accuracy per run and model."""
    return confusion_metrics(_scored_with_labels(spark, data_dir), ["run_id", "model"])
