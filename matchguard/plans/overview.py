"""Composite views: the exploratory report and the dashboard start-up view.

Each reads the processed feeds it needs from stored tables, runs the individual reports on them and stacks the results
into one long table ``(section, item, metric, value)``: ``item`` joins a
report's key columns with ``/`` and every numeric column becomes a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchguard.functions.histogram import equal_width_histogram, fixed_edge_histogram
from matchguard.operators import reports, scoring, statistics
from matchguard.plans.cup import processed_cup
from matchguard.plans.league import processed_league
from matchguard.plans.scores import kpi, league_table, monthly, score_histogram, score_table
from matchguard.session import materialize, store

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def long_form(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (key, numeric column) with the value as a double."""
    metrics = [f.name for f in df.schema.fields
               if isinstance(f.dataType, _NUMERIC) and f.name not in keys]
    item = (F.concat_ws("/", *[F.col(k).cast("string") for k in keys]) if keys
            else F.lit("all"))
    base = df.select(item.alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return base.unpivot(["item"], metrics, "metric", "value").select(
        F.lit(section).alias("section"), "item", "metric", "value")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries, distributions, chart data, tests and outliers over both feeds."""
    league = processed_league(spark, data_dir)
    cup = store(processed_cup(spark, data_dir))
    parts = []
    for feed, df in (("league", league), ("cup", cup)):
        parts.append(long_form(f"{feed}_rows", df.agg(F.count(F.lit(1)).alias("rows")), []))
        parts.append(long_form(f"{feed}_goals", df.agg(
            F.avg("total_goals").alias("mean_total_goals"), F.avg("home_goals").alias("mean_home_goals"),
            F.avg("away_goals").alias("mean_away_goals"), F.max("total_goals").alias("max_total_goals")), []))
        parts.append(long_form(f"{feed}_results", df.groupBy("result").agg(
            F.count(F.lit(1)).alias("matches")).where(F.col("result").isNotNull()), ["result"]))
        parts.append(long_form(f"{feed}_ht_changed", df.groupBy("ht_result_changed").agg(
            F.count(F.lit(1)).alias("matches")), ["ht_result_changed"]))
    parts += [
        long_form("cup_total_goals_hist", fixed_edge_histogram(cup, "total_goals", [float(i) for i in range(12)]), ["bin"]),
        long_form("cup_total_cards_hist", fixed_edge_histogram(cup, "total_cards", [float(i) for i in range(15)]), ["bin"]),
        long_form("cup_home_possession_hist", equal_width_histogram(cup, "home_possession", 20), ["bin"]),
        long_form("league_home_price_hist", equal_width_histogram(league, "avg_odds_home", 50), ["bin"]),
        long_form("odds_summary", reports.odds_summary(league), ["price"]),
        long_form("movement_profile", reports.movement_profile(league), []),
        long_form("winsorized_movement_hist", reports.winsorized_histogram(league), ["bin"]),
        long_form("flag_summary", reports.flag_summary(league), ["flag"]),
        long_form("flag_count_distribution", reports.flag_count_distribution(league), ["total_flags"]),
        long_form("flags_by_league", reports.flags_by_league(league), ["league_code"]),
        long_form("flag_correlation", statistics.flag_correlation(league), ["flag_a", "flag_b"]),
        long_form("normality_test", statistics.normality_test(league), ["league_code", "season"]),
        long_form("mann_whitney", statistics.mann_whitney(league), []),
        long_form("kruskal_wallis", statistics.kruskal_wallis(league), []),
        long_form("chi_square", statistics.chi_square(reports.contingency_table(league)), []),
        long_form("spearman_pairs", statistics.spearman_pairs(league), ["col_a", "col_b"]),
        long_form("iqr_outliers", statistics.iqr_outliers(league), ["measure"]),
        long_form("zscore_outliers", statistics.zscore_outliers(league), ["measure"]),
    ]
    return _stack(parts)


def dashboard_overview(spark: SparkSession, data_dir: str, run_id: int | None = None,
                       sample: int = 3000, seed: int = 42) -> DataFrame:
    """Headline figures and the data behind the four start-up charts of one run."""
    scores = materialize(scoring.one_run(score_table(spark, data_dir), run_id))
    league = processed_league(spark, data_dir, "match_id", "odds_movement_abs_max", "total_goals").where(
        F.col("odds_movement_abs_max").isNotNull() & F.col("total_goals").isNotNull())
    picked = reports.seeded_sample(league, sample, seed).select(
        "match_id", "odds_movement_abs_max", "total_goals")
    # The sample holds at most ``sample`` rows: a bounded broadcast.
    scatter = scores.join(F.broadcast(picked), "match_id").where(F.col("integrity_score").isNotNull())
    return _stack([
        long_form("kpi", kpi(scores), ["run_id"]),
        long_form("score_distribution", score_histogram(scores), ["grp", "bin"]),
        long_form("league_comparison", league_table(scores), ["league_code"]),
        long_form("monthly_trend", monthly(scores), ["month"]),
        long_form("odds_scatter", scatter.select("match_id", "odds_movement_abs_max", "total_goals",
                                                 "integrity_score"), ["match_id"]),
    ])
