"""Reports over scoring runs: the score table and the dashboard's views.

Every view is a DataFrame function with its filter and limit in the plan.
"One run" defaults to the largest ``run_id`` through a one-row semi-join,
so no value is pulled to the Spark driver to build the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.config import ALERT_LEVELS
from matchguard.functions.histogram import equal_width_histogram, fixed_edge_histogram
from matchguard.operators import scoring
from matchguard.session import current_path, materialize, output_root, write_table
from matchguard.sources import tables


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.blend_scores(tables.score_batches(spark, data_dir),
                                tables.league_stage(spark, data_dir))


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 integrity score, alert level and component scores per run and match."""
    return score_table(spark, data_dir)


def run_metrics_rows(scores: DataFrame) -> DataFrame:
    """Per run: matches, count and share per level, mean and max score."""
    aggs = [F.count(F.lit(1)).cast("double").alias("total_matches")]
    for lvl in ALERT_LEVELS:
        aggs.append(F.count_if(F.col("alert_level") == lvl).cast("double").alias(f"alert_{lvl}_count"))
    aggs += [F.avg("integrity_score").alias("avg_integrity_score"),
             F.max("integrity_score").alias("max_integrity_score")]
    per_run = scores.groupBy("run_id").agg(*aggs)
    per_run = per_run.withColumns({
        f"alert_{lvl}_pct": F.col(f"alert_{lvl}_count")
        / F.greatest(F.col("total_matches"), F.lit(1.0)) * 100.0 for lvl in ALERT_LEVELS})
    names = ["total_matches"] + [x for lvl in ALERT_LEVELS
                                 for x in (f"alert_{lvl}_count", f"alert_{lvl}_pct")]
    names += ["avg_integrity_score", "max_integrity_score"]
    return per_run.unpivot(["run_id"], names, "name", "value")


def log_run_metrics(metrics: DataFrame, root: str) -> DataFrame:
    """Add runs to the published table ``run_metrics``; a run logged before is replaced."""
    spark = metrics.sparkSession
    metrics = materialize(metrics)  # a few rows for each run
    try:
        logged = spark.read.parquet(current_path(spark, root, "run_metrics"))
        logged = logged.join(metrics.select("run_id").distinct(), "run_id", "left_anti").unionByName(metrics)
    except FileNotFoundError:
        logged = metrics
    write_table(logged, root, "run_metrics")
    return metrics


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each scoring run, logged in the run metrics table."""
    return log_run_metrics(run_metrics_rows(score_table(spark, data_dir)), output_root(spark))


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each alert level per run, zero-filled."""
    scores = score_table(spark, data_dir)
    totals = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("__n"))
    counts = (scores.where(F.col("alert_level").isNotNull())
              .groupBy("run_id", "alert_level").agg(F.count(F.lit(1)).alias("matches")))
    grid = totals.select("run_id", "__n", F.explode(F.array(*[F.lit(v) for v in ALERT_LEVELS]))
                         .alias("alert_level"))
    return (grid.join(counts, ["run_id", "alert_level"], "left")
            .select("run_id", "alert_level",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
                    (F.coalesce(F.col("matches"), F.lit(0)) / F.col("__n") * 100.0).alias("pct")))


def kpi(scores: DataFrame) -> DataFrame:
    return scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("alert_level") == "high_alert").alias("high_alerts"),
        F.count_if(F.col("alert_level") == "suspicious").alias("suspicious"),
        F.avg("integrity_score").alias("mean_score"),
        F.countDistinct("league_code").alias("leagues"),
        F.countDistinct("season").alias("seasons"))


def kpi_summary(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Headline figures of one scoring run."""
    return kpi(scoring.one_run(score_table(spark, data_dir), run_id))


def league_table(scores: DataFrame) -> DataFrame:
    per = (scores.where(F.col("league_code").isNotNull()).groupBy("league_code").agg(
        F.avg("integrity_score").alias("mean_score"),
        F.max("integrity_score").alias("max_score"),
        F.count("integrity_score").alias("scored"),
        F.count_if(F.col("alert_level") == "high_alert").alias("high_alerts")))
    per = per.withColumn("pct_high", F.try_divide(F.col("high_alerts") * 100.0, F.col("scored")))
    # One row per league: a bounded set, ranked in a single partition.
    w = Window.orderBy(F.desc_nulls_last("mean_score"), "league_code")
    return per.select("league_code", F.row_number().over(w).cast("int").alias("rank"),
                      "mean_score", "max_score", "scored", "high_alerts", "pct_high")


def league_comparison(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Per league: mean, max and count of scores and high alerts, one run."""
    return league_table(scoring.one_run(score_table(spark, data_dir), run_id))


def monthly(scores: DataFrame) -> DataFrame:
    return (scores.where(F.col("date").isNotNull())
            .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.avg("integrity_score").alias("mean_score"),
                 F.count_if(F.col("alert_level") == "high_alert").alias("high_alerts"),
                 F.count("integrity_score").alias("scored")))


def monthly_trend(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Per calendar month: mean score, high alerts and matches scored, one run."""
    return monthly(scoring.one_run(score_table(spark, data_dir), run_id))


def top_scores(scores: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc("integrity_score"), F.desc_nulls_last("date"), F.asc("match_id")]
    top = scores.where(F.col("integrity_score").isNotNull()).orderBy(*order).limit(k)
    # Ranks the k rows of a top-k result.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "match_id", "date", "home_team", "away_team", "home_goals", "away_goals",
                      "result", "integrity_score", "alert_level")


def top_suspicious_matches(spark: SparkSession, data_dir: str, run_id: int | None = None,
                           k: int = 20) -> DataFrame:
    """The twenty highest integrity scores of one run."""
    return top_scores(scoring.one_run(score_table(spark, data_dir), run_id), k)


def apply_filters(scores: DataFrame, leagues=None, seasons=None, levels=None,
                  search: str | None = None, regex: bool = False) -> DataFrame:
    """AND of optional IN-lists and a case-insensitive team search (2+ characters).

    The search is a literal substring unless ``regex`` is set.
    """
    df = scores
    for col, values in (("league_code", leagues), ("season", seasons), ("alert_level", levels)):
        if values:
            df = df.where(F.col(col).isin(list(values)))
    if search is not None and len(search) >= 2:
        if regex:
            pat = "(?i)" + search
            df = df.where(F.col("home_team").rlike(pat) | F.col("away_team").rlike(pat))
        else:
            s = F.lit(search.lower())
            df = df.where(F.coalesce(F.lower("home_team").contains(s), F.lit(False))
                          | F.coalesce(F.lower("away_team").contains(s), F.lit(False)))
    return df


def filter_matches(spark: SparkSession, data_dir: str, leagues=None, seasons=None, levels=None,
                   search: str | None = None, run_id: int | None = None) -> DataFrame:
    """The dashboard filter over one run's scored matches."""
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    return apply_filters(scores, leagues, seasons, levels, search).select(
        "match_id", "date", "home_team", "away_team", "league_code", "season", "alert_level",
        "integrity_score")


def display_fields(df: DataFrame) -> DataFrame:
    def goal(c):
        return F.coalesce(F.col(c).cast("int").cast("string"), F.lit("?"))

    return df.withColumns({
        "date": F.date_format("date", "yyyy-MM-dd"),
        "score_display": F.concat(goal("home_goals"), F.lit(" - "), goal("away_goals")),
    })


def format_match_rows(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """ISO date text and an integer score string with '?' for a missing goal."""
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    return display_fields(scores).select("match_id", "date", "score_display")


def listing_page(filtered: DataFrame, page: int = 0, size: int = 20, after: tuple | None = None) -> DataFrame:
    """Rows of one page, newest first.

    ``after`` is the (date, match_id) of the last row of the page before.  With it the search
    starts there and each task keeps one page; without it, all pages up to this one.
    """
    total = filtered.agg(F.count(F.lit(1))).scalar()
    order = [F.desc_nulls_last("date"), F.asc("match_id")]
    if after is None:
        rows = filtered.orderBy(*order).offset(size * page).limit(size)
    else:
        day, last = F.lit(after[0]).cast("date"), F.col("match_id") > after[1]
        later = F.when(day.isNull(), F.col("date").isNull() & last).otherwise(
            F.col("date").isNull() | (F.col("date") < day) | ((F.col("date") == day) & last))
        rows = filtered.where(later).orderBy(*order).limit(size)
    # Numbers the rows of one bounded page.
    rows = rows.withColumn("__r", F.row_number().over(Window.orderBy(*order)))
    rows = display_fields(rows).withColumn("position", (F.col("__r") + size * page).cast("int"))
    return rows.select(
        "position", "match_id", "date", "home_team", "away_team", "score_display", "result",
        "integrity_score", "alert_level", total.alias("total"))


def match_listing(spark: SparkSession, data_dir: str, page: int = 0, leagues=None, seasons=None,
                  levels=None, search: str | None = None, run_id: int | None = None,
                  after: tuple | None = None) -> DataFrame:
    """One page (20 rows) of the filtered table, newest first, with the total; ``after`` as in :func:`listing_page`."""
    scores = scoring.one_run(score_table(spark, data_dir), run_id)
    return listing_page(apply_filters(scores, leagues, seasons, levels, search), page, after=after)


def alerts_listing(spark: SparkSession, data_dir: str, page: int = 0) -> DataFrame:
    """The alerts view: the listing preset to the two highest levels."""
    return match_listing(spark, data_dir, page, levels=["suspicious", "high_alert"])


def options(scores: DataFrame) -> DataFrame:
    leagues = scores.where(F.col("league_code").isNotNull()).select(
        F.col("league_code").alias("value")).distinct()
    seasons = scores.where(F.col("season").isNotNull()).select(
        F.col("season").alias("value")).distinct()
    # Distinct leagues and seasons are a bounded set, numbered in one partition.
    lq = leagues.select(F.lit("league").alias("kind"),
                        F.row_number().over(Window.orderBy("value")).cast("int").alias("position"),
                        "value")
    sq = seasons.select(F.lit("season").alias("kind"),
                        F.row_number().over(Window.orderBy(F.desc("value"))).cast("int").alias("position"),
                        "value")
    return lq.unionByName(sq)


def filter_options(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Distinct leagues ascending and seasons descending, for the filters."""
    return options(scoring.one_run(score_table(spark, data_dir), run_id))


def score_histogram(scores: DataFrame) -> DataFrame:
    """Integrity score by alert level on edges 0, 5, ..., 100."""
    vals = scores.where(F.col("integrity_score").isNotNull() & F.col("alert_level").isNotNull())
    edges = [float(x) for x in range(0, 101, 5)]
    h = fixed_edge_histogram(vals, "integrity_score", edges, group="alert_level")
    return h.select(F.lit("score_by_level").alias("chart"), F.col("alert_level").alias("grp"),
                    "bin", "lower", "upper", "matches")


# ---------------------------------------------------------------------------
# DuckDB statements of the score views.
# ---------------------------------------------------------------------------

BLEND_SCORES_SQL = scoring.BLEND_SCORES_SQL

_LATEST_RUN = f"""bs AS ({scoring.BLEND_SCORES_SQL}),
one AS (SELECT * FROM bs WHERE run_id = (SELECT max(run_id) FROM bs))"""

RUN_METRICS_SQL = f"""
WITH bs AS ({scoring.BLEND_SCORES_SQL}),
r AS (
  SELECT run_id, count(*)::DOUBLE AS total_matches,
    count(*) FILTER (WHERE alert_level = 'normal')::DOUBLE AS nc,
    count(*) FILTER (WHERE alert_level = 'monitor')::DOUBLE AS mc,
    count(*) FILTER (WHERE alert_level = 'suspicious')::DOUBLE AS sc,
    count(*) FILTER (WHERE alert_level = 'high_alert')::DOUBLE AS hc,
    avg(integrity_score) AS avg_integrity_score, max(integrity_score) AS max_integrity_score
  FROM bs GROUP BY run_id
)
SELECT run_id, name, value FROM (
  SELECT run_id, 'total_matches' AS name, total_matches AS value FROM r
  UNION ALL SELECT run_id, 'alert_normal_count', nc FROM r
  UNION ALL SELECT run_id, 'alert_normal_pct', nc / greatest(total_matches, 1) * 100 FROM r
  UNION ALL SELECT run_id, 'alert_monitor_count', mc FROM r
  UNION ALL SELECT run_id, 'alert_monitor_pct', mc / greatest(total_matches, 1) * 100 FROM r
  UNION ALL SELECT run_id, 'alert_suspicious_count', sc FROM r
  UNION ALL SELECT run_id, 'alert_suspicious_pct', sc / greatest(total_matches, 1) * 100 FROM r
  UNION ALL SELECT run_id, 'alert_high_alert_count', hc FROM r
  UNION ALL SELECT run_id, 'alert_high_alert_pct', hc / greatest(total_matches, 1) * 100 FROM r
  UNION ALL SELECT run_id, 'avg_integrity_score', avg_integrity_score FROM r
  UNION ALL SELECT run_id, 'max_integrity_score', max_integrity_score FROM r
)
"""

ALERT_DISTRIBUTION_SQL = f"""
WITH bs AS ({scoring.BLEND_SCORES_SQL}),
t AS (SELECT run_id, count(*) AS n FROM bs GROUP BY run_id),
l AS (SELECT * FROM (VALUES ('normal'), ('monitor'), ('suspicious'), ('high_alert')) v(alert_level)),
c AS (SELECT run_id, alert_level, count(*) AS m FROM bs WHERE alert_level IS NOT NULL GROUP BY ALL)
SELECT t.run_id, l.alert_level, coalesce(c.m, 0)::BIGINT AS matches, coalesce(c.m, 0) / t.n * 100 AS pct
FROM t CROSS JOIN l LEFT JOIN c ON c.run_id = t.run_id AND c.alert_level = l.alert_level
"""

KPI_SUMMARY_SQL = f"""
WITH {_LATEST_RUN}
SELECT run_id, count(*) AS matches,
  count(*) FILTER (WHERE alert_level = 'high_alert') AS high_alerts,
  count(*) FILTER (WHERE alert_level = 'suspicious') AS suspicious,
  avg(integrity_score) AS mean_score, count(DISTINCT league_code) AS leagues,
  count(DISTINCT season) AS seasons
FROM one GROUP BY run_id
"""

LEAGUE_COMPARISON_SQL = f"""
WITH {_LATEST_RUN},
p AS (
  SELECT league_code, avg(integrity_score) AS mean_score, max(integrity_score) AS max_score,
    count(integrity_score) AS scored,
    count(*) FILTER (WHERE alert_level = 'high_alert') AS high_alerts
  FROM one WHERE league_code IS NOT NULL GROUP BY league_code
)
SELECT league_code, (row_number() OVER (ORDER BY mean_score DESC NULLS LAST, league_code))::INTEGER AS rank,
  mean_score, max_score, scored, high_alerts,
  CASE WHEN scored = 0 THEN NULL ELSE high_alerts * 100.0 / scored END AS pct_high
FROM p
"""

MONTHLY_TREND_SQL = f"""
WITH {_LATEST_RUN}
SELECT strftime(date, '%Y-%m') AS month, avg(integrity_score) AS mean_score,
  count(*) FILTER (WHERE alert_level = 'high_alert') AS high_alerts,
  count(integrity_score) AS scored
FROM one WHERE date IS NOT NULL GROUP BY 1
"""

TOP_SUSPICIOUS_MATCHES_SQL = f"""
WITH {_LATEST_RUN}
SELECT (row_number() OVER (ORDER BY integrity_score DESC, date DESC NULLS LAST, match_id))::INTEGER AS rank,
  match_id, date, home_team, away_team, home_goals, away_goals, result, integrity_score, alert_level
FROM one WHERE integrity_score IS NOT NULL
ORDER BY integrity_score DESC, date DESC NULLS LAST, match_id LIMIT 20
"""

FILTER_MATCHES_SQL = f"""
WITH {_LATEST_RUN}
SELECT match_id, date, home_team, away_team, league_code, season, alert_level, integrity_score FROM one
"""

FORMAT_MATCH_ROWS_SQL = f"""
WITH {_LATEST_RUN}
SELECT match_id, strftime(date, '%Y-%m-%d') AS date,
  coalesce(home_goals::VARCHAR, '?') || ' - ' || coalesce(away_goals::VARCHAR, '?') AS score_display
FROM one
"""

MATCH_LISTING_SQL = f"""
WITH {_LATEST_RUN},
t AS (SELECT count(*) AS total FROM one)
SELECT (row_number() OVER (ORDER BY date DESC NULLS LAST, match_id))::INTEGER AS position,
  match_id, strftime(date, '%Y-%m-%d') AS date, home_team, away_team,
  coalesce(home_goals::VARCHAR, '?') || ' - ' || coalesce(away_goals::VARCHAR, '?') AS score_display,
  result, integrity_score, alert_level, t.total
FROM one CROSS JOIN t ORDER BY date DESC NULLS LAST, match_id LIMIT 20
"""

FILTER_OPTIONS_SQL = f"""
WITH {_LATEST_RUN},
l AS (SELECT DISTINCT league_code AS value FROM one WHERE league_code IS NOT NULL),
s AS (SELECT DISTINCT season AS value FROM one WHERE season IS NOT NULL)
SELECT 'league' AS kind, (row_number() OVER (ORDER BY value))::INTEGER AS position, value FROM l
UNION ALL
SELECT 'season', (row_number() OVER (ORDER BY value DESC))::INTEGER, value FROM s
"""
