"""Summaries over processed matches: flag rates, distributions and profiles.

All are hash aggregates split into partial and final stages; totals needed
for shares are one-row aggregates joined back as broadcasts.  Exact
quantiles go through :mod:`matchguard.functions.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import FLAG_COLUMNS
from matchguard.functions.histogram import equal_width_histogram
from matchguard.functions.quantiles import exact_quantiles, multi_quantiles
from matchguard.session import store


def flag_summary(processed: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    present = [f for f in flags if f in processed.columns]
    row = processed.agg(F.count(F.lit(1)).alias("__n"),
                        *[F.count_if(F.col(f) == 1).alias(f) for f in present],
                        F.count_if(F.col("total_flags") >= 1).alias("any_flag"))
    long = row.unpivot(["__n"], [*present, "any_flag"], "flag", "matches")
    return long.select("flag", F.col("matches").cast("long").alias("matches"),
                       F.try_divide(F.col("matches") * 100.0, F.col("__n")).alias("pct"))


def flag_count_distribution(processed: DataFrame) -> DataFrame:
    """Matches per flag total (0-5 always listed) with shares; one pass over the input."""
    spark = processed.sparkSession
    counts = processed.groupBy(F.col("total_flags").cast("int").alias("total_flags")).agg(
        F.count(F.lit(1)).alias("matches"))
    base = spark.range(0, 6).select(F.col("id").cast("int").alias("total_flags"),
                                    F.lit(0).cast("long").alias("matches"))
    grid = counts.unionByName(base).groupBy("total_flags").agg(F.sum("matches").alias("matches"))
    # The grid has one row per flag total: a handful of rows in one window.
    everything = Window.partitionBy()
    n = F.sum("matches").over(everything)
    n3 = F.sum(F.when(F.col("total_flags") >= 3, F.col("matches")).otherwise(0)).over(everything)
    return grid.where(F.col("total_flags").isNotNull()).select(
        "total_flags", F.col("matches").cast("long").alias("matches"),
        F.try_divide(F.col("matches") * 100.0, n).alias("pct"),
        F.try_divide(n3 * 100.0, n).alias("pct_3_or_more"))


def flags_by_league(processed: DataFrame) -> DataFrame:
    per = (processed.where(F.col("league_code").isNotNull()).groupBy("league_code")
           .agg(F.count(F.lit(1)).alias("matches"), F.avg("total_flags").alias("mean_flags")))
    # One row per league: a bounded set ranked in one partition.
    w = Window.orderBy(F.desc("mean_flags"), "league_code")
    return per.select("league_code", "matches", "mean_flags",
                      F.row_number().over(w).cast("int").alias("rank"))


def odds_summary(processed: DataFrame) -> DataFrame:
    spark = processed.sparkSession
    cols = ["avg_odds_home", "avg_odds_draw", "avg_odds_away"]
    processed = store(processed.select(*cols))
    medians = multi_quantiles(processed, {c: [0.5] for c in cols})
    means = processed.agg(*[F.avg(c).alias(c) for c in cols]).first()
    rows = [(c, medians[c][0], means[c], medians[c][1][0]) for c in cols]
    return spark.createDataFrame(rows, "price string, priced long, mean double, median double")


def movement_profile(processed: DataFrame, col: str = "odds_movement_abs_max",
                     threshold: float = 0.15) -> DataFrame:
    spark = processed.sparkSession
    processed = store(processed.select(col))
    n, (median, p95, p99) = exact_quantiles(processed, col, [0.5, 0.95, 0.99])
    agg = processed.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.max(col).alias("max"),
        F.count_if(F.abs(F.col(col)) > threshold).alias("above_015"))
    return agg.select(
        "n", "mean", F.lit(median).cast("double").alias("median"),
        F.lit(p95).cast("double").alias("p95"), F.lit(p99).cast("double").alias("p99"), "max",
        F.when(F.col("n") > 0, F.col("above_015")).cast("long").alias("above_015"),
        F.try_divide(F.col("above_015") * 100.0, F.col("n")).alias("pct_above_015"))


def winsorized_histogram(processed: DataFrame, col: str = "odds_movement_abs_max",
                         q: float = 0.99, nbins: int = 50) -> DataFrame:
    processed = store(processed.select(col))
    _, (cap,) = exact_quantiles(processed, col, [q])
    vals = processed.where(F.col(col).isNotNull())
    if cap is None:
        return equal_width_histogram(vals, col, nbins).withColumn("cap", F.lit(None).cast("double"))
    capped = vals.select(F.least(F.col(col), F.lit(cap)).alias("x"))
    return equal_width_histogram(capped, "x", nbins).withColumn("cap", F.lit(cap))


def contingency_table(processed: DataFrame) -> DataFrame:
    changed = F.coalesce(F.col("ht_result_changed"), F.lit(0))
    return (processed.where(F.col("result").isNotNull()).groupBy("result").agg(
        F.count_if(changed == 0).alias("unchanged"),
        F.count_if(changed == 1).alias("changed")))


def alert_reasons(processed: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    present = [f for f in flags if f in processed.columns]
    arr = F.array_compact(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in present]))
    return processed.select("match_id", arr.alias("reasons")).withColumn(
        "reasons_json", F.to_json("reasons"))


def seeded_sample(df: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the smallest hashes of ``(seed, match_id)``.

    A bounded top-n (``TakeOrderedAndProject``): each task keeps n rows, so
    the result does not depend on partitioning and nothing else is sorted.
    """
    h = F.xxhash64(F.lit(seed), F.col("match_id").cast("string"))
    return df.withColumn("__h", h).orderBy("__h", "match_id").limit(n).drop("__h")


def detail_highlights(scored: DataFrame) -> DataFrame:
    def mark(pred):
        return F.coalesce(pred, F.lit(False))

    def band(c):
        x = F.col(c)
        return (F.when(x.isNull(), F.lit(None).cast("string")).when(x >= 70, "high")
                .when(x >= 50, "elevated").when(x >= 30, "watch").otherwise("low"))

    return scored.select(
        "match_id",
        mark(F.col("total_goals") >= 5).alias("hi_goals"),
        mark(F.col("odds_movement_abs_max") > 0.15).alias("hi_movement"),
        mark(F.col("result_surprise") == 1).alias("hi_surprise"),
        mark(F.col("ht_result_changed") == 1).alias("hi_ht_change"),
        mark(F.col("total_cards") >= 7).alias("hi_cards"),
        mark(F.col("home_win_streak") >= 5).alias("hi_streak"),
        mark(F.col("total_flags") >= 2).alias("hi_flags"),
        band("iso_score").alias("iso_band"), band("rf_score").alias("rf_band"),
        band("lr_score").alias("lr_band"))
