"""Scorer inputs: feature matrix, rule-made labels, scaling, split, weights.

Global statistics (means, deviations, the movement quantile) are single-row
aggregates used as scalar subqueries; the split cut-offs are one value per
label.  Nothing scales with the data except the narrow projections.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_THRESHOLDS, LEAGUE_FEATURES, Thresholds
from matchguard.functions.quantiles import exact_quantile, order_statistics
from matchguard.session import store


def present_features(df: DataFrame, features=LEAGUE_FEATURES) -> list[str]:
    cols = [c for c in features if c in df.columns]
    if not cols:
        raise ValueError(f"none of the scorer features {list(features)} is present")
    return cols


def prepare_features(df: DataFrame, features=LEAGUE_FEATURES, keep=("match_id",)) -> DataFrame:
    """Each present feature as a double, NULL or unreadable values as 0."""
    cols = present_features(df, features)
    return df.select(*keep, *[F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c)
                              for c in cols])


def synthetic_labels(processed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rule-made label: many flags, an extreme movement or an extreme goal count.

    Uses values before null filling; a NULL value meets no condition.  Rows without
    an ``odds_movement_abs_max`` column (the cup has no prices) skip that condition.
    """
    t = thresholds
    if "odds_movement_abs_max" not in processed.columns:
        processed = processed.withColumn("odds_movement_abs_max", F.lit(None).cast("double"))
    processed = store(processed.select("match_id", "total_flags", "odds_movement_abs_max",
                                             "total_goals"))
    p95 = exact_quantile(processed, "odds_movement_abs_max", t.label_movement_quantile)
    stats = processed.agg(F.struct(F.avg("total_goals").alias("m"),
                                   F.stddev_samp("total_goals").alias("s"))).scalar()
    gm, gs = stats["m"], stats["s"]
    z = F.try_divide(F.col("total_goals") - gm, gs)
    cond = F.coalesce(F.col("total_flags") >= t.label_min_flags, F.lit(False))
    if p95 is not None:
        cond = cond | F.coalesce(F.col("odds_movement_abs_max") > F.lit(p95), F.lit(False))
    cond = cond | F.coalesce((gs > 0) & (F.abs(z) > t.label_goals_z), F.lit(False))
    return processed.select("match_id", cond.cast("int").alias("label"))


def scaler_statistics(features: DataFrame, cols: list[str]) -> DataFrame:
    """One row: mean and population deviation (0 read as 1) per feature."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    stats = features.agg(*aggs)
    return stats.select(*[x for c in cols for x in (
        F.col(f"{c}__mean"),
        F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__sd"))])


def standardize(features: DataFrame, stats: DataFrame, cols: list[str],
                keep=("match_id",)) -> DataFrame:
    """``(x - mean) / sd`` with statistics from ``stats`` (one row, as scalars)."""
    return features.select(*keep, *[
        ((F.col(c) - stats.select(f"{c}__mean").scalar()) / stats.select(f"{c}__sd").scalar()).alias(c)
        for c in cols])


def split_hash(seed: int):
    """Uniform [0, 1) value fixed by ``match_id`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), F.col("match_id").cast("string"))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def test_quota(label_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Per-label test counts: floors plus largest remainders, summing to ceil(share × n)."""
    n = sum(label_counts.values())
    target = math.ceil(test_share * n - 1e-9)
    floors = {k: math.floor(c * test_share) for k, c in label_counts.items()}
    rest = target - sum(floors.values())
    order = sorted(label_counts, key=lambda k: (-(label_counts[k] * test_share - floors[k]), k))
    for k in order[:max(rest, 0)]:
        floors[k] += 1
    return floors


def stratified_split(labeled: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split; per label the test count is within 1 of ``share × count``.

    Test rows are, per label, the ``k`` rows with the smallest hash of
    ``(seed, match_id)``.  The cut-off hash value of each label is an exact
    order statistic (see :mod:`matchguard.functions.quantiles`), so a label
    holding most rows never sits in one task; the split itself is a narrow
    comparison with a per-label constant.
    """
    df = labeled.withColumn("__u", split_hash(seed))
    counts = {r["label"]: r["c"] for r in
              df.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    quota = test_quota(counts, test_share)
    cut = F.lit(None).cast("double")
    for label, k in quota.items():
        if k <= 0:
            continue
        value = order_statistics(df.where(F.col("label") == label), "__u", [k],
                                 n=counts[label])[k]
        cut = F.when(F.col("label") == label, F.lit(value)).otherwise(cut)
    is_test = F.coalesce(F.col("__u") <= cut, F.lit(False))
    return df.select("match_id", "label", is_test.alias("is_test"))


def balanced_class_weights(split: DataFrame) -> DataFrame:
    """Per label on training rows: count and ``n_train / (2 × count)``."""
    train = split.where(~F.col("is_test"))
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    n = train.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "rows", (n / (2.0 * F.col("rows"))).alias("weight"))
