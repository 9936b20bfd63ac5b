"""How far the distribution of each scorer feature has moved between two sets of matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.functions.ranks import prefix_counts
from matchguard.operators.labels import present_features


def feature_drift(matches: DataFrame, is_new: str) -> DataFrame:
    """Per league and scorer feature: missing values, means and distance of old and new matches.

    ``is_new`` names a boolean column.  A missing value counts as 0, as the scorer reads it.
    The distance is the largest gap between the two cumulative distributions (the
    Kolmogorov-Smirnov statistic).  A league with matches on one side only has no distance.
    """
    features = present_features(matches)
    values = matches.select("league_code", is_new, *[F.col(c).try_cast("double").alias(c) for c in features]).unpivot(
        ["league_code", is_new], features, "feature", "value")
    group = ["league_code", "feature"]
    sides = {"old": ~F.col(is_new), "new": F.col(is_new)}
    counts = values.withColumn("missing", F.col("value").isNull()).groupBy(
        *group, F.coalesce("value", F.lit(0.0)).alias("value")).agg(
        *[F.count_if(own).alias(side) for side, own in sides.items()],
        *[F.count_if(own & F.col("missing")).alias(f"{side}_missing") for side, own in sides.items()])
    ranked = prefix_counts(counts, group, "value", ["old", "new"])
    totals = ranked.groupBy(*group).agg(
        *[F.sum(side).alias(f"{side}_matches") for side in sides],
        *[F.try_divide(100.0 * F.sum(f"{side}_missing"), F.sum(side)).alias(f"{side}_missing_pct") for side in sides],
        *[F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side)).alias(f"{side}_mean") for side in sides])
    share = {side: F.try_divide(F.col(f"below_{side}") + F.col(side), F.col(f"{side}_matches")) for side in sides}
    gaps = (ranked.join(F.broadcast(totals), group)     # one row for each league and feature
            .groupBy(*group).agg(F.max(F.abs(share["old"] - share["new"])).alias("distance")))
    return totals.join(gaps, group).select(
        *group, "old_matches", "new_matches", "old_missing_pct", "new_missing_pct", "old_mean", "new_mean", "distance")
