"""Histogram bin counts as DataFrames, empty bins included.

A bin holds ``lower <= x < upper`` and the last bin also holds its upper
edge.  Counting is a ``groupBy`` on the bin index (partial aggregation);
ranges are one-row-per-group aggregates; the bin grid is generated per group
with ``sequence`` and left-joined to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grid(ranges: DataFrame, group: list[str], nbins: int) -> DataFrame:
    return ranges.select(*group, "__lo", "__hi",
                         F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"))


def equal_width_histogram(df: DataFrame, col: str, nbins: int, group: str | None = None,
                          lo: float | None = None, hi: float | None = None) -> DataFrame:
    """``nbins`` equal bins from the minimum to the maximum (per group).

    If min equals max the range is min - 0.5 to max + 0.5.
    """
    g = [group] if group else []
    vals = df.where(F.col(col).isNotNull()).select(*g, F.col(col).cast("double").alias("__x"))
    ranges = vals.groupBy(*g).agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    ranges = ranges.select(
        *g,
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / nbins
    if g:
        # One range row per group: a small table, broadcast.
        binned = vals.join(F.broadcast(ranges), g, "inner")
    else:
        binned = vals.withColumns({"__lo": ranges.select("__lo").scalar(),
                                   "__hi": ranges.select("__hi").scalar()})
    idx = F.least(F.floor((F.col("__x") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")) * nbins) + 1,
                  F.lit(nbins)).cast("int")
    counts = binned.groupBy(*g, idx.alias("bin")).agg(F.count(F.lit(1)).alias("matches"))
    grid = _grid(ranges, g, nbins)
    out = grid.join(counts, [*g, "bin"], "left")
    return out.select(*g, F.col("bin").cast("int").alias("bin"),
                      (F.col("__lo") + (F.col("bin") - 1) * width).alias("lower"),
                      F.when(F.col("bin") == nbins, F.col("__hi"))
                      .otherwise(F.col("__lo") + F.col("bin") * width).alias("upper"),
                      F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))


def fixed_edge_histogram(df: DataFrame, col: str, edges: list[float],
                         group: str | None = None) -> DataFrame:
    """Bins on given edges; values outside the first and last edge are dropped."""
    g = [group] if group else []
    nbins = len(edges) - 1
    x = F.col(col).cast("double")
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    vals = df.where(x.isNotNull() & (x >= edges[0]) & (x <= edges[-1]))
    idx = F.least(F.size(F.filter(edge_arr, lambda e: e <= x)), F.lit(nbins)).cast("int")
    counts = vals.groupBy(*g, idx.alias("bin")).agg(F.count(F.lit(1)).alias("matches"))
    bins = F.array(*[F.struct(F.lit(i + 1).alias("bin"), F.lit(float(edges[i])).alias("lower"),
                              F.lit(float(edges[i + 1])).alias("upper")) for i in range(nbins)])
    if g:
        grid = vals.select(*g).distinct().select(*g, F.inline(bins))
    else:
        grid = vals.agg(F.count(F.lit(1)).alias("__c")).where("__c > 0").select(F.inline(bins))
    return (grid.join(counts, [*g, "bin"], "left")
            .select(*g, "bin", "lower", "upper",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")))
