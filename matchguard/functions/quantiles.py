"""Exact order statistics and quantiles, computed without a global sort.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not scale.  Here the order statistics of wanted ranks
are found in three passes, for any number of columns at once:

1. one aggregate gives each column's count and ``percentile_approx``
   brackets (rank error at most ``n / accuracy``) around each wanted rank;
2. one aggregate counts, per bracket, the values below and up to it;
3. the values inside the brackets (about ``6n / accuracy`` per bracket) are
   tagged with their bracket, ranked by a window partitioned by bracket,
   and the wanted positions are picked.

If a bracket misses its rank, the full range is used for it, so the result
is always exact.  Only a handful of scalars reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def column_order_statistics(df: DataFrame, wanted: dict[str, list[int]] | None = None,
                            accuracy: int = DEFAULT_ACCURACY,
                            quantiles: dict[str, list[float]] | None = None):
    """Order statistics per column.

    ``wanted`` maps a column to 1-based ranks; ``quantiles`` maps a column to
    quantile levels whose bracketing ranks are derived from the count.
    Returns ``(counts, values)`` with ``values[(col, rank)]``.
    """
    wanted = {c: list(r) for c, r in (wanted or {}).items()}
    cols = sorted(set(wanted) | set(quantiles or {}))
    vals = {c: F.col(c).cast("double") for c in cols}
    counts_row = df.agg(*[F.count(vals[c]).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = {c: int(counts_row[f"n{i}"]) for i, c in enumerate(cols)}
    for c, qs in (quantiles or {}).items():
        n = counts[c]
        for q in qs:
            pos = q * (n - 1)
            wanted.setdefault(c, []).extend([int(math.floor(pos)) + 1, int(math.ceil(pos)) + 1])
    tasks = []
    for c in cols:
        n = counts[c]
        for r in sorted({r for r in wanted.get(c, []) if 1 <= r <= n}):
            tasks.append((c, r))
    if not tasks:
        return counts, {}

    brackets, below, left, eps = {}, {}, tasks, 3.0 / accuracy
    while left:
        levels = {t: (t[1] - 1) / max(counts[t[0]] - 1, 1) for t in left}
        found = df.agg(*[F.percentile_approx(vals[c], [max(0.0, levels[c, r] - eps), min(1.0, levels[c, r] + eps)], accuracy)
                         .alias(f"b{i}") for i, (c, r) in enumerate(left)]).first()
        ends = {t: (-math.inf, math.inf) if eps >= 1 else found[i] for i, t in enumerate(left)}
        row = df.agg(*[x for t in left for x in (F.count_if(vals[t[0]] < F.lit(ends[t][0])),
                                                 F.count_if(vals[t[0]] <= F.lit(ends[t][1])))]).first()
        for i, t in enumerate(left):
            if row[2 * i] < t[1] <= row[2 * i + 1]:
                brackets[t], below[t] = ends[t], row[2 * i]
        # A rank outside its bracket gets a wider one.
        left, eps = [t for t in left if t not in brackets], 8 * eps

    tagged = None
    for i, (c, r) in enumerate(tasks):
        lo, hi = brackets[(c, r)]
        part = df.where((vals[c] >= F.lit(lo)) & (vals[c] <= F.lit(hi))).select(
            F.lit(i).alias("t"), vals[c].alias("v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    # A window holds the distinct values of one bracket: ties are counted before.
    values = tagged.groupBy("t", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = values.withColumn("k", F.sum("c").over(Window.partitionBy("t").orderBy("v")))
    want = F.lit(False)
    for i, (c, r) in enumerate(tasks):
        rank = r - below[(c, r)]
        want = want | ((F.col("t") == i) & (F.col("k") >= rank) & (F.col("k") - F.col("c") < rank))
    picked = {row["t"]: row["v"] for row in ranked.where(want).collect()}
    return counts, {(c, r): picked[i] for i, (c, r) in enumerate(tasks)}


def order_statistics(df: DataFrame, col: str, ranks: list[int],
                     accuracy: int = DEFAULT_ACCURACY, n: int | None = None) -> dict[int, float]:
    """Values of 1-based ``ranks`` among the sorted non-null values of ``col``."""
    _, values = column_order_statistics(df, {col: ranks}, accuracy)
    return {r: values[(col, r)] for r in ranks if (col, r) in values}


def multi_quantiles(df: DataFrame, wanted: dict[str, list[float]],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, tuple[int, list[float | None]]]:
    """Per column ``(n, [quantile(q)...])`` with linear interpolation at ``q(n-1)``."""
    counts, values = column_order_statistics(df, None, accuracy, quantiles=wanted)
    out = {}
    for c, qs in wanted.items():
        n = counts[c]
        res = []
        for q in qs:
            if n == 0:
                res.append(None)
                continue
            pos = q * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            v_lo, v_hi = values[(c, lo + 1)], values[(c, hi + 1)]
            res.append(v_lo + (pos - lo) * (v_hi - v_lo))
        out[c] = (n, res)
    return out


def exact_quantiles(df: DataFrame, col: str, qs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> tuple[int, list[float | None]]:
    """``(n, [quantile(q) for q in qs])`` of one column."""
    return multi_quantiles(df, {col: list(qs)}, accuracy)[col]


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    return exact_quantiles(df, col, [q])[1][0]
