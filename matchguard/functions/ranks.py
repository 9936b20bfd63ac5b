"""Mid-ranks over distinct values, as a parallel prefix sum.

Rank tests (Mann-Whitney, Kruskal-Wallis, Spearman) and the ROC area only
need, for each distinct value, how many values lie below it.  Values are
first aggregated to ``(group, value) -> counts`` (a partial aggregate, so a
hot value costs one row).  Distinct values are then range-partitioned and
stored; each partition is a bucket, so their number follows the size of the
data and the session's shuffle partitions.  Bucket totals are prefix-summed in
a small window (one row per group and bucket), and a window inside each bucket
adds the local running count.  No window ever spans a whole group of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.session import store


def prefix_counts(counts: DataFrame, group: list[str], value: str, count_cols: list[str],
                  buckets: int | None = None) -> DataFrame:
    """Add ``below_<c>`` = sum of ``c`` over strictly smaller values in the group.

    ``counts`` has one row per ``(group..., value)``.  ``buckets`` sets their number
    instead of leaving it to the size of the data.
    """
    order = [*group, value]
    ranged = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    df = store(ranged.withColumn("__b", F.spark_partition_id()))

    totals = df.groupBy(*group, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in count_cols])
    wb = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__b", *[
        F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in count_cols])

    wv = Window.partitionBy(*group, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select("*", *[F.coalesce(F.sum(c).over(wv), F.lit(0)).alias(f"__l_{c}")
                             for c in count_cols])
    out = local.join(offsets, [*group, "__b"], "inner")
    return out.select(*counts.columns, *[
        (F.col(f"__o_{c}") + F.col(f"__l_{c}")).alias(f"below_{c}") for c in count_cols])


def mid_rank(below: str, count: str):
    """Mid-rank of a value: rows below plus half of the ties, 1-based."""
    return F.col(below) + (F.col(count) + 1) / 2.0
