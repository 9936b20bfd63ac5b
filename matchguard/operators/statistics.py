"""Statistical tests and outlier counts over processed matches.

Spark reduces the data to sufficient statistics: value counts, mid-rank sums
(via the bucketed prefix sums of :mod:`matchguard.functions.ranks`), moments
and co-moments.  Only the final p-value is scalar math, applied to the few
aggregated rows by an Arrow UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchguard.config import FLAG_COLUMNS
from matchguard.functions import distributions as D
from matchguard.functions.quantiles import exact_quantiles, multi_quantiles
from matchguard.functions.ranks import mid_rank, prefix_counts
from matchguard.session import ship_package, store

OUTLIER_MEASURES = ("total_goals", "total_cards", "odds_movement_abs_max", "total_fouls")
SPEARMAN_PAIRS = (
    ("total_goals", "total_cards"), ("total_goals", "total_fouls"),
    ("total_goals", "total_corners"), ("total_cards", "total_fouls"),
    ("total_cards", "total_corners"), ("total_fouls", "total_corners"),
)


def flag_correlation(processed: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Pearson matrix of the flags (sample statistics); NULL for a constant flag."""
    present = [f for f in flags if f in processed.columns]
    aggs = [F.stddev_samp(F.col(f).cast("double")).alias(f"sd__{f}") for f in present]
    for i, a in enumerate(present):
        for b in present[i + 1:]:
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double"))
                        .alias(f"cov__{a}__{b}"))
    row = processed.agg(*aggs)
    cells = []
    for a in present:
        for b in present:
            sa, sb = F.col(f"sd__{a}"), F.col(f"sd__{b}")
            if a == b:
                val = F.when(sa > 0, F.lit(1.0))
            else:
                x, y = sorted((a, b), key=present.index)
                val = F.when((sa > 0) & (sb > 0), F.col(f"cov__{x}__{y}") / (sa * sb))
            cells.append(F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"),
                                  val.cast("double").alias("corr")))
    return row.select(F.inline(F.array(*cells)))


def _chi_square_from_cells(cells: DataFrame) -> DataFrame:
    """Chi-square of independence from ``(r, c, observed)`` cells (zeros included)."""
    ship_package(cells.sparkSession)
    rows_t = cells.groupBy("r").agg(F.sum("o").alias("rt"))
    cols_t = cells.groupBy("c").agg(F.sum("o").alias("ct"))
    n = cells.agg(F.sum("o")).scalar()
    nr = cells.agg(F.countDistinct(F.when(F.col("o") > 0, F.col("r")))).scalar()
    nc = cells.agg(F.countDistinct(F.when(F.col("o") > 0, F.col("c")))).scalar()
    j = (cells.join(rows_t, "r").join(cols_t, "c")
         .withColumns({"e": F.col("rt") * F.col("ct") / n, "nr": nr, "nc": nc})
         .where(F.col("rt") > 0).where(F.col("ct") > 0))
    dof = (F.col("nr") - 1) * (F.col("nc") - 1)
    dev = F.abs(F.col("o") - F.col("e"))
    corr = F.when(dof == 1, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    stat = j.groupBy("nr", "nc").agg(F.sum((dev - corr) ** 2 / F.col("e")).alias("chi2"))
    ok = (F.col("nr") >= 2) & (F.col("nc") >= 2)
    out = stat.select(F.when(ok, F.col("chi2")).alias("chi2"),
                      F.when(ok, dof).cast("int").alias("dof"))
    out = out.withColumn("p", D.chi2_sf_udf(F.col("chi2"), F.col("dof").cast("double")))
    return out.select("chi2", "dof", "p", (F.col("p") < 0.05).alias("significant"))


def chi_square(contingency: DataFrame) -> DataFrame:
    """Chi-square of result × half-time change from the contingency cells."""
    cells = contingency.select("result", F.inline(F.array(
        F.struct(F.lit("0").alias("c"), F.col("unchanged").alias("o")),
        F.struct(F.lit("1").alias("c"), F.col("changed").alias("o")))))
    cells = cells.withColumnRenamed("result", "r").withColumn("o", F.col("o").cast("double"))
    spark = contingency.sparkSession
    empty = spark.createDataFrame([(None, None, None, None)],
                                  "chi2 double, dof int, p double, significant boolean")
    return _one_row(_chi_square_from_cells(cells), empty)


def _one_row(res: DataFrame, empty: DataFrame) -> DataFrame:
    """The result row, or an all-NULL row when the input was empty."""
    marked = res.withColumn("__k", F.lit(0)).unionByName(empty.withColumn("__k", F.lit(1)))
    return marked.orderBy("__k").limit(1).drop("__k")



def mann_whitney(processed: DataFrame, value: str = "odds_movement_abs_max",
                 group: str = "result_surprise", min_rows: int = 10) -> DataFrame:
    """Two-sided U test of ``value`` between group 1 and group 0."""
    ship_package(processed.sparkSession)
    data = store(processed.where(F.col(value).isNotNull() & F.col(group).isin(0, 1)).select(
        F.col(value).cast("double").alias("v"), F.col(group).alias("g")))
    counts = data.groupBy("v").agg(F.count_if(F.col("g") == 1).alias("c1"),
                                   F.count(F.lit(1)).alias("c"))
    ranked = prefix_counts(counts, [], "v", ["c"])
    sums = ranked.agg(
        F.sum("c1").alias("n1"), (F.sum("c") - F.sum("c1")).alias("n2"),
        F.sum(F.col("c1") * mid_rank("below_c", "c")).alias("r1"),
        F.sum(F.col("c").cast("double") ** 3 - F.col("c")).alias("ties"))
    _, (m1,) = exact_quantiles(data.where(F.col("g") == 1), "v", [0.5])
    _, (m2,) = exact_quantiles(data.where(F.col("g") == 0), "v", [0.5])
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")   # products exceed a long
    nn = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    mu = n1 * n2 / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((nn + 1) - F.col("ties") / (nn * (nn - 1))))
    big_u = F.greatest(u1, n1 * n2 - u1)
    z = F.try_divide(big_u - mu - 0.5, sigma)
    ok = (n1 > min_rows) & (n2 > min_rows)
    out = sums.select(
        F.coalesce(n1, F.lit(0)).cast("long").alias("n_surprise"),
        F.coalesce(n2, F.lit(0)).cast("long").alias("n_expected"),
        F.when(ok, u1).alias("u"), F.when(ok, z).alias("__z"),
        F.lit(m1).cast("double").alias("median_surprise"),
        F.lit(m2).cast("double").alias("median_expected"))
    out = out.withColumn("p", F.when(F.col("u").isNotNull(), F.when(
        F.col("__z").isNull(), F.lit(1.0)).otherwise(D.normal_two_sided_udf(F.col("__z")))))
    return out.select("n_surprise", "n_expected", "u", "p", "median_surprise", "median_expected",
                      (F.col("p") < 0.05).alias("significant"))


def kruskal_wallis(processed: DataFrame, value: str = "total_flags", group: str = "league_code",
                   min_rows: int = 30) -> DataFrame:
    """H test of ``value`` across groups with more than ``min_rows`` rows."""
    ship_package(processed.sparkSession)
    data = store(processed.where(F.col(group).isNotNull() & F.col(value).isNotNull())
                       .select(group, value))
    sizes = data.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    eligible = sizes.where(F.col("__n") > min_rows).select(group)
    data = data.join(F.broadcast(eligible), group, "left_semi").select(
        F.col(value).cast("double").alias("v"), F.col(group).alias("g"))
    per_value = data.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    ranks = prefix_counts(per_value, [], "v", ["c"]).select(
        "v", "c", mid_rank("below_c", "c").alias("rank"))
    cells = data.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cg"))
    rsum = (cells.join(ranks.select("v", "rank"), "v")
            .groupBy("g").agg(F.sum(F.col("cg") * F.col("rank")).alias("R"),
                              F.sum("cg").alias("ng")))
    tot = rsum.agg(F.count(F.lit(1)).alias("k"), F.sum("ng").alias("N"),
                   F.sum(F.col("R") ** 2 / F.col("ng")).alias("s"))
    ties = ranks.agg(F.sum(F.col("c").cast("double") ** 3 - F.col("c"))).scalar()
    nn = F.col("N").cast("double")
    h = 12.0 / (nn * (nn + 1)) * F.col("s") - 3.0 * (nn + 1)
    h = F.try_divide(h, 1.0 - ties / (nn ** 3 - nn))
    ok = F.col("k") >= 2
    out = tot.select(
        F.col("k").cast("int").alias("groups"), F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, h).alias("h"), F.col("k"))
    out = out.withColumn("p", F.when(F.col("h").isNotNull(),
                                     D.chi2_sf_udf(F.col("h"), (F.col("k") - 1).cast("double"))))
    return out.select("groups", "n", "h", "p", (F.col("p") < 0.05).alias("significant"))


def spearman_pairs(processed: DataFrame, pairs=SPEARMAN_PAIRS, min_rows: int = 30) -> DataFrame:
    """Spearman rho and p per column pair; NULLs dropped per pair."""
    ship_package(processed.sparkSession)
    processed = store(processed.select(*{c for pair in pairs for c in pair}))
    long = processed.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    key = ["col_a", "col_b"]
    cells = long.groupBy(*key, "x", "y").agg(F.count(F.lit(1)).alias("c"))
    rx = prefix_counts(cells.groupBy(*key, "x").agg(F.sum("c").alias("cx")), key, "x", ["cx"])
    ry = prefix_counts(cells.groupBy(*key, "y").agg(F.sum("c").alias("cy")), key, "y", ["cy"])
    rx = rx.select(*key, "x", mid_rank("below_cx", "cx").alias("rx"))
    ry = ry.select(*key, "y", mid_rank("below_cy", "cy").alias("ry"))
    j = cells.join(rx, [*key, "x"]).join(ry, [*key, "y"])
    c = F.col("c").cast("double")
    m = j.groupBy(*key).agg(
        F.sum(c).alias("n"), F.sum(c * F.col("rx")).alias("sx"), F.sum(c * F.col("ry")).alias("sy"),
        F.sum(c * F.col("rx") ** 2).alias("sxx"), F.sum(c * F.col("ry") ** 2).alias("syy"),
        F.sum(c * F.col("rx") * F.col("ry")).alias("sxy"))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") ** 2 / n
    vy = F.col("syy") - F.col("sy") ** 2 / n
    rho = F.when((vx > 1e-9 * F.col("sxx")) & (vy > 1e-9 * F.col("syy")), cov / F.sqrt(vx * vy))
    rho = F.least(F.greatest(rho, F.lit(-1.0)), F.lit(1.0))
    ok = n > min_rows
    out = m.select(*key, n.cast("long").alias("n"), F.when(ok, rho).alias("rho"))
    t = F.col("rho") * F.sqrt((F.col("n") - 2) / (1.0 - F.col("rho") ** 2))
    p = (F.when(F.col("rho").isNull(), F.lit(None).cast("double"))
         .when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0))
         .otherwise(D.t_two_sided_udf(t, (F.col("n") - 2).cast("double"))))
    spark = processed.sparkSession
    order = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)],
                                  "col_a string, col_b string, __i int")
    full = order.join(out.withColumn("p", p), key, "left")
    return full.select(*key, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rho", "p",
                       (F.col("p") < 0.05).alias("significant"))


def iqr_outliers(processed: DataFrame, measures=OUTLIER_MEASURES, min_rows: int = 10) -> DataFrame:
    spark = processed.sparkSession
    processed = store(processed.select(*[m for m in measures if m in processed.columns]))
    rows = []
    quart = multi_quantiles(processed, {m: [0.25, 0.75] for m in measures if m in processed.columns})
    for m in measures:
        if m not in quart:
            continue
        n, (q1, q3) = quart[m]
        if n < min_rows:
            continue
        iqr = q3 - q1
        rows.append((m, n, q1, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    fences = spark.createDataFrame(rows, "measure string, n long, q1 double, q3 double, "
                                         "lower double, upper double")
    counts = _outside(processed, [r[0] for r in rows], fences)
    return fences.join(counts, "measure", "left").select(
        "measure", "n", "q1", "q3", "lower", "upper",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
        (F.coalesce(F.col("outliers"), F.lit(0)) * 100.0 / F.col("n")).alias("pct"))


def _long(processed: DataFrame, measures: list[str]) -> DataFrame:
    return processed.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
        for m in measures]))).where(F.col("x").isNotNull())


def _outside(processed: DataFrame, measures: list[str], fences: DataFrame) -> DataFrame:
    if not measures:
        return fences.select("measure", F.lit(0).alias("outliers"))
    long = _long(processed, measures)
    # One fence row per measure: a bounded broadcast.
    j = long.join(F.broadcast(fences.select("measure", "lower", "upper")), "measure")
    return j.groupBy("measure").agg(
        F.count_if((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))).alias("outliers"))


def zscore_outliers(processed: DataFrame, measures=OUTLIER_MEASURES, min_rows: int = 10,
                    z: float = 2.0) -> DataFrame:
    present = [m for m in measures if m in processed.columns]
    long = _long(processed, present)
    stats = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                        F.stddev_pop("x").alias("sd"))
    stats = stats.where(F.col("n") >= min_rows)
    j = long.join(F.broadcast(stats), "measure")
    counts = j.groupBy("measure").agg(F.count_if(
        (F.col("sd") > 0) & (F.abs((F.col("x") - F.col("mean")) / F.col("sd")) > z)).alias("outliers"))
    return stats.join(counts, "measure", "left").select(
        "measure", "n", "mean", "sd",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
        (F.coalesce(F.col("outliers"), F.lit(0)) * 100.0 / F.col("n")).alias("pct"))


NORMALITY_SCHEMA = T.StructType([
    T.StructField("league_code", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("n_used", T.LongType()),
    T.StructField("w", T.DoubleType()), T.StructField("p", T.DoubleType()),
    T.StructField("normal", T.BooleanType()),
])


def normality_test(processed: DataFrame, value: str = "total_goals",
                   group=("league_code", "season"), max_n: int = 5000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk per group on all values, or an exact seeded sample of ``max_n``.

    The sample is the ``max_n`` smallest hashes of ``(seed, match_id)``.  A
    cheap pre-filter keeps each row with probability slightly above
    ``max_n / n_group`` (with a 10-sigma margin), so the per-group window
    that picks the final ``max_n`` sees about ``max_n`` rows even for a hot
    group; a group that falls short is redone with every row.
    """
    ship_package(processed.sparkSession)
    g = list(group)
    data = store(processed.where(F.col(value).isNotNull()).select(
        *g, "match_id", F.col(value).cast("double").alias("x"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("match_id").cast("string")), F.lit(1 << 52))
         .cast("double") / float(1 << 52)).alias("u")))
    sizes = data.groupBy(*g).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 3)
    keep_p = F.least(F.lit(1.0), (max_n + 10 * max_n ** 0.5 + 100) / F.col("n"))
    cand = data.join(F.broadcast(sizes.withColumn("kp", keep_p)), g).where(F.col("u") < F.col("kp"))
    w = Window.partitionBy(*g).orderBy("u", "match_id")
    picked = cand.withColumn("r", F.row_number().over(w)).where(F.col("r") <= max_n)
    got = picked.groupBy(*g).agg(F.count(F.lit(1)).alias("got"))
    short = (sizes.join(got, g, "left")
             .where(F.coalesce(F.col("got"), F.lit(0)) < F.least(F.col("n"), F.lit(max_n)))
             .select(*g))
    redo = (data.join(F.broadcast(short), g, "left_semi")
            .withColumn("r", F.row_number().over(w)).where(F.col("r") <= max_n))
    picked = picked.join(F.broadcast(short), g, "left_anti").select(*g, "x").unionByName(
        redo.select(*g, "x"))
    sample = picked.join(F.broadcast(sizes), g)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        wv, pv = D.shapiro_wilk(pdf["x"].to_numpy())
        return pd.DataFrame([{
            "league_code": pdf[g[0]].iloc[0], "season": pdf[g[1]].iloc[0],
            "n": int(pdf["n"].iloc[0]), "n_used": len(pdf), "w": wv, "p": pv, "normal": pv > 0.05}])

    return sample.groupBy(*g).applyInPandas(test, NORMALITY_SCHEMA)


def false_discovery_rate(df: DataFrame, p: str) -> DataFrame:
    """Add ``q_value``: the p-values of ``df`` corrected for their number (Benjamini-Hochberg).

    The distinct p-values are counted and ranked in buckets, so no task orders all rows.
    """
    counts = df.groupBy(p).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    ranked = prefix_counts(counts, [], p, ["n"])
    rates = ranked.select(p, (F.col(p) * (total / (F.col("below_n") + F.col("n")))).alias("rate"))
    rates = store(rates.repartitionByRange(p).withColumn("bucket", F.spark_partition_id()))
    upwards = Window.partitionBy("bucket").orderBy(p).rowsBetween(0, Window.unboundedFollowing)
    later = Window.orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)      # one row per bucket
    higher = rates.groupBy("bucket").agg(F.min("rate").alias("lowest")).select("bucket", F.min("lowest").over(later).alias("higher"))
    rates = rates.withColumn("own", F.min("rate").over(upwards)).join(F.broadcast(higher), "bucket")
    return df.join(rates.select(p, F.least("own", "higher").alias("q_value")), p)
