"""A training mix in which each source gets its target share of the words.

A document may belong to several sources.  Documents of the same sources form a pattern.
Sources that share no documents give their own target.  For the others the patterns' sizes
reach the Spark driver, where a minimum-cost flow routes their words to
the sources' targets, where using a pattern once is free and each repetition costs more
than the one before.  Which documents a pattern gives for a part of a pass is drawn by a
seeded hash, so reruns agree.  Documents with more than a ``LONG``-th of a pattern's words are
tried first, while there is most room; the others then fill what is left.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.functions.ranks import prefix_counts
from matchguard.llm import frames
from matchguard.session import materialize, ship_package

WEIGHTS = (5, 2, 1)
REPEATS = 3
#: Sets of sources that share documents; more are an error, as the driver solves their flow.
PATTERNS = 200_000
BUCKET = 1000
LONG = 100
WORD = "[^\\x20\\x09-\\x0D]+"
_NULL, _NAMED = "~", "="   # sorts the source without a name last


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, the words wanted of each of ``sources`` (source, size), in all as many as there are.

    Sources in order take the weights in turn.  No target exceeds ``repeats`` times its
    source; what is cut off goes to the others by weight.
    """
    turn = prefix_counts(sources.withColumn("one", F.lit(1)), [], "source", ["one"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("below_one", F.lit(len(weights))) + 1).cast("int"))
    weighed = materialize(turn.select(*sources.columns, weight.alias("weight")))
    total = weighed.agg(F.sum("size")).first()[0] or 0
    unit, known = 0.0, -1      # words for each unit of weight; it rises as more sources are full
    while True:
        full = repeats * F.col("size") <= unit * F.col("weight")
        n, words, free = weighed.agg(F.count_if(full), F.sum(F.when(full, repeats * F.col("size"))),
                                     F.sum(F.when(~full, F.col("weight")))).first()
        if n == known or not free:
            break
        unit, known = max(unit, (total - (words or 0)) / free), n
    return weighed.withColumn("target", F.least(F.lit(float(repeats)) * F.col("size"), unit * F.col("weight"))).drop("weight")


def route(patterns: list[tuple[tuple[str, ...], int]], wanted: dict[str, float], repeats: int = REPEATS) -> list[float]:
    """Words to take of each pattern (its sources, its size), at the least repetition cost.

    Capacity is opened pass by pass.  Within a pass, paths that take words back from one
    source and make up for them elsewhere move the flow until no source can get more, so a
    further repetition is used only where earlier ones cannot help.
    """
    used = [0.0] * len(patterns)
    flow: list[dict[str, float]] = [{} for _ in patterns]
    of: dict[str, list[int]] = {s: [] for s in wanted}
    for i, (sources, size) in enumerate(patterns):
        for s in sources if size else ():
            of[s].append(i)
    need, least = dict(wanted), 1e-9 * max(1.0, sum(wanted.values()))
    for level in range(1, repeats + 1):
        for source in sorted(need):
            while need[source] > least:
                came: dict[str, tuple[int, str] | None] = {source: None}
                queue, end, tried = deque([source]), None, set()
                while queue and end is None:
                    s = queue.popleft()
                    for i in of[s]:
                        if level * patterns[i][1] - used[i] > least:
                            end = (i, s)
                            break
                        if i not in tried:
                            tried.add(i)
                            for other, amount in flow[i].items():
                                if amount > least and other not in came:
                                    came[other] = (i, s)
                                    queue.append(other)
                if end is None:
                    break
                i, s = end
                amount, path, at = min(need[source], level * patterns[i][1] - used[i]), [(i, s, None)], s
                while came[at]:
                    j, before = came[at]
                    amount = min(amount, flow[j][at])
                    path.append((j, before, at))
                    at = before
                used[i] += amount
                need[source] -= amount
                for j, to, back in path:
                    flow[j][to] = flow[j].get(to, 0.0) + amount
                    if back is not None:
                        flow[j][back] -= amount
    return used


def _fill(bucket: pd.DataFrame) -> pd.DataFrame:
    """Which documents of one bucket, in drawn order, still fit in the words left."""
    bucket = bucket.sort_values(["draw", "size"])
    left, taken = bucket["left"].iloc[0], []
    for size in bucket["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return bucket.assign(taken=taken)[["number", "draw", "size", "taken"]]


def mix(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> tuple[DataFrame, DataFrame]:
    """``docs`` with size and copies, and the sources with size and target.

    ``docs`` needs doc_id, text and sources (array of strings).  ``size`` counts words, 0 for null.
    A document belongs to each distinct source of its array, null being a source as well;
    without any, it gets 0 copies.  ``copies`` is at most ``repeats``.  Rows with equal id and
    size are drawn together.  Columns size and copies are replaced.  In the second table a
    source is its name after ``=``, or ``~`` for null.
    """
    sources = F.array_sort(F.array_distinct(F.transform(F.coalesce("sources", F.array().cast("array<string>")), lambda s: F.coalesce(
        F.concat(F.lit(_NAMED), s), F.lit(_NULL)))))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    others = F.struct(*(c for c in docs.columns if c not in ("size", "copies")))
    rows = docs.select(others.alias("row"), "doc_id", size.alias("size"), sources.alias("pattern"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sizes = materialize(rows.select("pattern", "size", "draw"))
    patterns = materialize(sizes.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                           .withColumn("number", F.monotonically_increasing_id()))
    by_source = (patterns.select(F.explode("pattern").alias("source"), "size", (F.size("pattern") > 1).alias("shares"))
                 .groupBy("source").agg(F.sum("size").alias("size"), F.max("shares").alias("shares")))
    known = targets(by_source, weights, repeats)
    # Words that several sources share count for each of them, but only once in all.
    once = patterns.where(F.size("pattern") > 0).agg(F.sum("size")).first()[0] or 0
    scale = once / max(1, known.agg(F.sum("size")).first()[0] or 0)
    known = materialize(known.withColumn("target", F.col("target") * scale))

    # A source that shares no documents gives its own target; only the others need the flow.
    first = known.select(F.col("source").alias("first"), "target", "shares")
    patterns = patterns.join(frames.small(first), F.get("pattern", F.lit(0)) == F.col("first"), "left").drop("first")
    flow = patterns.where("shares").select("pattern", "size", "number").limit(PATTERNS + 1).collect()
    if len(flow) > PATTERNS:
        raise ValueError(f"more than {PATTERNS} sets of sources that share documents")
    flow.sort(key=lambda p: p.pattern)
    used = route([(tuple(p.pattern), p["size"]) for p in flow],
                 {r.source: r.target for r in known.where("shares").collect()} if flow else {}, repeats)
    spark = docs.sparkSession
    routed = spark.createDataFrame([(p.number, u) for p, u in zip(flow, used)], "number long, used double")
    plan = patterns.join(F.broadcast(routed), "number", "left").withColumn(
        "used", F.coalesce(F.when(F.col("shares"), F.col("used")).otherwise(F.col("target")), F.lit(0.0)))
    whole = F.coalesce(F.least(F.lit(repeats), F.floor(F.try_divide("used", "size") + 1e-9)), F.lit(0)).cast("int")
    plan = plan.withColumns({"whole": whole, "buckets": F.greatest(F.lit(1), F.expr(f"n div greatest({BUCKET}, bigint(sqrt(n)))"))})
    # A single bucket is tried as a whole anyway.
    plan = frames.small(plan.select("pattern", "number", "whole", F.greatest(F.lit(0.0), F.col("used") - F.col("whole") * F.col("size")).alias("rest"),
                                    "buckets", F.when(F.col("buckets") > 1, F.col("size") / LONG).otherwise(float("inf")).alias("long")), ("pattern",))
    bucket = F.pmod("draw", "buckets")
    drawn = materialize(sizes.where("size > 0").join(plan, "pattern").where("rest > 0")
                        .groupBy("number", "draw", "rest", "buckets", "long").agg(F.sum("size").alias("size"))
                        .withColumn("bucket", bucket))
    ship_package(spark)
    fill = lambda df: df.select("number", "draw", "size", "left").groupBy("number").applyInPandas(_fill, "number long, draw long, size long, taken boolean")
    first = materialize(fill(drawn.where("size > long").withColumn("left", F.col("rest"))))    # fewer than LONG for each pattern
    room = frames.small(first.where("taken").groupBy("number").agg(F.sum("size").alias("used")))
    others = drawn.where("size <= long")
    filled = (others.groupBy("number", "rest", "bucket").agg(F.sum("size").alias("words"))
              .join(room, "number", "left").withColumn("rest", F.col("rest") - F.coalesce("used", F.lit(0)))
              .withColumn("before", F.expr("sum(words) over (partition by number order by bucket) - words"))
              .where("before <= rest and before + words > rest")
              .select("number", F.col("bucket").alias("last"), (F.col("rest") - F.col("before")).alias("left")))
    filled = frames.small(filled)
    tried = first.unionByName(fill(others.join(filled, "number").where("bucket = last and size <= left")))
    tried = frames.small(tried.select(F.col("number").alias("tried"), F.col("draw").alias("tried_draw"), "taken"))
    more = (F.col("rest") > 0) & F.coalesce("taken", F.col("bucket") < F.coalesce("last", "buckets"))
    chosen = (rows.join(plan, "pattern").withColumn("bucket", bucket).join(filled, "number", "left")
              .join(tried, (F.col("number") == F.col("tried")) & (F.col("draw") == F.col("tried_draw")), "left")
              .select("row.*", "size", (F.col("whole") + (more & (F.col("size") > 0)).cast("int")).alias("copies")))
    return chosen, known.select("source", "size", "target")


def mix_by_source(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source and more) with size, source_size, target, copies, taken.

    Every document belongs to its one source.  ``taken`` counts the words that the mix
    takes of it, repeats included.  Columns of these names are replaced.
    """
    added = ("sources", "source_size", "target", "taken", "mixed_source")
    rows = docs.select(*(c for c in docs.columns if c not in added), F.array("source").alias("sources"))
    mixed, known = mix(rows, seed)
    table = frames.small(known.select(F.col("source").alias("mixed_source"), F.col("size").alias("source_size"), "target"))
    key = F.coalesce(F.concat(F.lit(_NAMED), "source"), F.lit(_NULL))
    return (mixed.join(table, key == F.col("mixed_source")).drop("mixed_source", "sources")
            .withColumn("taken", F.col("size") * F.col("copies")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken."""
    docs = frames.table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_by_source(docs).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
