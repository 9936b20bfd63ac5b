"""Shared Spark steps of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.session import materialize, ship_package

#: Largest side that is broadcast, in numbers or hashes it holds; a larger one is joined by shuffle.
BROADCAST_CELLS = 6_000_000


#: Bytes of a batch that tasks exchange with Python; texts differ too much in length to count rows.
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str) -> DataFrame:
    """``mapInArrow`` with this package shipped to the executors.

    Bounds the session's Arrow batches, as several whole texts are held at once.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def small(df: DataFrame, arrays: tuple[str, ...] = ()) -> DataFrame:
    """``df``, of numbers and the given arrays of numbers, marked for broadcast if it is small.

    It is stored first, then its cells are counted.
    """
    df = materialize(df)
    cells = sum((F.size(a) for a in arrays), F.lit(len(df.columns)))
    total = df.agg(F.sum(cells)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_CELLS else df


def fold(id_column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id as text; null counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup key-sorted batches so that no group of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        end = tuple(c[-1].as_py() for c in columns)
        if last is not None and tuple(c[0].as_py() for c in columns) == last == end:
            held.append(batch)
            continue
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            values = c.to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
        cut = int(np.flatnonzero(changed)[-1]) if changed.any() else 0
        if held and (cut or last != end):
            first = cut if last == tuple(c[0].as_py() for c in columns) or cut else 0
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = [batch.slice(first)]
        else:
            if cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            held = [batch.slice(cut)]
        last = end
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(df: DataFrame, key: str, member: str, weight: str, limit: int) -> DataFrame:
    """Add ``block`` so that (key, block) groups stay within ``limit`` of ``weight``.

    A key beyond the limit is cut into g blocks by a hash of ``member``, and each
    pair of blocks forms one group: any two members still meet in some group.
    """
    hot = materialize(df.groupBy(key).agg(F.sum(weight).alias("_w"))
                      .where(F.col("_w") > limit)
                      .select(key, F.ceil(2 * F.col("_w") / limit).cast("int").alias("_g")))
    if hot.isEmpty():
        return df.withColumn("block", F.lit(0))
    own = F.pmod(F.xxhash64(member, F.lit(key)), F.col("_g")).cast("int")
    return (df.join(hot, key, "left")
            .withColumn("_g", F.coalesce("_g", F.lit(1)))
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_g") - 1)))
            .withColumn("block", F.least("_own", "_other") * F.col("_g") + F.greatest("_own", "_other"))
            .drop("_g", "_own", "_other"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): node, root (its smallest node).

    Alternates the large-star and small-star steps, each of which points nodes at the
    smallest neighbour known, until nothing changes (a logarithmic number of rounds).
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.min("b").alias("low"))

    now, seen = materialize(edges.where("a <> b").select("a", "b").distinct()), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        down = smallest(large)
        now = materialize(large.join(down, "a")
                          .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                          .select("e.a", "e.b").where("a <> b").distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
