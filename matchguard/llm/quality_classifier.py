"""Quality classifier: random Fourier features of document statistics.

Each text becomes ``STATISTICS`` numbers about its characters, words and repetition.  A
fixed random projection with cosines approximates a Gaussian kernel on them.  Partitions
sum up the normal equations of a ridge regression, whose solution scores every text, and
an isotonic fit turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.llm.measures import CLASSES, Measured, per_row
from matchguard.session import materialize

STATISTICS = len(CLASSES) + 9
FEATURES = 192
WIDTH = 4.0              # of the kernel, in standard deviations
RIDGE = 1e-3             # times the number of labelled rows
BINS = 2000              # score steps of the isotonic fit
ROWS_PER_SUM = 50_000    # labelled rows that share one set of partial sums
THRESHOLD = 0.3


def _statistics(m: Measured, block: words.Texts) -> np.ndarray:
    n, size = np.maximum(m.n_words, 1), np.maximum(np.diff(block.offsets), 1)
    length = m.ends - m.starts
    mean = per_row(length, m) / n
    key = np.unique(m.hashes ^ words.mix(m.word_row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    distinct = np.bincount(m.word_row[key], minlength=block.rows)
    exclaimed = np.bincount(np.searchsorted(block.offsets, np.flatnonzero(block.data == 33), side="right") - 1,
                            minlength=block.rows)
    return np.column_stack([
        m.classes / size[:, None], np.log1p(m.n_words), mean, np.sqrt(np.maximum(per_row(length ** 2, m) / n - mean ** 2, 0)),
        distinct / n ** 0.9, m.n_dup_lines / m.n_lines, m.n_repeat_words / n, np.log1p(m.n_words / m.n_lines),
        per_row(length <= 3, m) / n, exclaimed / size])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.texts(batch.column("text")):
            flat = pa.array(_statistics(Measured(block), block).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, STATISTICS, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(block.first, block.rows) for c in ("doc_id", "held_out")), lists],
                ["doc_id", "held_out", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


class Features:
    """The random features; equal for every run."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        rng = np.random.default_rng(7)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1)
        self.directions = rng.normal(size=(STATISTICS, FEATURES)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pools neighbours that violate it)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality, 0 or 1.  Rows whose id hashes to remainder 0 of 5
    are held out and never learnt from.  Of several labels for an id the larger counts;
    null ids and labels teach nothing.  Null text counts as empty.  Without labelled rows
    every score is 0.5.
    """
    ids = dict(docs.dtypes)["doc_id"]
    described = materialize(frames.map_batches(
        docs.select("doc_id", "text", (frames.fold("doc_id", 5) == 0).alias("held_out")), _describe,
        f"doc_id {ids}, held_out boolean, statistics array<double>"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    train = materialize(described.where("not held_out").join(known, "doc_id").select("statistics", "quality"))
    item = [F.col("statistics")[i] for i in range(STATISTICS)]
    first = train.agg(F.count("*"), *(F.avg(x) for x in item), *(F.stddev_pop(x) for x in item)).first()
    if not first[0]:
        return described.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    features = Features(np.array(first[1:STATISTICS + 1]), np.array(first[STATISTICS + 1:]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = features(_matrix(batch.column("statistics")))
            total += x.T @ np.column_stack([x, batch.column("quality").to_numpy()])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    parts = train.repartition(1 + first[0] // ROWS_PER_SUM)
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, value in frames.map_batches(parts, sums, "i long, j long, value double").groupBy("i", "j").sum("value").collect():
        total[i, j] = value
    weights = np.linalg.solve(total[:, :-1] + RIDGE * first[0] * np.eye(len(total)), total[:, -1])

    def step(statistics: pa.Array) -> np.ndarray:
        return np.clip(features(_matrix(statistics)) @ weights * BINS, 0, BINS - 1).astype(np.int64)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(step(batch.column("statistics"))), batch.column("quality")], ["step", "quality"])

    seen = sorted(frames.map_batches(train, steps, "step long, quality double").groupBy("step")
                  .agg(F.avg("quality"), F.count("*")).collect())
    at, share, count = (np.array(x, float) for x in zip(*seen))
    curve = np.interp(np.arange(BINS), at, isotonic(share, count))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = curve[step(batch.column("statistics"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(value),
                                              pa.array((value >= THRESHOLD).astype(np.int32))], names)

    names = ["doc_id", "held_out", "score", "predicted"]
    return frames.map_batches(described, score, f"doc_id {ids}, held_out boolean, score double, predicted int")


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return classify(frames.table(spark, data_dir, "documents"), frames.table(spark, data_dir, "labels"))
