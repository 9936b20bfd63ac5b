"""Phrases whose words occur together more often than apart, per language.

Texts break into pieces at punctuation and line ends, and pieces into words.  The pieces form
a weighted de Bruijn graph: its nodes are pairs of neighbouring words, and each run of three words
is an edge between the two pairs that it overlaps.  Only edges are counted over the corpus.  A
pair's own count follows from the graph: what leaves its node by edges, and the pieces that
end there.  Where a path runs on unbranched, a pair says no more than its edge, so such pairs
are merged into the edge (as far as ``ABSORBED`` of a pair's count may run through one edge).

A phrase found fewer than ``MIN_COUNT`` times is of no use, and so is every phrase with a word
that rare.  While the list of frequent words is small enough to send to all tasks, pieces are
therefore cut at other words, which spares the shuffle most edges.  Beyond ``SENT_WORDS`` all
edges are counted; the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.session import materialize

MIN_COUNT = 10
#: Hundredths of a pair's count in one longer phrase beyond which the pair is part of that phrase.
ABSORBED = 50
TOP = 2000
UNKNOWN = "und"
SENT_WORDS = 4_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of neighbouring texts in one block: where they are, their keys and what follows."""

    def __init__(self, block: words.Texts, languages: np.ndarray):
        self.data = _LOWER[block.data]
        self.starts, self.ends, rows = block.spans(~_GAPS[block.data])
        self.row = np.repeat(np.arange(block.rows), np.diff(rows)) + block.first
        # A word's key names its language too.
        self.keys = words.mix(words.span_hashes(self.data, self.starts, self.ends, lower=False) * np.uint64(3) + languages[self.row])
        piece = np.searchsorted(np.flatnonzero(_BREAKS[block.data]), self.starts)
        self.goes_on = np.zeros(len(self.starts), bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def text(self, at: np.ndarray) -> pa.Array:
        edges = np.column_stack([self.starts, self.ends]).ravel()
        spans = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(self.data)])
        return spans.take(pa.array(2 * at)).cast(pa.large_string()).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        hashes = np.array([_hash(s) for s in names.dictionary.to_pylist()], np.uint64)
        languages = hashes[names.indices.to_numpy()] if batch.num_rows else hashes
        for block in words.texts(batch.column("text")):
            found = _Words(block, languages)
            if len(found.starts):
                yield batch, found


def _hash(text: str) -> np.uint64:
    data = np.frombuffer(text.encode(), np.uint8)
    return words.span_hashes(data, np.array([0]), np.array([len(data)]), lower=False)[0]


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, found in _blocks(batches):
        keys, at, counts = np.unique(found.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(found.row[at])), pa.array(keys.view(np.int64)), found.text(at),
                                          pa.array(counts)], ["lang", "key", "word", "n"])


def _edges(sent: Broadcast | None) -> Callable:
    """Counts of three-word runs (a, b, c) of each block; c is 0 where a piece ends after b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if sent is None else sent.value
        for _, found in _blocks(batches):
            if known is None:
                first = found.keys.view(np.int64)
            else:
                at = np.minimum(np.searchsorted(known, found.keys), len(known) - 1)
                first = np.where(known[at] == found.keys, at + 1, 0)
            second = np.where(found.goes_on & (first != 0), np.append(first[1:], 0), 0)
            third = np.where(second != 0, np.append(second[1:], 0), 0)
            run = np.column_stack([first, second, third])[second != 0]
            run = run[np.lexsort(run.T[::-1])]
            new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]).any(axis=1))) if len(run) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in run[new].T), pa.array(np.diff(np.append(new, len(run))))], ["a", "b", "c", "n"])
    return run


def _named(sent: Broadcast) -> Callable:
    """Replace places in the list of frequent words by the words' keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([np.zeros(1, np.int64), sent.value.view(np.int64)])
        for batch in batches:
            named = [pa.array(keys[batch.column(c).to_numpy()]) for c in "abc"]
            yield pa.RecordBatch.from_arrays([*named, batch.column("n"), batch.column("flow")], ["a", "b", "c", "n", "flow"])
    return run


def _graph(texts: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Pairs (a, b) found often enough with their count ``flow``, and a row for each frequent edge (c, n).

    Pairs without frequent edges have one row with c and n of 0.
    """
    sent = None
    if frequent.count() <= SENT_WORDS:
        keys = np.sort(np.append(frequent.select("key").toArrow()["key"].to_numpy(), 0).view(np.uint64))
        sent = texts.sparkSession.sparkContext.broadcast(keys)
    edges = (frames.map_batches(texts, _edges(sent), "a long, b long, c long, n long")
             .repartition("a", "b").groupBy("a", "b", "c").agg(F.sum("n").alias("n")))
    often = F.when((F.col("c") != 0) & (F.col("n") >= min_count), F.struct("c", "n"))
    nodes = (edges.groupBy("a", "b").agg(F.sum("n").alias("flow"), F.collect_list(often).alias("edges"))
             .where(F.col("flow") >= min_count)
             .select("a", "b", "flow", F.inline(F.when(F.size("edges") > 0, F.col("edges")).otherwise(
                 F.array(F.struct(F.lit(0).cast("long").alias("c"), F.lit(0).cast("long").alias("n"))))))
             .select("a", "b", "c", "n", "flow"))
    if sent is not None:
        nodes = frames.map_batches(nodes, _named(sent), "a long, b long, c long, n long, flow long")
    return materialize(nodes)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), exactly."""
    wide = lambda c: f"cast({c} as decimal(18,0))"
    return F.expr(f"(cast(1000000 as decimal(7,0)) * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0))) div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language of ``docs`` (text, lang).

    Returns lang, rank, phrase, its count a, the counts l and r of its two parts, n words of the
    language, and score, 1,000,000 a a / (l r) rounded down, at the cut that gives the least.
    Phrases of ``min_count`` and more count.  A-Z count as a-z.  Equal scores go by count, then
    by phrase.  A null lang is ``und``; null and empty texts have no words; rows that repeat
    count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = materialize(frames.map_batches(texts, _vocabulary, "lang string, key long, word string, n long")
                             .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = materialize(vocabulary.where(F.col("n") >= min_count))
    graph = _graph(texts, frequent, min_count)

    pairs = graph.groupBy("a", "b").agg(F.first("flow").alias("flow"), F.max("n").alias("onward"))
    triples = graph.where("c <> 0")
    # The most frequent edge into each pair, beside the most frequent one out of it.
    into = triples.groupBy(F.col("b").alias("a"), F.col("c").alias("b")).agg(F.max("n").alias("inward"))
    alone = (pairs.join(into, ["a", "b"], "left")
             .where(100 * F.greatest("onward", F.coalesce("inward", F.lit(0))) < ABSORBED * F.col("flow")))
    word = lambda c: frequent.select(F.col("key").alias(c), F.col("word").alias(f"word_{c}"), F.col("n").alias(f"n_{c}"))
    language = frequent.select(F.col("key").alias("a"), "lang")

    two = (alone.join(word("a"), "a").join(word("b"), "b").join(language, "a")
           .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("flow").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r"))
           .withColumn("score", _score("a", "l", "r")))
    rest = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("flow").alias("n_bc"))
    three = (triples.join(rest, ["b", "c"]).join(word("a"), "a").join(word("b").drop("n_b"), "b").join(word("c"), "c").join(language, "a")
             .withColumn("cuts", F.array(*(F.struct(_score("n", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
                                           for k, l, r in ((1, "n_a", "n_bc"), (2, "flow", "n_c")))))
             .withColumn("cut", F.array_min("cuts"))
             .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals.withColumnRenamed("lang", "of")) if totals.count() <= SENT_WORDS else totals.withColumnRenamed("lang", "of"),
                  F.col("lang") == F.col("of"))
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(frames.table(spark, data_dir, "documents"))
