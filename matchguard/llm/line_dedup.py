"""Removal of repeated runs of lines, by a suffix array over line ids.

A run of whole lines with at least ``MIN_WORDS`` words that occurs again, in the same or
another text, is kept where it occurs first and deleted elsewhere.

All texts are sequences of line ids.  Prefix doubling sorts their suffixes: the rank of a
suffix by its first 2k lines comes from its rank by k lines and that of the suffix k lines
further on.  Suffixes whose first k lines occur once leave the array, as no longer run can
repeat there.  A window is the fewest lines with ``MIN_WORDS`` words from a line on, or up to
a line.  Suffixes with equal windows are an interval of the array whose common prefix covers
the window, so doubling ends once the longest window is covered.  Overlapping windows add up
to the maximal repeated runs, from their first line to their last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.session import materialize

MIN_WORDS = 50
_AT = ["doc_id", "text_id"]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's id, and the lengths of the shortest and longest window that begins there.

    Longer windows than the shortest end at lines for which no later begin has the words.
    Both are 0 if too few words are left.
    """
    for batch in batches:
        for block in words.texts(batch.column("text")):
            starts, ends, rows = block.lines()
            if not len(starts):
                continue
            first_word, _, _ = block.words()
            before = np.searchsorted(first_word, starts)          # words before each line
            after = np.searchsorted(first_word, np.maximum(ends, starts))
            row = np.repeat(np.arange(block.rows), np.diff(rows))
            reached = np.searchsorted(after, before + MIN_WORDS)  # last line of the window
            at, stop = np.arange(len(starts)), rows[row + 1]
            window = np.where(reached < stop, reached - at + 1, 0)
            longest = np.where(window > 0, np.maximum(window, np.minimum(np.append(reached[1:], len(at)), stop) - at), 0)
            take = pa.array(row + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("text_id").take(take),
                 pa.array((at - rows[row]).astype(np.int32)),
                 pa.array(words.span_hashes(block.data, starts, ends, lower=False).view(np.int64)),
                 pa.array(window.astype(np.int32)), pa.array(longest.astype(np.int32))],
                ["doc_id", "text_id", "line", "rank", "window", "longest"])


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by one rank in their order; suffixes alone with their keys leave."""
    shared = suffixes.groupBy(*keys).count().where("count > 1").drop("count")
    order = materialize(shared.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("_rank", F.monotonically_increasing_id()))
    return materialize(suffixes.join(order, keys).drop(*keys).withColumnRenamed("_rank", "rank"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, line, window of each window that occurred before."""
    ids = dict(docs.dtypes)["doc_id"]
    lines = frames.map_batches(docs, _windows, f"doc_id {ids}, text_id long, line int, rank long, window int, longest int")
    suffixes, length, found = _ranked(lines, ["rank"]), 1, []
    while True:
        # A window of length to 2 * length - 1 lines is two overlapping runs of that length.
        later = suffixes.select("doc_id", "text_id", F.col("line").alias("_line"), F.col("rank").alias("_next"))
        covered = F.sequence(F.greatest("window", F.lit(length)), F.least("longest", F.lit(2 * length - 1)))
        found.append(
            suffixes.where((F.col("longest") >= length) & (F.col("window") < 2 * length))
            .select("doc_id", "text_id", "line", "rank", F.explode(covered).alias("window"))
            .withColumn("_line", F.col("line") + F.col("window") - length).alias("s")
            .join(later.alias("l"), F.col("s.doc_id").eqNullSafe(F.col("l.doc_id"))
                  & (F.col("s.text_id") == F.col("l.text_id")) & (F.col("s._line") == F.col("l._line")))
            .select("s.doc_id", "s.text_id", "line", "window", "rank", "_next", F.lit(length).alias("length")))
        if suffixes.where(F.col("longest") >= 2 * length).isEmpty():
            break
        doubled = (suffixes.alias("s").join(
            later.alias("l"), F.col("s.doc_id").eqNullSafe(F.col("l.doc_id"))
            & (F.col("s.text_id") == F.col("l.text_id")) & (F.col("s.line") + length == F.col("l._line")))
            .select("s.doc_id", "s.text_id", "line", "window", "longest", "rank", "_next"))
        suffixes, length = _ranked(doubled, ["rank", "_next"]), 2 * length
    windows = found[0]
    for more in found[1:]:
        windows = windows.unionByName(more)
    windows = materialize(windows)
    keys = ["length", "window", "rank", "_next"]
    # Stored on its own, so that a passage shared by very many texts does not end in one task of the join.
    first = frames.small(windows.groupBy(*keys).agg(F.min(F.struct("doc_id", "text_id", "line")).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    elsewhere = ~(F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_id") == F.col("text_id")))
    return (windows.join(first, keys)
            .where(elsewhere | (F.col("line") >= F.col("first.line") + F.col("window")))
            .select("doc_id", "text_id", "line", "window"))


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), []
        counts = np.zeros(batch.num_rows, np.int32)
        for i, cuts in enumerate(batch.column("cuts").to_pylist()):
            if cuts:
                lines = texts[i].split("\n")
                depth = np.zeros(len(lines) + 1, np.int64)
                np.add.at(depth, [c["line"] for c in cuts], 1)
                np.add.at(depth, [c["line"] + c["window"] for c in cuts], -1)
                gone = np.cumsum(depth[:-1]) > 0
                texts[i] = "\n".join(line for line, cut in zip(lines, gone) if not cut)
                counts[i] = gone.sum()
        columns = [c for c in batch.schema.names if c not in ("text", "cuts")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string()),
                                          pa.array(counts)], [*columns, "text", "n_removed"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and more) without later copies of line runs.

    Adds n_removed, the number of lines deleted from the text.  The first copy is that with
    the smallest doc_id (null first), then text hash, then line.  Rows that repeat id and
    text count as one row and get equal results.  Null and empty texts stay as they are.  A column n_removed is replaced.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"), F.struct(*docs.columns).alias("row"))
    keys = rows.select("doc_id", "text_id", "text").where("length(text) > 0")
    windows = repeated_windows(keys.dropDuplicates(_AT) if _repeats(keys) else keys)
    cuts = frames.small(windows.groupBy(*_AT).agg(F.collect_list(F.struct("line", "window")).alias("cuts"))
                        .withColumnsRenamed({"doc_id": "cut_doc", "text_id": "cut_text"}), ("cuts",))
    joined = rows.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_doc")) & (F.col("text_id") == F.col("cut_text")), "left")
    others = [c for c in docs.columns if c not in ("text", "n_removed")]
    row = F.struct(*(F.col("row")[c].alias(c) for c in others)).alias("row")
    cut = frames.map_batches(joined.select(row, "text", "cuts"), _delete,
                             f"row {joined.select(row).schema['row'].dataType.simpleString()}, text string, n_removed int")
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c)
                        for c in docs.columns if c != "n_removed"), "n_removed")


def _repeats(keys: DataFrame) -> bool:
    return not keys.groupBy(*_AT).count().where("count > 1").isEmpty()


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs: doc_id, n_removed, text."""
    docs = frames.table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_removed", "text")
