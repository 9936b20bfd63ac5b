"""Near-duplicate texts: an n-gram Jaccard join by PartEnum signatures.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least ``SIMILARITY``.  The join finds the connected groups of linked texts.

1. Texts with equal shingle sets form one class; only classes go on.
2. Each class becomes a vector of ``GROUPS * PARTS`` min-wise hashes, so all
   classes are sets of equally many (position, hash) features.  PartEnum splits this
   domain into ``GROUPS`` groups of ``PARTS`` parts and enumerates, per group, the
   subsets of all parts but one.  Vectors that differ in fewer than ``2 * GROUPS``
   parts are certain to share a signature.  A pair at exactly the threshold shares none
   with a chance of 1.4e-9, and less the more similar it is.
3. Among classes with one signature, those of fitting size and similar sketches are
   joined into candidate groups.  The sketches of a pair at exactly the threshold
   differ too much with a chance of 1.7e-8, so 1.8e-8 of such pairs are missed in all.
4. Within a candidate group the full shingle sets are compared exactly.

Signature and candidate groups of any size are handled: beyond a limit a group is
compared in pairs of blocks, so no task holds all of it and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.session import materialize

SIMILARITY = (75, 100)
GROUPS, PARTS = 11, 3
SKETCH = 64            # min-wise hashes per class; the first GROUPS * PARTS make signatures
SKETCH_AGREE = 29      # of the hashes' low four bits that candidates share; a linked pair has 49 on average
SIGNATURE_ROWS = 1 << 17
GROUP_SHINGLES = 1 << 21

_SEEDS = words.mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    low = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[i:i + 4096] * _SEEDS[:, None]).min(axis=1), out=low)
    return words.mix(low)


def _signatures(sketches: np.ndarray) -> np.ndarray:
    """Per row, one hash for each group and each choice of all its parts but one."""
    parts = sketches[:, :GROUPS * PARTS].reshape(-1, GROUPS, PARTS)
    out = np.empty_like(parts)
    for left_out in range(PARTS):
        tag = np.arange(GROUPS, dtype=np.uint64) * np.uint64(PARTS) + np.uint64(left_out + 1)
        h = np.broadcast_to(tag, parts.shape[:2])
        for i in range(PARTS):
            if i != left_out:
                h = words.mix(h * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
        out[:, :, left_out] = h
    return out.reshape(len(sketches), -1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
        sketches = np.zeros((batch.num_rows, SKETCH), np.uint64)
        for block in words.texts(batch.column("text")):
            starts, ends, rows = block.words()
            hashes = words.span_hashes(block.data, starts, ends)
            for i in range(block.rows):
                if len(s := words.shingles(hashes[rows[i]:rows[i + 1]])):
                    at = block.first + i
                    sizes[at], sketches[at] = len(s), _min_hashes(s)
                    classes[at] = np.bitwise_xor.reduce(words.mix(s + np.uint64(len(s))))
        signatures = pa.array(_signatures(sketches).view(np.int64).ravel())
        offsets = np.arange(0, len(signatures) + 1, GROUPS * PARTS, dtype=np.int32)
        low = (sketches & np.uint64(15)).astype(np.uint8)
        sketch = low[:, 0::2] | low[:, 1::2] << 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_id"), pa.array(sizes), pa.array(classes.view(np.int64)),
             pa.ListArray.from_arrays(offsets, signatures), pa.array([row.tobytes() for row in sketch], pa.binary())],
            ["doc_id", "text_id", "n_shingles", "class", "signatures", "sketch"])


def _stars(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Connected groups of ``count`` members as (first member, the others).

    ``near(i, left)`` tells which members of ``left`` link to i.  A member leaves once it
    is reached, so a group of close copies takes few comparisons for each member.
    """
    left = np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        queue, reached = [first], []
        while queue and len(left):
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            queue.extend(found)
            reached.append(found)
        if reached and len(found := np.concatenate(reached)):
            yield first, found


def _fitting(sizes: np.ndarray, i: int, left: np.ndarray) -> np.ndarray:
    """Sizes that allow the similarity at all."""
    num, den = SIMILARITY
    return (np.minimum(sizes[left], sizes[i]) * den) >= num * np.maximum(sizes[left], sizes[i])


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in frames.whole_groups(batches, ["signature", "block"]):
        key, block, ids, sizes = (part[c].to_numpy() for c in ("signature", "block", "class", "n_shingles"))
        packed = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH // 2)
        sketch = np.concatenate([packed & 15, packed >> 4], axis=1)
        edge = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1]), [True]]))
        length = np.diff(edge)
        pair = edge[:-1][length == 2]
        close = (sketch[pair] == sketch[pair + 1]).sum(axis=1) >= SKETCH_AGREE
        a, b = [ids[pair[close]]], [ids[pair[close] + 1]]
        for start, stop in zip(edge[:-1][length > 2], edge[1:][length > 2]):
            s, n, own = sketch[start:stop], sizes[start:stop], ids[start:stop]

            def near(i, left, s=s, n=n):
                hit = _fitting(n, i, left)
                hit[hit] = (s[left[hit]] == s[i]).sum(axis=1) >= SKETCH_AGREE
                return hit

            for first, others in _stars(stop - start, near):
                a.append(np.full(len(others), own[first]))
                b.append(own[others])
        yield from _edges(a, b)


def _exact_links(texts: pa.ChunkedArray, ids: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    sets = []
    for block in words.texts(texts):
        starts, ends, rows = block.words()
        hashes = words.span_hashes(block.data, starts, ends)
        sets += [words.shingles(hashes[rows[i]:rows[i + 1]]) for i in range(block.rows)]
    sizes = np.array([len(s) for s in sets])
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(known), np.int32)
    pool = {"members": np.arange(len(sets)), "flat": flat, "offsets": offsets[:-1]}
    num, den = SIMILARITY

    def near(i, left):
        if 2 * len(left) < len(pool["members"]):  # forget the sets of members reached by now
            pool["members"] = left
            pool["flat"] = np.concatenate([flat[offsets[j]:offsets[j + 1]] for j in left])
            pool["offsets"] = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
        own = flat[offsets[i]:offsets[i + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[pool["flat"]], pool["offsets"])
        mark[own] = 0
        common = common[np.searchsorted(pool["members"], left)]
        return den * common >= num * (sizes[left] + sizes[i] - common)

    a, b = [], []
    for first, others in _stars(len(sets), near):
        a.append(np.full(len(others), ids[first]))
        b.append(ids[others])
    return a, b


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in frames.whole_groups(batches, ["root", "block"]):
        root, block, ids = (part[c].to_numpy() for c in ("root", "block", "class"))
        edge = np.flatnonzero(np.concatenate([[True], (root[1:] != root[:-1]) | (block[1:] != block[:-1]), [True]]))
        for start, stop in zip(edge[:-1], edge[1:]):
            if stop - start > 1:
                yield from _edges(*_exact_links(part["text"].slice(start, stop - start), ids[start:stop]))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, n_shingles, component_id and group_id of each row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach.  Texts that are null or
    without words have no shingles and stand alone.  Rows may repeat, ids may repeat or
    be null (a null id is never the smallest unless a group has no other).
    ``text_id`` is the xxhash64 of the text; ``group_id`` tells groups apart even where
    ids repeat, and is null for texts without words.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    described = materialize(frames.map_batches(
        texts, _describe, f"doc_id {dict(texts.dtypes)['doc_id']}, text_id long, n_shingles long, class long,"
                          " signatures array<long>, sketch binary"))
    classes = materialize(described.where("n_shingles > 0").groupBy("class")
                          .agg(F.min("text_id").alias("text_id"), F.min("doc_id").alias("doc_id"),
                               F.first("n_shingles").alias("n_shingles"), F.first("signatures").alias("signatures"),
                               F.first("sketch").alias("sketch")))

    signed = classes.select(F.explode("signatures").alias("signature"), "class", "n_shingles", "sketch")
    candidates = frames.map_batches(
        _gathered(frames.in_blocks(signed.withColumn("one", F.lit(1)), "signature", "class", "one", SIGNATURE_ROWS)
                  .drop("one"), "signature"), _candidates, "a long, b long")
    grouped = frames.components(candidates)
    roots = grouped.select(F.col("root").alias("node"), "root").distinct()
    members = (grouped.unionByName(roots).withColumnRenamed("node", "class")
               .join(classes.select("class", "text_id", "n_shingles"), "class"))
    members = frames.small(frames.in_blocks(members, "root", "class", "n_shingles", GROUP_SHINGLES)
                           .select("text_id", "class", "root", "block"))
    wanted = texts.select("text_id", "text").join(members, "text_id").dropDuplicates(["class", "block"])
    linked = frames.components(frames.map_batches(_gathered(wanted, "root"), _verify, "a long, b long"))

    lowest = classes.select("class", "doc_id").join(
        linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
        .withColumnRenamed("node", "class"), "class")
    named = lowest.select("class", "root").join(
        lowest.groupBy("root").agg(F.min("doc_id").alias("_linked")), "root").select("class", "root", "_linked")
    return (described.select("doc_id", "text_id", "n_shingles", "class")
            .join(classes.select("class", F.col("doc_id").alias("_own")).join(named, "class", "left"), "class", "left")
            .select("doc_id", "text_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("_linked", "_own")).alias("component_id"),
                    F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")).alias("group_id")))


def _gathered(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key, "block").sortWithinPartitions(key, "block")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates stays: that with the smallest doc_id.

    Texts without words are no duplicates of each other.  Of rows that repeat the
    smallest id with the same text, one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")).alias("first")
    winners = frames.small(near_duplicates(docs).where("group_id is not null").groupBy("group_id").agg(first)
                           .select(F.col("first.doc_id").alias("winner_id"), F.col("first.text_id").alias("winner_text")))
    text = F.coalesce("text", F.lit(""))
    has_words = text.rlike("[^ \\t-\\r]")
    chosen = docs.where(has_words).join(
        winners, docs["doc_id"].eqNullSafe(winners["winner_id"]) & (F.xxhash64(text) == winners["winner_text"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"]).unionByName(docs.where(~has_words))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: doc_id, n_shingles, component_id."""
    return near_duplicates(frames.table(spark, data_dir, "documents")).drop("text_id", "group_id")
