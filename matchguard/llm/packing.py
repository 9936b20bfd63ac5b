"""Packing of tokenized texts into as few sequences of fixed size as possible.

What fits together depends on lengths alone, and there are at most as many lengths as a
sequence has tokens.  So Spark counts the pieces of each length, the packing is planned over
these counts, and Spark deals the pieces out to the planned places.  The plan does not grow with
the corpus.

Planning takes the longest length left and fills the gap behind it.  An index of the lengths
left, of their pair sums and so of triple sums finds one, two or three pieces that fill the gap
exactly.  Such a sequence is repeated while its pieces last.  If none fills it, the longest piece
that fits goes in, and the search goes on with the smaller gap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchguard.llm import frames, words
from matchguard.session import materialize

CAPACITY = 2048
END = 0
VOCABULARY = "word_bpe_49k.json"
#: Words whose tokens a worker process remembers.
REMEMBERED = 1 << 20

#: Stands between words that are encoded together.
_MARK, _TOGETHER = "|", 256
_STOPS = ".,;:!?"
_IS_STOP, _IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_IS_STOP[list(_STOPS.encode())] = True
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True


class Encoder:
    """Token ids of texts, each distinct word being encoded once.

    Only for vocabularies whose tokens never reach across white space, or from a letter to a
    punctuation mark.
    """

    _built: dict[int, Encoder] = {}

    @classmethod
    def of(cls, vocabulary: str) -> Encoder:
        """One encoder for each worker process, which later tasks use on."""
        key = hash(vocabulary)
        if key not in cls._built:
            cls._built[key] = cls(vocabulary)
        return cls._built[key]

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        mark = self._ids([_MARK])[0]
        added = "".join(str(t) for t in self.tokenizer.get_added_tokens_decoder().values() if set(t.content) & set(_STOPS + " "))
        if len(mark) != 1 or added or self._ids(["a b, c\n\td"])[0] != sum(self._ids(["a", "b", ",", "c", "d"]), []):
            raise ValueError("this vocabulary has tokens that reach across words")
        self.mark = mark[0]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.lengths = np.array([END], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        """Remember the tokens of texts without ``_MARK``, which are encoded together with marks between them."""
        joined = [f" {_MARK} ".join(texts[i:i + _TOGETHER]) + f" {_MARK}" for i in range(0, len(texts), _TOGETHER)]
        ids = np.array([i for e in self._ids(joined) for i in e], np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        self._add(hashes, ids[ids != self.mark], np.diff(ends, prepend=-1) - 1)

    def _add(self, hashes: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(hashes, range(len(self.starts), len(self.starts) + len(hashes))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths, self.ids = np.append(self.lengths, lengths), np.append(self.ids, ids)

    def _entries(self, block: words.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's tokens are remembered; entry 0 is the end of a text."""
        hashes, at, inverse = np.unique(words.span_hashes(block.data, starts, ends, lower=False), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        hashes = hashes.tolist()
        new = {h: block.data[starts[i]:ends[i]].tobytes().decode() for h, i in zip(hashes, at.tolist()) if h not in self.known}
        marked = [h for h, text in new.items() if _MARK in text]
        for h in marked:
            ids = self._ids([new.pop(h)])[0]
            self._add([h], np.array(ids, np.uint32), np.array([len(ids)]))
        if new:
            self._learn(list(new), list(new.values()))
        return np.array([self.known[h] for h in hashes], np.int64)[inverse]

    @staticmethod
    def _words(block: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, cut before a punctuation mark that follows a letter, so that fewer are distinct."""
        starts, ends, _ = block.words()
        cuts = np.flatnonzero(_IS_STOP[block.data[1:]] & _IS_LETTER[block.data[:-1]]) + 1
        cuts = cuts[~np.isin(cuts, block.offsets)]
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        return starts, ends, np.searchsorted(starts, block.offsets)

    def encode(self, block: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block's texts, each with ``END`` after it, and where each text ends."""
        starts, ends, rows = self._words(block)
        entries = np.insert(self._entries(block, starts, ends) if len(starts) else np.zeros(0, np.int64), rows[1:], 0)
        lengths = self.lengths[entries]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[entries] - stops + lengths, lengths) + np.arange(stops[-1])]
        return ids, stops[rows[1:] + np.arange(block.rows)]


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of each row of ``docs`` (doc_id, text), cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids, unsigned 32-bit
    numbers in little-endian order.  ``END`` follows each text, so null and empty texts are one
    piece of one token.  ``vocabulary_file`` is read here and sent to the executors.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encoder = Encoder.of(vocabulary.value)
        for batch in batches:
            for block in words.texts(batch.column("text")):
                ids, stops = encoder.encode(block)
                begins = np.append(0, stops[:-1])
                count = -(-(stops - begins) // capacity)
                row = np.repeat(np.arange(block.rows), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                edges = np.append(begins[row] + start, stops[-1])
                data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(4 * edges), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + block.first)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.diff(edges)), data.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return frames.map_batches(docs.select("doc_id", "text"), cut,
                              f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


class _Left:
    """How many pieces of each length are left, and which sums two of them can have."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.pairs = np.zeros(len(counts), np.int64)  # for each sum, the pairs of lengths that have it
        self.here = np.zeros(len(counts), bool)
        for length in np.flatnonzero(counts):
            self._turn(length, True)

    def _turn(self, length: int, on: bool) -> None:
        if not on:
            self.here[length] = False
        others = np.flatnonzero(self.here[:len(self.here) - length])
        self.pairs[others + length] += 1 if on else -1
        if 2 * length < len(self.pairs):
            self.pairs[2 * length] += 1 if on else -1
        if on:
            self.here[length] = True

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.counts[length] -= times
            if not self.counts[length]:
                self._turn(length, False)

    def enough(self, lengths: list[int]) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in set(lengths))

    def filling(self, gap: int, used: list[int]) -> list[int] | None:
        """One, two or three lengths that add up to ``gap`` and are left beside ``used``; longest first."""
        if self.counts[gap] > used.count(gap):
            return [gap]
        if self.pairs[gap] and (pair := self._pair(gap, used)):
            return pair
        for first in np.flatnonzero(self.here[:gap] & (self.pairs[gap:0:-1] > 0))[::-1]:
            if self.enough([*used, int(first)]) and (pair := self._pair(gap - int(first), [*used, int(first)])):
                return [int(first), *pair]
        return None

    def _pair(self, total: int, used: list[int]) -> list[int] | None:
        for a in np.flatnonzero(self.here[:total] & self.here[total:0:-1])[::-1]:
            pair = [int(a), total - int(a)]
            if pair[0] < pair[1]:
                return None
            if self.enough([*used, *pair]):
                return pair
        return None


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences as (lengths of their pieces, how many such sequences); ``counts[n]`` pieces have length n.

    The capacity is ``len(counts) - 1``.
    """
    left, result = _Left(counts), []
    for longest in range(len(counts) - 1, 0, -1):
        while left.counts[longest]:
            held, gap = [longest], len(counts) - 1 - longest
            while gap:
                if more := left.filling(gap, held):
                    held, gap = held + more, 0
                    break
                fits = [x for x in np.flatnonzero(left.here[:gap + 1])[::-1][:len(held) + 1] if left.enough([*held, int(x)])]
                if not fits:
                    break
                held, gap = [*held, int(fits[0])], gap - int(fits[0])
            times = int(min(left.counts[x] // held.count(x) for x in set(held)))
            left.take(held, times)
            result.append((held, times))
    return result


def _places(sequences: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of pieces of one length in their order: (length, first piece), its sequence, offset.

    Length and first piece are one sortable number.
    """
    used: dict[int, int] = {}
    rows, first = [], 0
    for lengths, times in sequences:
        offset = 0
        for length in lengths:
            start = used.get(length, 0)
            rows.append((_run(length, start), first, offset))
            used[length], offset = start + times, offset + length
        first += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def _run(length, start):
    return length * (1 << 42) + start


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within a partition."""
    seen = np.zeros(1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        if not len(length):
            continue
        seen = np.append(seen, np.zeros(max(0, length.max() + 1 - len(seen)), np.int64))
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        size = np.diff(np.append(new, len(ordered)))
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(ordered)) - np.repeat(new, size) + seen[ordered]
        seen[ordered[new]] += size
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "number"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (length, from 1 to ``capacity``, and more) with their place: sequence_id and offset.

    A sequence's pieces follow each other from offset 0 without gaps.  Columns with these names are
    replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Stored partitions keep their rows and order, so numbers stay the same if a task runs again.
    row = F.struct(*pieces.columns).alias("row")
    parted = pieces.select(row, "length", F.spark_partition_id().alias("part"))
    sizes = materialize(parted.groupBy("length", "part").count())
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():  # at most ``capacity`` rows
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece has {length} tokens")
        counts[length] = count
    runs, sequence, offset = _places(plan(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _run(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            at = np.searchsorted(runs, own, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence[at] + own - runs[at]), pa.array(offset[at])],
                                             ["row", "sequence_id", "offset"])

    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = frames.small(sizes.select("length", "part", before.alias("before")))
    kind = parted.schema["row"].dataType.simpleString()
    numbered = frames.map_batches(parted, _numbered, f"row {kind}, length long, part int, number long")
    numbered = numbered.join(before, ["length", "part"]).select("row", "length", (F.col("number") + F.col("before")).alias("number"))
    return frames.map_batches(numbered, place, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids of each sequence: sequence_id, n_tokens, ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
            .select("sequence_id", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
                    F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of all documents go, with a checksum of each piece; the vocabulary lies in $TOKENIZER_DIR."""
    pieces = token_pieces(frames.table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
