"""Language-model scores: a log-bilinear model trained by noise-contrastive estimation.

The ``FREQUENT`` most frequent words, the end of a text and ``ENDINGS`` groups of the other words
(by their last two bytes) are the model's classes.  The two classes before a token predict a
vector; its product with a class's vector, plus a bias, is the class's score.  Each partition
trains on all its tokens against shared noise samples, and the results are averaged.
Batched matrix products then give the normalising sum of every context, so each token has
a proper probability: that of its class, times that of the word within its class from
smoothed counts.

Counts cover the whole training text.  Those of the ``TABLE`` most frequent words go to every
task; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.session import materialize

FREQUENT, ENDINGS = 447, 64
CLASSES = FREQUENT + ENDINGS + 1
END, START = CLASSES - 1, CLASSES
TABLE = 1 << 18
SIZE = 16            # of the vectors
BATCH, NOISE, RATE = 1024, 16, 0.05
COUNTED = 1 << 21    # words that a task counts before it merges equal ones


_LOWER = np.arange(256)
_LOWER[65:91] += 32


def _ending(block: words.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (_LOWER[block.data[ends - 1]] * 37 + _LOWER[block.data[np.maximum(ends - 2, starts)]] * 11) % ENDINGS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their ending and count; each text's end is left to the caller."""
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, first, where = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
        return (word, np.concatenate([h[1] for h in held])[first],
                np.bincount(where, np.concatenate([h[2] for h in held]), len(word)).astype(np.int64))

    for batch in batches:
        for block in words.texts(batch.column("text")):
            starts, ends, _ = block.words()
            word, first, count = np.unique(words.span_hashes(block.data, starts, ends), return_index=True, return_counts=True)
            held.append((word, _ending(block, starts[first], ends[first]), count))
            size += len(word)
            if size > COUNTED:
                held = [merged()]
                size = len(held[0][0])
                if size > COUNTED // 2:
                    yield _counts(*held.pop())
                    size = 0
    if held:
        yield _counts(*merged())


def _counts(word: np.ndarray, ending: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(count)], ["word", "ending", "count"])


class Vocabulary:
    """Classes of all words, and counts of the most frequent ones."""

    def __init__(self, word: np.ndarray, count: np.ndarray):
        """Words in order of falling count."""
        self.rank = np.argsort(word[:FREQUENT])
        self.frequent = word[:FREQUENT][self.rank]
        order = np.argsort(word)
        self.word, self.count = word[order], count[order]

    def sequence(self, block: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Classes of a block's tokens, each row led by two starts and closed by its end.

        Also where rows begin in it, the words' hashes and the rows' offsets in those.
        """
        starts, ends, offsets = block.words()
        hashes = words.span_hashes(block.data, starts, ends)
        kind = FREQUENT + _ending(block, starts, ends)
        if len(self.frequent):
            at, known = _found(self.frequent, hashes)
            kind[known] = self.rank[at[known]]
        begins = offsets[:-1] + 3 * np.arange(block.rows)
        token = np.full(len(kind) + 3 * block.rows, START)
        token[np.arange(len(kind)) + np.repeat(3 * np.arange(block.rows) + 2, np.diff(offsets))] = kind
        token[np.append(begins[1:], len(token)) - 1] = END
        return token, begins, hashes, offsets

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Training counts of words; -1 beyond the table."""
        if not len(self.word):
            return np.full(len(hashes), -1, np.int64)
        at, known = _found(self.word, hashes)
        return np.where(known, self.count[at], -1)


def _found(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


class LogBilinear:
    """Parameters: vectors of context and predicted classes, position weights and biases."""

    SHAPES = {"context": (CLASSES + 1, SIZE), "target": (CLASSES + 1, SIZE), "position": (2, SIZE), "bias": (CLASSES + 1,)}

    def __init__(self, share: np.ndarray):
        """Starts as the unigram model with the given share of each class."""
        rng = np.random.default_rng(5)
        self.share = np.append(share, 1e-9).astype(np.float32)    # starts are never predicted
        self.values = {k: rng.normal(scale=0.3, size=s).astype(np.float32) for k, s in self.SHAPES.items()}
        self.values["position"][:] = [[1.0], [0.7]]
        self.values["bias"] = np.log(self.share)
        self.squares = {k: np.full(s, 1e-6, np.float32) for k, s in self.SHAPES.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values.values()])

    def load(self, flat: np.ndarray) -> "LogBilinear":
        cuts = np.cumsum([np.prod(s) for s in self.SHAPES.values()])[:-1]
        self.values = {k: p.reshape(s).astype(np.float32) for (k, s), p in zip(self.SHAPES.items(), np.split(flat, cuts))}
        return self

    def predict(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """The vectors that contexts predict."""
        context, position = self.values["context"], self.values["position"]
        return (context * position[0]).take(near, axis=0) + (context * position[1]).take(far, axis=0)

    def scores(self, token: np.ndarray) -> np.ndarray:
        """Unnormalised scores of a sequence's tokens from the third on."""
        target, bias = self.values["target"], self.values["bias"]
        return np.einsum("ij,ij->i", self.predict(token[1:-1], token[:-2]), target.take(token[2:], axis=0)) + bias[token[2:]]

    def train(self, token: np.ndarray, rng: np.random.Generator) -> None:
        """One noise-contrastive step on neighbouring tokens; the first two are context only."""
        v = self.values
        noise = np.searchsorted(np.cumsum(self.share[:-1]), rng.random(NOISE) * 0.9999)
        offset = np.log(NOISE * self.share)
        now, near, far = token[2:], token[1:-1], token[:-2]
        guess, target = self.predict(near, far), v["target"].take(now, axis=0)
        real = np.einsum("ij,ij->i", guess, target) + (v["bias"] - offset)[now]
        false = guess @ v["target"][noise].T + (v["bias"] - offset)[noise]
        counts = (now != START).astype(np.float32)
        real = counts / (1 + np.exp(np.clip(real, -30, 30)))
        false = -counts[:, None] / (1 + np.exp(-np.clip(false, -30, 30)))
        back = real.astype(np.float32)[:, None] * target + false.astype(np.float32) @ v["target"][noise]
        into = np.zeros((len(token), SIZE), np.float32)        # what each context position gets
        into[1:-1] = back * v["position"][0]
        into[:-2] += back * v["position"][1]
        context = v["context"].take(token, axis=0)
        slopes = {"context": _added(token, into), "target": _added(now, real[:, None] * guess),
                  "position": np.stack([np.einsum("ij,ij->j", back, context[1:-1]), np.einsum("ij,ij->j", back, context[:-2])]),
                  "bias": np.bincount(now, real, CLASSES + 1)}
        np.add.at(slopes["target"], noise, false.T @ guess)
        np.add.at(slopes["bias"], noise, false.sum(axis=0))
        for name, slope in slopes.items():
            slope = (slope / len(now)).astype(np.float32)
            self.squares[name] += slope ** 2
            v[name] += RATE * slope / np.sqrt(self.squares[name])

    def normalisers(self) -> np.ndarray:
        """Logarithm of the summed scores of each context (near x far)."""
        every = np.arange(CLASSES + 1)
        target, bias = self.values["target"][:CLASSES], self.values["bias"][:CLASSES]
        out = np.empty((len(every), len(every)), np.float32)
        for near in every:
            score = self.predict(np.full(len(every), near), every) @ target.T + bias
            top = score.max(axis=1)
            out[near] = top + np.log(np.exp(score - top[:, None]).sum(axis=1))
        return out


def _added(index: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows with each class."""
    order = index.astype(np.uint16).argsort(kind="stable")
    ordered = index[order]
    edge = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    out = np.zeros((CLASSES + 1, SIZE))
    out[ordered[edge]] = np.add.reduceat(rows.take(order, axis=0), edge, axis=0)
    return out


def _trained(texts: DataFrame, vocabulary, share: np.ndarray) -> np.ndarray:
    """Average of the parameters that each partition reaches, weighted by its tokens."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear(share), np.random.default_rng(1), 0
        for batch in batches:
            for block in words.texts(batch.column("text")):
                token = vocabulary.value.sequence(block)[0]
                for i in rng.permutation(np.arange(2, len(token), BATCH)):
                    model.train(token[i - 2:i + BATCH], rng)
                seen += len(token)
        if seen:
            flat = model.flat().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))],
                                             ["at", "value", "weight"])

    rows = frames.map_batches(texts, train, "at long, value double, weight double").groupBy("at").agg(F.sum("value") / F.sum("weight"))
    found = np.array(rows.collect(), float).reshape(-1, 2)
    return found[np.argsort(found[:, 0]), 1]


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the most frequent words of ``counts`` (word, count), never many more.

    The number of words of each count, of which there are few, tells the least count that
    fits.  Of its words a share is drawn by their ids, which are hashes.  So the words need
    no sorting, and only those chosen leave the tasks.
    """
    below, room = 0, size
    for count, words_of_it in counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        if words_of_it > room:
            below = count
            break
        room -= words_of_it
    else:
        return counts
    drawn = F.pmod(F.col("word"), F.lit(1 << 20)) < int(room / words_of_it * (1 << 20))
    return counts.where((F.col("count") > below) | (F.col("count") == below) & drawn)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (doc_id, text).

    Rows whose id hashes to remainder 2 of 7 are held out; all others train the model.  Null
    text counts as empty, which is a lone end.  Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (smoothed unigrams) and score.
    Without training rows all words are unseen and score equals base_score.
    """
    texts = docs.select("doc_id", "text", (frames.fold("doc_id", 7) == 2).alias("held_out"))
    learnt = texts.where("not held_out").select("text")
    counts = materialize(frames.map_batches(learnt, _count, "word long, ending long, count long")
                         .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")))
    ends = learnt.count()
    top = most_frequent(counts, TABLE).select("word", "count").toArrow().to_pandas()
    top = top.sort_values(["count", "word"], ascending=[False, True])
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)))
    by_ending = np.zeros((ENDINGS, 2))
    for ending, total, distinct in counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect():
        by_ending[ending] = total, distinct
    n, v = int(by_ending[:, 0].sum()) + ends, int(by_ending[:, 1].sum()) + (ends > 0)
    frequent = counts.join(F.broadcast(docs.sparkSession.createDataFrame(top[:FREQUENT], "word long, count long").select("word")), "word")
    for ending, total, distinct in frequent.groupBy("ending").agg(F.sum("count"), F.count("*")).collect():
        by_ending[ending] -= total, distinct
    within = np.log10(by_ending.sum(axis=1) + 1)     # of a word among those with its ending
    first = top["count"][:FREQUENT].to_numpy(float)
    share = np.concatenate([np.pad(first, (0, FREQUENT - len(first))), by_ending[:, 0], [ends]]) + 0.5
    share /= share.sum()
    model = LogBilinear(share)
    if ends:
        model.load(_trained(learnt, vocabulary, share))
    normaliser = model.normalisers()
    trained = docs.sparkSession.sparkContext.broadcast((model, normaliser))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, normaliser = trained.value
        for batch in batches:
            for block in words.texts(batch.column("text")):
                token, begins, hashes, offsets = vocabulary.value.sequence(block)
                chance = np.zeros(len(token))
                chance[2:] = (model.scores(token) - normaliser[token[1:-1], token[:-2]]) / np.log(10)
                chance[token == START] = 0
                row = np.repeat(np.arange(block.rows), np.diff(offsets))
                per_row = lambda values: np.bincount(row, values, block.rows)
                count, kind = vocabulary.value.counts(hashes), token[token < END]
                seen, other = np.log10(np.maximum(count, 0) + 1.0), kind >= FREQUENT
                inside = np.where(other, seen - within[np.where(other, kind - FREQUENT, 0)], 0)
                rare = np.flatnonzero(count < 0)
                rare_rows = np.searchsorted(rare, offsets).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.first, block.rows) for c in ("doc_id", "held_out")), pa.array(np.diff(offsets) + 1),
                     pa.array(per_row(count > 0).astype(np.int64)), pa.array(per_row(seen)),
                     pa.array(np.add.reduceat(chance, begins) + per_row(inside)),
                     pa.ListArray.from_arrays(rare_rows, pa.array(hashes[rare].view(np.int64)))], names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, known long, seen double, model double, rare array<long>"
    names = [c.split()[0] for c in schema.split(", ")]
    rated = materialize(frames.map_batches(texts, rate, schema).withColumn("row", F.monotonically_increasing_id()))
    # Words beyond the table: a word that training has not seen adds log10(1) = 0 to both scores.
    found = (rated.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
             .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain")))
    gain = F.coalesce("gain", F.lit(0.0))
    base = F.col("seen") + gain + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n + v + 1))
    return (rated.drop("rare").join(found, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (F.col("model") + gain if ends else base).alias("score")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score(frames.table(spark, data_dir, "documents"))
