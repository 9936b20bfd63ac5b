"""Language identification of mixed texts.

Hashed three-byte n-grams give each word a likelihood under every language.  A text is a
mixture: expectation-maximisation estimates which share of its words each language has.
The set of languages is the one with the best likelihood after a penalty per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import frames, words

GRAMS = 1 << 14
ROUNDS = 6
#: Log-likelihood that a further language must add, times the logarithm of the word count.
PENALTY = 2.0
UNKNOWN = "und"
LANGUAGES = 1000     # models that the executors get; more languages than that are an error

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[words.IS_SPACE] = 32


def _grams(block: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram around each byte; starts and ends of words with letters, and their rows."""
    padded = np.full(len(block.data) + 2, 32, np.uint32)
    padded[1:-1] = _FOLD[block.data]
    gram = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D))
    gram = (gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
    starts, ends, offsets = block.words()
    row = np.repeat(np.arange(block.rows), np.diff(offsets))
    letters = np.concatenate([[0], np.cumsum(_LETTER[block.data])])
    keep = letters[ends] > letters[starts]
    return gram, starts[keep], ends[keep], row[keep]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for block in words.texts(batch.column("text")):
            gram, own = _grams(block)[0], langs[block.first:block.first + block.rows]
            of_byte = np.repeat(own, np.diff(block.offsets)) if len(set(own)) > 1 else None
            for lang in set(own):
                counts[lang] += np.bincount(gram if of_byte is None else gram[of_byte == lang], minlength=GRAMS)
    for lang, count in counts.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(count[seen])],
                                         ["lang", "gram", "count"])


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of n-grams (GRAMS x languages)."""
    counts = frames.map_batches(docs.where("lang is not null and text is not null").select("lang", "text"),
                                _count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count"))
    counts = frames.materialize(counts)
    langs = [r.lang for r in counts.select("lang").distinct().limit(LANGUAGES + 1).collect()]
    if len(langs) > LANGUAGES:
        raise ValueError(f"more than {LANGUAGES} languages")
    langs.sort()
    table = np.ones((GRAMS, len(langs)))
    for lang, gram, count in counts.toLocalIterator():
        table[gram, langs.index(lang)] += count
    return langs, np.log(table / table.sum(axis=0)) if langs else table


def _mixtures(model: np.ndarray, block: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The main language of each row and its share of the words."""
    gram, starts, ends, row = _grams(block)
    likelihood = np.empty((model.shape[1], len(starts)))
    for i in range(model.shape[1]):
        sums = np.concatenate([[0], np.cumsum(model[gram, i])])
        likelihood[i] = sums[ends] - sums[starts]
    top = likelihood.max(axis=0)
    likelihood = np.exp(likelihood - top)
    counts = np.bincount(row, minlength=block.rows)
    with_words = np.flatnonzero(counts)
    begins = np.concatenate([[0], np.cumsum(counts[with_words])[:-1]])
    position = np.repeat(np.arange(len(with_words)), counts[with_words])
    best, share = np.zeros(block.rows, np.int64), np.zeros(block.rows)
    if not len(with_words):
        return best, share
    n = counts[with_words]
    mix = np.full((len(likelihood), len(n)), 1 / len(likelihood))

    def improve(mix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint = likelihood * mix[:, position]
        total = joint.sum(axis=0) + 1e-300
        return np.add.reduceat(joint / total, begins, axis=1) / n, np.add.reduceat(np.log(total), begins)

    for _ in range(ROUNDS):
        mix, _ = improve(mix)
    order = np.argsort(-mix, axis=0, kind="stable")
    rank = np.argsort(order, axis=0, kind="stable")
    value, chosen = np.full(len(n), -np.inf), mix
    for size in range(1, len(mix) + 1):  # until a larger set improves no text
        some = np.where(rank < size, mix, 0)
        some /= some.sum(axis=0)
        refined, fit = improve(some)
        fit -= PENALTY * (size - 1) * np.log(n + 1)
        if not (fit > value).any():
            break
        chosen, value = np.where(fit > value, refined, chosen), np.maximum(fit, value)
    best[with_words], share[with_words] = chosen.argmax(axis=0), chosen.max(axis=0)
    return best, share


def identify(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and more) with held_out, lang_pred and score.

    Learns from rows with a language whose id does not hash to remainder 0 of 5.
    ``lang_pred`` is the main language and ``score`` its share of the words.  It is ``und``
    with score 0 for a text that is null or has no letter, or if no language was learnt.
    Columns of these names are replaced.
    """
    added = ("held_out", "lang_pred", "score")
    held_out = frames.fold("doc_id", 5) == 0
    langs, model = learn(docs.where(~held_out))
    names = np.array([*langs, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch.column("readable").to_numpy(zero_copy_only=False)
            best, share = np.full(batch.num_rows, len(langs)), np.zeros(batch.num_rows)
            for block in words.texts(batch.column("text")) if langs else ():
                rows = slice(block.first, block.first + block.rows)
                best[rows], share[rows] = _mixtures(model, block)
            best, share = np.where(readable, best, len(langs)), np.where(readable, share, 0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), batch.column("held_out"), pa.array(names[best], pa.string()),
                                              pa.array(np.clip(share, 0, 1))], ["row", "text", *added])

    others = [c for c in docs.columns if c not in ("doc_id", "text", *added)]
    rows = docs.select(F.struct("doc_id", *others).alias("row"), "text", held_out.alias("held_out"),
                       F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable"))
    found = frames.map_batches(rows, predict, f"row {rows.schema['row'].dataType.simpleString()},"
                                              " text string, held_out boolean, lang_pred string, score double")
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of all documents: doc_id, held_out, lang_pred, score."""
    docs = frames.table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs).select("doc_id", "held_out", "lang_pred", "score")
