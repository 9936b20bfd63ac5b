"""Quality rules: texts whose characters or words are unlike those of any language.

References are made from all documents with a language: how often each character class
occurs, and how often each of the ``COMMON`` most frequent words.  A text is compared with
every reference by the Jensen-Shannon distance (0 equal, 1 disjoint) of both histograms
and judged by the closest language.  Short texts have rough histograms, so each distance
counts only from a least number of words on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.llm import frames, words
from matchguard.llm.measures import CLASSES, Measured
from matchguard.session import materialize

COMMON = 50
MIN_WORDS_CHARACTERS, MIN_WORDS_WORDS = 20, 50
MAX_CHARACTERS, MAX_WORDS = 0.25, 0.5
LANGUAGES = 1000     # references that the executors get; more languages than that are an error


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, counts of words and, at keys 0 to 9, of character classes."""
    held: dict[str, list] = defaultdict(list)
    characters: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(CLASSES), np.int64))
    rows = {"lang": [], "word": [], "count": []}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for block in words.texts(batch.column("text")):
            m, own = Measured(block), langs[block.first:block.first + block.rows]
            for lang in set(own):
                of = own == lang
                characters[lang] += m.classes[of].sum(axis=0)
                held[lang].append(np.unique(m.hashes[of[m.word_row]] | np.uint64(16), return_counts=True))
                if sum(len(w) for w, _ in held[lang]) > 1 << 21:
                    held[lang] = [_merged(held[lang])]
    for lang, counts in held.items():
        word, count = _merged(counts)
        for i in range(0, len(word), 50_000):
            yield _row(lang, word[i:i + 50_000].view(np.int64), count[i:i + 50_000])
        yield _row(lang, np.arange(len(CLASSES)), characters[lang])


def _row(lang: str, word: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(word)), pa.array(word), pa.array(count.astype(np.int64))],
                                      ["lang", "word", "count"])


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    word, where = np.unique(np.concatenate([w for w, _ in counts]), return_inverse=True)
    return word, np.bincount(where, np.concatenate([c for _, c in counts]), len(word)).astype(np.int64)


def references(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character histograms and word histograms per language, and the sorted common words."""
    counts = materialize(frames.map_batches(docs.where("lang is not null and text is not null").select("lang", "text"),
                                            _count, "lang string, word long, count long")
                         .groupBy("lang", "word").agg(F.sum("count").alias("count")))
    is_class = F.col("word").between(0, len(CLASSES) - 1)
    totals = counts.groupBy("lang").agg(F.sum(F.when(~is_class, F.col("count"))).alias("total")).limit(LANGUAGES + 1)
    langs = {r.lang: (i, r.total or 0) for i, r in enumerate(totals.orderBy("lang").collect())}
    if len(langs) > LANGUAGES:
        raise ValueError(f"more than {LANGUAGES} languages")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.where(~is_class).withColumn("rank", rank).where(F.col("rank") <= COMMON)
    common = np.unique(np.array([r.word for r in top.select("word").distinct().collect()], np.int64).view(np.uint64))
    by_class, by_word = np.zeros((len(langs), len(CLASSES))), np.zeros((len(langs), len(common) + 1))
    for r in counts.where(is_class).collect():
        by_class[langs[r.lang][0], r.word] = r["count"]
    wanted = F.broadcast(top.select("word").distinct())
    for r in counts.join(wanted, "word", "left_semi").collect():
        by_word[langs[r.lang][0], np.searchsorted(common, np.int64(r.word).view(np.uint64))] = r["count"]
    for i, total in langs.values():
        by_word[i, -1] = total - by_word[i].sum()
    return _shares(by_class), _shares(by_word), common


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the rows of p to the histogram q."""
    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdicts for each row of ``docs`` (doc_id, text, lang).

    The base rules fail texts of under 10 words and those with over 20 % of their words in
    repeated five-word windows.  ``kept`` also needs distances within the limits.  Null
    counts as empty.  Without any language known, only the base rules decide.
    """
    by_class, by_word, common = references(docs)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.texts(batch.column("text")):
                m = Measured(block)
                at = np.minimum(np.searchsorted(common, key := m.hashes | np.uint64(16)), max(len(common) - 1, 0))
                found = np.where(common[at] == key, at, len(common)) if len(common) else np.zeros(len(key), np.int64)
                own = np.bincount(m.word_row * (len(common) + 1) + found, minlength=block.rows * (len(common) + 1))
                characters, word = (np.zeros((block.rows, max(len(by_class), 1))) for _ in range(2))
                for i in range(len(by_class)):
                    characters[:, i] = divergence(_shares(m.classes), by_class[i])
                    word[:, i] = divergence(_shares(own.reshape(block.rows, -1)), by_word[i])
                best = (characters + word).argmin(axis=1)[:, None]
                characters, word = (np.take_along_axis(x, best, 1)[:, 0] for x in (characters, word))
                failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
                unlike = (((m.n_words >= MIN_WORDS_CHARACTERS) & (characters > MAX_CHARACTERS))
                          | ((m.n_words >= MIN_WORDS_WORDS) & (word > MAX_WORDS)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows),
                     *(pa.array(x.astype(np.int64)) for x in (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)),
                     pa.array(failed), pa.array(~failed & ~unlike), pa.array(characters), pa.array(word)], names)

    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
              " n_repeat_words long, base_failed boolean, kept boolean, character_distance double, word_distance double")
    names = [column.split()[0] for column in schema.split(", ")]
    return frames.map_batches(docs.select("doc_id", "text"), rate, schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all documents."""
    return judge(frames.table(spark, data_dir, "documents"))
