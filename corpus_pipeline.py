"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.  Its result is
written as Parquet and read again as the next stage's input, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchguard.llm import decontamination, frames, jaccard_join, language_id, line_dedup, source_mix
from matchguard.session import fresh_path


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose main language is known; ``lang`` becomes the identified one."""
    found = language_id.identify(docs).where(f"lang_pred <> '{language_id.UNKNOWN}'")
    return found.withColumn("lang", found["lang_pred"]).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later copies of line runs are deleted, and documents of which nothing is left."""
    cut = line_dedup.without_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return cut.selectExpr(*("cast(length(text) as long) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_benchmark(docs, frames.table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix with ``copies``, how often each is used; unused ones go."""
    return source_mix.mix_by_source(docs).where("copies > 0")


STAGES = [
    ("language ID", with_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the mix."""
    docs = frames.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
