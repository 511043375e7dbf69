"""Prepare a corpus for training: filter, remove copies and benchmark passages, and encode.

Each stage is a function of the session, the documents that the stage before kept, and the
folder of tables.  All but the last return documents in their own columns, whatever these are
called.  An empty table of documents stays empty in every stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from agrilens.llm import bpe, contamination, jobs, near_copies, repeats, toxicity
from agrilens.sources.tables import new_work_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject.

    Null and empty texts stay, and so does everything while hardly any label is known.
    """
    return toxicity.without_toxic(docs, jobs.toxicity_weights(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least ``doc_id``.

    Texts without words, and rows without a ``doc_id``, are nobody's copy and stay.
    """
    return near_copies.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document.

    Documents stay, even if nothing of their text does.  Null texts and rows without a ``doc_id`` stay unchanged.
    """
    return repeats.without_repeats(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark.

    Documents stay, even if nothing of their text does.  Benchmark items without words cut nothing.
    """
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document; null and empty texts have none."""
    return bpe.encoded(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each returns below the shared folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
