"""The operators as jobs over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.llm import (
    bpe, centroids, contamination, filter_audit, language, lengths, licences, main_text, near_copies, quality, repeats, sharding, toxicity,
)
from agrilens.llm import words as w
from agrilens.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from how many items."""
    found = contamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document and whether the current quality policy keeps it."""
    book = quality.ledger(read_table(spark, tables_dir, "documents"))
    return book.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.POLICIES[quality.CURRENT]).alias("kept"),
        "failed",
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models trained on the documents not held out."""
    documents = read_table(spark, tables_dir, "documents")
    models = language.train(documents.where(~held_out()))
    return language.identified(documents, models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "accepted"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document, with digests of the tokens and of the text they decode to."""
    return bpe.digests(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there; ids and the number of shards alone decide."""
    placed = sharding.sharded(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_weights(documents: DataFrame, labels: DataFrame) -> toxicity.Weights:
    """Weights trained on the labelled documents that are not held out."""
    return toxicity.train(documents, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be marked as toxic."""
    documents = read_table(spark, tables_dir, "documents")
    scores = toxicity.scored(documents, toxicity_weights(documents, read_table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document; ``score`` is 1 for exact text and less with each error."""
    found = licences.scan(read_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    errors = F.array_min("notices.errors")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(1 - errors / (licences.ERRORS + 1), F.lit(0.0)))
        .alias("score"),
    )


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, with a digest of the others."""

    def digest(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = w.find_words(part["text"]).count
        kept = [
            (repeats.cut_words(t, c) or "").encode().split()
            for t, c in zip(part["text"].to_pylist(), part["cuts"].to_pylist())
        ]
        removed = counts - [len(words) for words in kept]
        digests = [hashlib.sha256(b" ".join(words)).hexdigest() for words in kept]
        return pa.record_batch([part["doc_id"], *map(pa.array, (counts, removed, digests))], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    documents = read_table(spark, tables_dir, "documents")
    return repeats.with_cuts(documents).mapInArrow(
        w.by_slice(digest), "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit means for the corpus: documents that fit, tokens kept and tokens cut."""
    return lengths.length_histogram(bpe.counted(read_table(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without menus, adverts, forms and comments."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text.extracted(pages, main_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, and how tight the clusters are."""
    return centroids.clustered(read_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from each source at every step of every order of the filters."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
