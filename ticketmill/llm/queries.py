"""Queries that run the corpus operators with default settings on the ``documents`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import load_table
from ticketmill.llm.boilerplate import strip_boilerplate
from ticketmill.llm.compression_classifier import CompressionClassifier
from ticketmill.llm.corpus import text_or_empty
from ticketmill.llm.decontamination import find_contamination
from ticketmill.llm.fuzzy_dedup import remove_fuzzy_passages
from ticketmill.llm.jaccard import cluster_near_duplicates
from ticketmill.llm.language_model import NgramModel
from ticketmill.llm.packing import pack_batches
from ticketmill.llm.quality_rules import apply_line_frequency_rules, compute_text_stats
from ticketmill.llm.sharding import assign_shards
from ticketmill.llm.suffix_dedup import remove_repeated_passages

NUM_SHARDS = 24
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_PASSAGE_COLUMNS = [
    "doc_id",
    "n_words",
    "repeated_words",
    "removed_words",
    "removed_spans",
    "clean_text",
]


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    assigned = assign_shards(_load_documents(spark, data_dir), NUM_SHARDS)
    return assigned.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one third from training."""
    scored = fit_quality_classifier(spark, data_dir).score(
        _load_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(3),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    contamination = find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and content remaining after removing its host's frequent lines."""
    with_stats = _load_documents(spark, data_dir).select(
        "doc_id", "source", "text", compute_text_stats(F.col("text")).alias("counts")
    )
    evaluated = apply_line_frequency_rules(with_stats).select(
        "doc_id", "counts.*", "removed_lines", "depleted"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    is_kept = ~base_failed & ~F.col("depleted")
    return evaluated.select(
        *evaluated.columns[:-2],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "removed_lines",
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the pages from the same source."""
    stripped = strip_boilerplate(_load_documents(spark, data_dir))
    return stripped.select(
        "doc_id", "source", "removed_lines", "removed_chars", "clean_text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(_load_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that duplicate earlier passages in the corpus."""
    return remove_repeated_passages(_load_documents(spark, data_dir)).select(
        *_PASSAGE_COLUMNS
    )


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of earlier passages."""
    return remove_fuzzy_passages(_load_documents(spark, data_dir)).select(
        *_PASSAGE_COLUMNS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an unpruned trigram model trained with one fifth held out."""
    docs = _load_documents(spark, data_dir)
    model = NgramModel.fit(docs.filter(~_is_held_out(5)), min_count=1)
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the documents and assign each sequence a length bucket and a batch position."""
    return pack_batches(_load_documents(spark, data_dir))


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the classifier on the ``labels`` table, holding out one third for evaluation."""
    labels = load_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    return CompressionClassifier.fit(_load_documents(spark, data_dir), labels)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Flag the ids in the holdout fold. The split is reproducible across engines, and null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )
