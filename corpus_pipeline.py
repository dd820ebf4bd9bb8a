"""Build training batches from raw documents: filter, strip boilerplate, deduplicate, decontaminate, pack.

Each stage consumes the previous stage's output. Results are materialized to the cluster's shared
storage and read back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import load_table
from ticketmill.llm.boilerplate import strip_boilerplate
from ticketmill.llm.corpus import store
from ticketmill.llm.decontamination import drop_contaminated
from ticketmill.llm.jaccard import drop_near_duplicates
from ticketmill.llm.packing import pack_batches
from ticketmill.llm.queries import fit_quality_classifier
from ticketmill.session import build_session

# Every stage except the last returns exactly these columns. All stages return empty output for empty input.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Null text is scored as empty; duplicates get the same score."""
    return (
        fit_quality_classifier(spark, sf_dir)
        .score(docs)
        .filter("score >= 0.5")
        .select(*COLUMNS)
    )


def strip_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. No rows are dropped; null text stays null."""
    stripped = strip_boilerplate(docs.select(*COLUMNS)).withColumn(
        "text", F.col("clean_text")
    )
    return stripped.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest ID in each group.

    All texts with no words are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token sequences with batch positions. Null or empty text becomes a single EOS token."""
    return pack_batches(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_site_boilerplate),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training batches."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
