"""Tests common to all operators: malformed text handling and the physical plan properties that affect scaling."""

import re
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, documents, generate_words, text_of
from tests.support import LARGE_DATA_CONF, get_physical_plan, settings
from ticketmill.llm import corpus, queries
from ticketmill.llm.boilerplate import strip_boilerplate
from ticketmill.llm.fuzzy_dedup import remove_fuzzy_passages
from ticketmill.llm.jaccard import cluster_near_duplicates
from ticketmill.llm.packing import pack_batches


@pytest.fixture
def plans_of(spark, small_data, monkeypatch):
    """Return a function that concatenates the physical plans of a query's materialized steps and final result."""
    plans = []
    original_materialize = corpus.materialize

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    def explain_query(query):
        final_plan = get_physical_plan(query(spark, small_data))
        return "".join([*plans, final_plan])

    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    return explain_query


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (queries.benchmark_contamination, 1),
        (queries.line_frequency_rules, 2),
        (queries.site_boilerplate, 2),
    ],
)
def test_native_operators_avoid_python_udfs_and_extra_scans(plans_of, query, scans):
    plans = plans_of(query)
    assert plans.count("/documents.parquet]") == scans
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plans
    )


def test_document_words_are_not_copied_per_fingerprint(spark, plans_of):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = plans_of(queries.benchmark_contamination)
    codegen_stage_id = re.search(r"\*\((\d+)\) Generate posexplode\(grams", plans)[1]
    assert f"*({codegen_stage_id}) BroadcastHashJoin [cell" in plans


def test_skewed_duplicates_are_distributed_across_tasks(spark):
    text = F.expr("concat(md5(string(IF(id % 3 = 0, 0, id))), '\\nMenu')")
    docs = spark.range(30_000, numPartitions=16).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, LARGE_DATA_CONF | small_partition_conf):
        stripped_pdf = (
            strip_boilerplate(docs, F.lit("site"))
            .select("*", F.spark_partition_id().alias("task"))
            .toPandas()
        )
    assert set(stripped_pdf.removed_lines) == {1}
    # AQE balances partitions by compressed size, so those holding the duplicates have more rows than the others.
    assert (
        stripped_pdf[stripped_pdf.doc_id % 3 == 0]
        .task.value_counts(normalize=True)
        .max()
        < 0.5
    )


def test_offsets_are_running_totals_regardless_of_partition_count(spark):
    df = spark.range(500).selectExpr(
        "id", "int(id % 7 = 0) AS group", "id % 5 + 1 AS weight"
    )
    results = []
    for num_partitions in ("1", "40"):
        with settings(
            spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            offsets_df = corpus.with_offsets(df, "group", ["id"], F.col("weight"))
            results.append(
                sorted(collect_sorted(offsets_df, "group", "offset", "weight", "id"))
            )
    assert results[0] == results[1]
    for group in (0, 1):
        offsets, weights = zip(
            *(
                (offset, weight)
                for row_group, offset, weight, _ in results[0]
                if row_group == group
            )
        )
        assert list(offsets) == list(accumulate(weights[:-1], initial=0))


def test_offsets_shuffle_input_once_without_broadcast_join(spark):
    df = spark.range(500).selectExpr("id", "id % 100 AS group")
    with settings(spark, LARGE_DATA_CONF):
        offsets_df = corpus.with_offsets(df, "group", ["id"], F.lit(1))
        plan = get_physical_plan(offsets_df)
        assert sorted(collect_sorted(offsets_df, "group", "offset")) == list(
            product(range(100), range(5))
        )
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_operators_handle_invalid_utf8(spark):
    # Synthetic text, deliberately corrupted for the test.
    docs = documents(
        spark, [(doc_id, text_of(generate_words(1, 60))) for doc_id in (1, 2)]
    )
    malformed_df = docs.withColumn(
        "text", F.concat("text", F.lit(b" \xff\xc3 end").cast("string"))
    )
    assert collect_sorted(
        cluster_near_duplicates(malformed_df), "doc_id", "class_id"
    ) == [(1, 1), (2, 1)]
    assert collect_sorted(
        remove_fuzzy_passages(malformed_df), "doc_id", "removed_words"
    ) == [(1, 0), (2, 62)]
    assert collect_sorted(pack_batches(malformed_df), "doc_id") == [(1,), (2,)]
