"""Tests for the built-in queries and the corpus pipeline on realistic, edge-case and empty tables."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    COLUMNS,
    collect_sorted,
    documents,
    make_edge_case_rows,
    generate_words,
    run_sql,
    text_of,
)
from tests.support import assert_same_rows
from ticketmill.dataset import load_table
from ticketmill.llm import queries
from ticketmill.llm.corpus import store
from ticketmill.llm.decontamination import find_contamination
from ticketmill.llm.jaccard import cluster_near_duplicates
from ticketmill.sql_twins import get_equivalent_sql

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.line_frequency_rules,
    queries.site_boilerplate,
]
SCHEMAS = {
    queries.balanced_shards: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.compression_quality: "held_out:boolean,score:double,predicted:int",
    queries.benchmark_contamination: "n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.line_frequency_rules: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,removed_lines:bigint",
    queries.language_model_scores: "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
}


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = make_edge_case_rows() + [
        (n, f"{text_of(generate_words(n, 2 * n))} {'o' * n}\nPage {n}\nHome", None)
        for n in range(15)
    ]
    tables = {
        "documents": documents(spark, rows).toArrow(),
        "benchmark": pa.table(
            {
                "item_id": [10, 9, None, 3],
                "text": [rows[6][1], rows[6][1][:40], "home", None],
            }
        ),
        "labels": pa.table(
            {
                "doc_id": [1000, 1003, 1003, 1006, None, 2],
                "quality": [0, 1, 1, 0, 1, None],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_queries_match_equivalent_sql(spark, medium_data, odd_data, query):
    for data_dir in (medium_data, odd_data):
        assert_same_rows(
            query(spark, data_dir), run_sql(data_dir, get_equivalent_sql(query))
        )


@pytest.mark.parametrize("query", SCHEMAS)
def test_queries_return_expected_schema_and_one_row_per_edge_case_document(
    spark, odd_data, query
):
    result = query(spark, odd_data)
    assert result.schema.simpleString() == f"struct<doc_id:bigint,{SCHEMAS[query]}>"
    assert len(result.collect()) == load_table(spark, odd_data, "documents").count()


def test_shards_are_balanced_and_text_checksums_match(spark, medium_data):
    result = queries.balanced_shards(spark, medium_data)
    sizes = [size for _, size in result.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) < 20
    texts = collect_sorted(
        load_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts}
    assert dict(collect_sorted(result, "doc_id", "text_crc32")) == checksums


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, large_data):
    labeled_df = queries.compression_quality(spark, large_data).join(
        load_table(spark, large_data, "labels"), "doc_id"
    )
    held_out = labeled_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_held_out_labels_do_not_leak_into_classifier(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(
        quality=labels.quality.where(~is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert queries.fit_quality_classifier(
        spark, str(tmp_path)
    ) == queries.fit_quality_classifier(spark, small_data)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    held_out_df = queries.language_model_scores(spark, medium_data).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_fuzzy_dedup_removes_strict_superset_of_exact_dedup(spark, medium_data):
    def collect_removed_positions(query):
        rows = collect_sorted(query(spark, medium_data), "doc_id", "removed_spans")
        return {
            (doc_id, position)
            for doc_id, spans in rows
            for span in spans
            for position in range(*span)
        }

    exact = collect_removed_positions(queries.repeated_passages)
    fuzzy = collect_removed_positions(queries.fuzzy_passages)
    assert set() < exact < fuzzy


def test_every_pipeline_stage_transforms_its_input(spark, medium_data):
    stage_dfs = [load_table(spark, medium_data, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], medium_data), name))
    raw_df, filtered_df, stripped_df, deduped_df, decontaminated_df, packed_df = (
        stage_dfs
    )
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert (
        raw_df.count()
        > filtered_df.count()
        == stripped_df.count()
        > deduped_df.count()
        > decontaminated_df.count()
        > raw_df.count() / 2
    )
    assert (
        filtered_df.exceptAll(raw_df).isEmpty()
        and decontaminated_df.exceptAll(stripped_df).isEmpty()
    )
    assert (
        not stripped_df.exceptAll(filtered_df).isEmpty()
        and stripped_df.where("n_chars != length(text)").isEmpty()
    )
    assert collect_sorted(deduped_df, "doc_id") == collect_sorted(
        cluster_near_duplicates(stripped_df).select("class_id").distinct(), "*"
    )
    assert (
        find_contamination(
            decontaminated_df, load_table(spark, medium_data, "benchmark")
        )
        .where("contaminated")
        .isEmpty()
    )
    assert collect_sorted(packed_df.where("piece = 0"), "doc_id") == collect_sorted(
        decontaminated_df, "doc_id"
    )
    assert collect_sorted(
        corpus_pipeline.run(spark, medium_data), "*"
    ) == collect_sorted(packed_df, "*")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_pipeline_stage_handles_edge_case_rows_and_empty_input(
    spark, small_data, name, stage
):
    result = stage(
        spark, documents(spark, make_edge_case_rows(), clashing=True), small_data
    )
    if name == "packing":
        assert result.where("piece = 0").count() == len(make_edge_case_rows())
    else:
        assert result.columns == list(COLUMNS)
        output_rows = collect_sorted(result, "doc_id", "text", "source")
        assert set(output_rows) <= set(make_edge_case_rows())
        assert name == "quality_classifier" or len(output_rows) == (
            8 if name == "near_duplicates" else len(make_edge_case_rows())
        )
    assert stage(spark, documents(spark, []), small_data).collect() == []
