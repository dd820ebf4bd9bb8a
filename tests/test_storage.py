"""Tests for upserts, partitioning, table descriptions and crash recovery."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    CREATED_AT,
    PowerCut,
    at,
    day,
    inject_failure_once,
    collect_rows,
    settings,
    tickets,
)
from ticketmill.plans.silver import SILVER_BY_MONTH, publish_by_month
from ticketmill.storage.catalog import TableDescription
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.scratch import materialize, shared_root, make_unique_name
from ticketmill.storage.tables import DuplicateKeyError
from ticketmill.storage.warehouse import Warehouse

KEYS = ["name", "number"]
IN_MAY = {"created_at": at("2026-05-05")}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "name string, number int, value string"
    ).coalesce(1)


def reopened(warehouse):
    """Reopen the warehouse directory with no catalog entries, as in a new local session."""
    return Warehouse(
        warehouse.spark, make_unique_name("reopened"), warehouse.folder.path
    )


def get_files_by_month(table):
    return dict(
        collect_rows(
            table.read()
            .groupBy("created_month")
            .agg(F.collect_set("_metadata.file_path"))
        )
    )


def test_upsert_updates_inserts_and_preserves_rows_with_null_safe_keys(warehouse, rows):
    table = warehouse.table("figures")
    table.upsert(
        rows(
            ("a", 1, "old"), ("a", None, "old"), (None, None, "old"), ("kept", 1, "old")
        ),
        KEYS,
    )
    for _ in range(2):
        table.upsert(
            rows(
                ("a", 1, None), ("a", None, "new"), (None, None, "new"), ("A", 1, "new")
            ),
            KEYS,
        )
        assert collect_rows(warehouse.spark.table(table.name)) == [
            ("A", 1, "new"),
            ("a", 1, None),
            ("a", None, "new"),
            ("kept", 1, "old"),
            (None, None, "new"),
        ]


def test_upsert_matches_null_keys_without_broadcast(spark, warehouse, rows):
    table = warehouse.table("figures")
    table.overwrite(rows(("a", None, "old"), (None, 1, "old"), (None, None, "old")))
    with settings(spark, LARGE_DATA_CONF):
        table.upsert(rows(("a", None, "new"), (None, 1, "new"), ("b", 1, "new")), KEYS)
    assert collect_rows(table.read()) == [
        ("a", None, "new"),
        ("b", 1, "new"),
        (None, 1, "new"),
        (None, None, "old"),
    ]


def test_upsert_rejects_invalid_source_and_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("figures")
    table.overwrite(rows(("a", 1, "old")))
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows((None, 1, "x"), (None, 1, "y")), KEYS)
    with pytest.raises(ValueError, match="do not match"):
        table.upsert(rows(("b", 1, "x")).drop("value"), KEYS)
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(
            rows(("b", 1, "x")).withColumn(
                "value", F.raise_error("disk full").cast("string")
            ),
            KEYS,
        )
    assert (
        collect_rows(reopened(warehouse).table("figures").read())
        == collect_rows(table.read())
        == [("a", 1, "old")]
    )


@pytest.mark.parametrize("marker_written", [False, True])
def test_crash_during_upsert_loses_no_rows(
    warehouse, rows, monkeypatch, marker_written
):
    table = warehouse.table("figures")
    table.overwrite(rows(("a", 1, "old"), ("b", 1, "old")))
    monkeypatch.setattr(
        HadoopDirectory,
        "write_json",
        inject_failure_once(HadoopDirectory.write_json, after=marker_written),
    )
    with pytest.raises(PowerCut):
        table.upsert(rows(("b", 1, "new")), KEYS)
    assert collect_rows(warehouse.spark.table(table.name), "value") == [
        ("old",),
        ("old",),
    ]
    warehouse.table("figures").upsert(rows(("b", 1, "new")), KEYS)
    assert collect_rows(table.read()) == [("a", 1, "old"), ("b", 1, "new")]


def test_replace_groups_deletes_stale_rows_in_matched_groups(warehouse, rows):
    table = warehouse.table("figures")
    table.overwrite(
        rows(("a", 1, "old"), ("a", 2, "old"), (None, 1, "old"), ("b", 1, "old"))
    )
    table.replace_groups(
        rows(("a", 0, ""), (None, 0, "")).select("name"), rows(("a", 3, "new"))
    )
    assert collect_rows(table.read()) == [("a", 3, "new"), ("b", 1, "old")]


def test_load_rewrites_only_affected_month_partitions(spark, warehouse):
    initial_df = tickets(
        spark, {}, IN_MAY, {"created_at": None}, {"created_at": at("2026-07-07")}
    )
    files_before = get_files_by_month(publish_by_month(warehouse, initial_df))
    table = publish_by_month(
        warehouse, tickets(spark, {"complaint_id": 3}, {"complaint_id": 4})
    )
    files_after = get_files_by_month(table)

    assert set(files_after) == {day("2026-02-01"), day("2026-05-01")}
    assert files_after[day("2026-05-01")] == files_before[day("2026-05-01")]
    expected = [
        (1, CREATED_AT),
        (2, IN_MAY["created_at"]),
        (3, CREATED_AT),
        (4, CREATED_AT),
    ]
    for table_handle in (
        table,
        reopened(warehouse).table(SILVER_BY_MONTH, "created_month"),
    ):
        assert (
            collect_rows(table_handle.read(), "complaint_id", "created_at") == expected
        )


def test_month_filter_prunes_partitions(spark, warehouse):
    table = publish_by_month(
        warehouse, tickets(spark, {}, IN_MAY, {"created_at": None})
    )
    input_files = (
        table.read().filter(F.col("created_month") == day("2026-05-01")).inputFiles()
    )
    assert input_files and all(
        "created_month=2026-05-01" in path for path in input_files
    )


def test_only_releases_without_current_rows_are_superseded(warehouse, rows):
    table = warehouse.table("figures", partition_by="number")
    table.overwrite(rows(("a", 1, "old"), ("b", 2, "old")))
    table.overwrite_partitions([1], rows(("a", 1, "new")))
    assert table.superseded_folders() == []
    table.overwrite(rows(("c", 3, "new")))
    assert len(table.superseded_folders()) == 2
    assert collect_rows(table.read(), "name") == [("c",)]


def test_overwrite_preserves_descriptions_with_special_characters(
    spark, warehouse, rows
):
    description = 'It\'s "odd"; \\ ${not_a_variable}'
    table = warehouse.table("figures")
    table.overwrite(rows(("a", 1, "old")))
    table.describe(TableDescription(description, {"value": description}))
    table.overwrite(rows(("a", 1, "new")))
    assert spark.catalog.getTable(table.name).description == description
    assert [column.description for column in spark.catalog.listColumns(table.name)] == [
        None,
        None,
        description,
    ]


def test_append_only_table_is_recovered_in_new_catalog(warehouse, rows):
    entries_df = rows(("a", 1, "x"), ("b", 2, "y"))
    warehouse.log("entries", entries_df.schema, partition_by="number").append(
        entries_df
    )
    log = reopened(warehouse).log("entries", entries_df.schema, partition_by="number")
    log.append(entries_df)
    assert (
        collect_rows(log.read_partitions([2]), *entries_df.columns)
        == [("b", 2, "y")] * 2
    )


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="plain"):
        warehouse.table("../other")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "n").inputFiles()
    )


def test_cluster_session_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_expiry_deletes_only_superseded_releases_from_current_run(warehouse, rows):
    warehouse.table("things").overwrite(rows(("a", 1, "earlier run")))
    later_run = reopened(warehouse)
    for value in ("replaced", "current"):
        later_run.table("things").overwrite(rows(("a", 1, value)))
    later_run.expire_superseded()
    assert warehouse.folder.entries("things") == [
        "release-000000001",
        "release-000000003",
    ]
    assert collect_rows(reopened(warehouse).table("things").read()) == [
        ("a", 1, "current")
    ]


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    names = ["a, b", "a=1%2F+", "line\nbreak", "[x]", "_hidden"]
    assert directory.entries() == directory.entries("absent") == []
    for name in names:
        (tmp_path / name).mkdir()
    assert directory.entries() == sorted(names)
