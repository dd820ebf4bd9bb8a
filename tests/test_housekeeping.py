"""Tests for retention and rollback on stored tables, including recovery from a crash between writes."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import PowerCut, assert_same_rows, at, bronze, inject_failure_once
from ticketmill.operators.cleaning import silver_rows
from ticketmill.plans import housekeeping
from ticketmill.plans.housekeeping import (
    ARCHIVE,
    LOAD_MONTH,
    MOVE_NO,
    QUARANTINE,
    ArchiveResult,
    RollbackResult,
)
from ticketmill.plans.silver import SILVER
from ticketmill.storage.tables import Table

MARCH = at("2026-03-02")
APRIL = at("2026-04-06")
MAY = at("2026-05-04")


def make_version(key, ingested_at, city=None):
    return {
        "unique_key": key,
        "_ingested_at": ingested_at,
        "city": city,
        "bbl": " raw  Text ",
    }


def test_retention_recovers_from_crash_reclaims_storage_and_accepts_later_cutoff(
    spark, warehouse, monkeypatch
):
    rows = [
        make_version("1", MARCH),
        *[make_version(" 01", APRIL)] * 3,
        make_version("1", MAY),
        *[make_version("none", MARCH)] * 2,
    ]
    table = housekeeping.upsert_loads(warehouse, bronze(spark, *rows))
    recent_files = table.read_partitions([MAY.date().replace(day=1)]).inputFiles()

    monkeypatch.setattr(
        Table,
        "overwrite_partitions",
        inject_failure_once(Table.overwrite_partitions, on_call=2),
    )
    with pytest.raises(PowerCut):
        housekeeping.archive_superseded(warehouse, MAY)
    assert [housekeeping.archive_superseded(warehouse, MAY) for _ in range(2)] == [
        ArchiveResult(4, 3),
        ArchiveResult(4, 0),
    ]
    archive = housekeeping.get_moved_rows_table(warehouse, ARCHIVE)
    assert_same_rows(archive.read().drop(MOVE_NO), bronze(spark, *rows[:3]))

    warehouse.expire_superseded()
    assert_same_rows(table.read().drop(LOAD_MONTH), bronze(spark, *rows[3:]))
    assert set(recent_files) < set(table.read().inputFiles())
    table_dir = Path(
        warehouse.folder.child(housekeeping.MONTHLY_BRONZE).removeprefix("file:")
    )
    assert spark.read.parquet(*map(str, table_dir.rglob("*.parquet"))).count() == 4

    assert housekeeping.archive_superseded(
        warehouse, MAY + timedelta(microseconds=1)
    ) == ArchiveResult(3, 1)
    assert_same_rows(archive.read().drop(MOVE_NO), bronze(spark, *rows[:4]))


@pytest.mark.parametrize(
    ("method", "call", "quarantined"),
    [("overwrite_partitions", 2, 5), ("replace_groups", 1, 0)],
)
def test_interrupted_rollback_resumes_idempotently(
    spark, warehouse, monkeypatch, method, call, quarantined
):
    good_rows = [
        make_version("1", MARCH, "restored"),
        make_version("3", MAY, "kept"),
        make_version("4", MARCH, "untouched"),
    ]
    bad_rows = [
        make_version("1", APRIL),
        make_version("2", APRIL),
        make_version("2", APRIL),
        make_version("3", APRIL),
        make_version("none", APRIL),
    ]
    table = housekeeping.upsert_loads(warehouse, bronze(spark, *good_rows, *bad_rows))
    silver = warehouse.table(SILVER)
    silver.overwrite(silver_rows(bronze(spark, *good_rows, *bad_rows[:-1])))

    monkeypatch.setattr(
        Table, method, inject_failure_once(getattr(Table, method), on_call=call)
    )
    with pytest.raises(PowerCut):
        housekeeping.roll_back_loads(warehouse, APRIL, MAY)
    results = [housekeeping.roll_back_loads(warehouse, APRIL, MAY) for _ in range(2)]
    assert results == [RollbackResult(quarantined, 1, 1), RollbackResult(0, 0, 0)]
    assert_same_rows(table.read().drop(LOAD_MONTH), bronze(spark, *good_rows))
    assert_same_rows(
        housekeeping.get_moved_rows_table(warehouse, QUARANTINE).read().drop(MOVE_NO),
        bronze(spark, *bad_rows),
    )
    assert_same_rows(silver.read(), silver_rows(bronze(spark, *good_rows)))
