"""Helpers for building small synthetic tables and comparing results with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import SCHEMAS
from ticketmill.schema import HEATING
from ticketmill.sql_twins import expand_placeholders

at = datetime.fromisoformat
day = date.fromisoformat

CREATED_AT = at("2026-02-03T09:00")
INGESTED_AT = at("2026-02-09T08:00")

# Disable auto-broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named dataset table's schema. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])))


def bronze(spark: SparkSession, *versions: dict) -> DataFrame:
    """Build bronze ticket versions. Each gets a distinct ``unique_key`` unless one is provided."""
    defaults = {
        "created_date": CREATED_AT.isoformat(),
        "_ingested_at": INGESTED_AT,
        "_source_file": "page.json.gz",
    }
    rows = [
        defaults | {"unique_key": str(key)} | version
        for key, version in enumerate(versions, start=1)
    ]
    return table(spark, "bronze_complaints", rows)


def tickets(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build typed tickets with IDs starting at 1, defaulting to open heating tickets for one agency."""
    defaults = {
        "created_at": CREATED_AT,
        "agency": "HQB",
        "complaint_type": HEATING,
        "status": "Open",
        "_ingested_at": INGESTED_AT,
    }
    rows = [
        defaults | {"complaint_id": key} | override
        for key, override in enumerate(overrides, start=1)
    ]
    return table(spark, "stored_tickets", rows)


def closed_after(**duration: float) -> dict:
    return {"closed_at": CREATED_AT + timedelta(**duration)}


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps as naive UTC datetimes."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, arrow_table[name].to_pylist())
        for name in columns or arrow_table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def collect_column(df: DataFrame, column: str, order_by: str = "complaint_id") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [
        _normalize_value(value)
        for value in df.orderBy(order_by).toArrow()[column].to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against ``data_dir``, expanding references to the library's SQL files."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(expand_placeholders(sql)).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with untruncated paths, filters and schemas."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.select("*").explain()
    return output.getvalue()


class PowerCut(Exception):
    """Simulates a process crash partway through a job."""


def inject_failure_once(
    function: Callable, on_call: int = 1, after: bool = False
) -> Callable:
    """Wrap ``function`` so that call number ``on_call`` raises :class:`PowerCut` before or after it runs."""
    call_count = 0

    def wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        should_fail = call_count == on_call
        result = None if should_fail and not after else function(*args, **kwargs)
        if should_fail:
            raise PowerCut
        return result

    return wrapper


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
