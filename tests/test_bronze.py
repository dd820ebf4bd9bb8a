"""Tests for ingesting landing files into the bronze table. The malformed lines are synthetic."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.support import bronze, collect_rows, table
from ticketmill.plans.bronze import BRONZE, bronze_table, ingest_bronze
from ticketmill.plans.queries import bronze_ingest
from ticketmill.quality.landed import classify_lines, detect_schema_drift
from ticketmill.schema import BRONZE_SCHEMA, SERVICE_FIELDS
from ticketmill.sources.landing import parse_raw_rows
from ticketmill.sources.queries import raw_json_scan
from ticketmill.sources.restore import restore_files


def parse_expected_rows(data_dir):
    """Yield the expected bronze rows, using Python's JSON parser as the reference."""

    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    for line in pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist():
        if line["file_path"].startswith("ingest_date=") and line["line_text"].strip():
            try:
                record = json.loads(line["line_text"])
            except ValueError:
                record = None
            fields = record if isinstance(record, dict) else {}
            yield *(as_text(fields.get(name)) for name in SERVICE_FIELDS), line[
                "file_path"
            ]


def land(landing, path, *keys):
    lines = [
        {
            "file_path": path,
            "line_no": key,
            "line_text": json.dumps({"unique_key": key}),
        }
        for key in keys
    ]
    return restore_files(table(landing.spark, "landing_lines", lines), landing)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_streaming_and_batch_rows_match_reference_parser(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = Counter(parse_expected_rows(data_dir))
    streamed_df = bronze_ingest(spark, data_dir)
    assert streamed_df.schema == BRONZE_SCHEMA
    assert streamed_df.filter("_ingested_at IS NULL").isEmpty()
    assert Counter(collect_rows(streamed_df.drop("_ingested_at"))) == expected
    assert Counter(collect_rows(raw_json_scan(spark, data_dir))) == expected


def landed(spark, *texts):
    rows = [
        {"file_path": "ingest_date=2026-02-09/a.json", "line_text": text}
        for text in texts
    ]
    return table(spark, "landing_lines", rows)


def test_parsing_preserves_number_formatting_and_string_content(spark):
    cases = {
        "40.70": "40.70",
        "1012345678.0": "1012345678.0",
        "-73.123456789012345678": "-73.123456789012345678",
        "-0 ": "-0",
        "1E+400": "1E+400",
        '{"coordinates": [-74.10, 4e1], "7, ": "8]"}': '{"coordinates":[-74.10,4e1],"7, ":"8]"}',
        r'"1.50, \" 2.50} \\"': '1.50, " 2.50} \\',
        "false": "false",
        '"' + r"\n" * 20_000 + '"': "\n" * 20_000,
    }
    df = parse_raw_rows(
        landed(
            spark,
            *(
                f'{{"agency": "5,", "location": {value}, "bbl": 1.0}}'
                for value in cases
            ),
        )
    )
    assert collect_rows(df, "location", "agency", "bbl") == sorted(
        (text, "5,", "1.0") for text in cases.values()
    )


def test_lines_with_trailing_content_or_invalid_json_are_malformed(spark):
    record = '{"unique_key":"1"}'
    lines_df = landed(
        spark,
        f"{record},null] junk",
        f"{record},{record}] junk",
        f"{record}]",
        '{"bbl":01}',
        "{1:2}",
    )
    assert collect_rows(parse_raw_rows(lines_df), *SERVICE_FIELDS) == [(None,) * 44] * 5
    assert collect_rows(classify_lines(lines_df), "reason") == [("malformed",)] * 5
    assert detect_schema_drift(lines_df).isEmpty()


def test_continuation_files_require_exact_suffix(landing):
    path = "ingest_date=2026-02-09/run.continued-2.json.gz"
    land(landing, path, 1)
    assert collect_rows(landing.lines(), "file_path") == [(path,)]


def test_restart_ingests_each_file_once_regardless_of_mtime(warehouse, landing):
    assert ingest_bronze(warehouse, landing) == 0
    land(landing, "ingest_date=2026-02-09/a.json.gz", 1, 2)
    assert ingest_bronze(warehouse, landing) == 2

    late_file = "ingest_date=2026-01-05/b.json.gz"
    land(landing, late_file, 3)
    os.utime(landing.folder.child(late_file).removeprefix("file:"), (86_400, 86_400))
    assert [ingest_bronze(warehouse, landing) for _ in range(2)] == [3, 3]


def test_uncommitted_batch_files_are_ignored(spark, warehouse, landing):
    land(landing, "ingest_date=2026-02-09/a.json.gz", 1)
    ingest_bronze(warehouse, landing)
    bronze(spark, {"unique_key": "orphan"}).write.mode("append").parquet(
        warehouse.folder.child(BRONZE)
    )
    assert collect_rows(bronze_table(warehouse).read(), "unique_key") == [("1",)]


def test_restore_preserves_existing_files_and_rejects_path_traversal(landing):
    path = "ingest_date=2026-02-09/a.json.gz"
    # A retried task must still count the files written by its earlier attempt.
    assert [land(landing, path, 2, 1), land(landing, path, 3)] == [1, 1]
    assert [row.line_text for row in landing.lines().collect()] == [
        '{"unique_key": 1}',
        '{"unique_key": 2}',
    ]
    with pytest.raises(PythonException, match="leaves the landing folder"):
        land(landing, "../elsewhere.json", 1)


def test_oversized_file_is_restored_in_parts_and_read_as_one(spark, landing):
    path = "ingest_date=2026-02-09/long.json"
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": str(line_no)}
        for line_no in range(1, 8)
    ]
    assert (
        restore_files(table(spark, "landing_lines", lines), landing, lines_per_file=3)
        == 3
    )
    assert collect_rows(landing.lines()) == [
        (path, str(line_no)) for line_no in range(1, 8)
    ]
