"""End-to-end tests for the weekly job, from configuration to the gold tables."""

import logging
import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward import write_data_dir
from tests.support import (
    LARGE_DATA_CONF,
    PowerCut,
    assert_same_rows,
    at,
    inject_failure_once,
    collect_rows,
    run_sql,
    settings,
)
from ticketmill import cli
from ticketmill.dataset import REPORT_AS_OF
from ticketmill.plans import gold
from ticketmill.plans.config import load_job_from_file
from ticketmill.quality.gates import QualityGateError
from ticketmill.schema import SERVICE_FIELDS
from ticketmill.sources.cursor import Cursor
from ticketmill.storage.scratch import make_unique_name
from ticketmill.storage.tables import Table

GOLD_TABLES = (
    gold.AGENCY_PERFORMANCE,
    gold.BOROUGH_METRICS,
    gold.CHANNEL_TRENDS,
    gold.WEATHER_DATE,
)


def write_config_file(base_dir, data_dir):
    path = base_dir / "job.toml"
    path.write_text(f"""
        [job]
        schema = "{make_unique_name("weekly")}"
        warehouse_folder = "{base_dir}/my tables"
        landing_folder = "{base_dir}/my landing"
        start = 2025-10-01
        [tickets]
        export_folder = "{data_dir}"
        [weather]
        export_folder = "{data_dir}"
        """)
    return str(path)


def collect_gold_rows(job):
    return [
        collect_rows(job.spark.table(f"{job.settings.schema}.{table.name}"))
        for table in GOLD_TABLES
    ]


def test_job_matches_uninterrupted_run_after_repeated_crashes(
    spark, small_data, tmp_path, monkeypatch
):
    job = load_job_from_file(
        spark, write_config_file(tmp_path, small_data), REPORT_AS_OF
    )
    monkeypatch.setattr(Cursor, "advance", inject_failure_once(Cursor.advance))
    monkeypatch.setattr(Table, "upsert", inject_failure_once(Table.upsert))
    monkeypatch.setattr(
        Table, "describe", inject_failure_once(Table.describe, on_call=2)
    )
    for _ in range(3):
        with pytest.raises(PowerCut):
            job.run()
    job.run()

    unaffected_filter = "table_name NOT IN ('bronze_complaints', 'quality_checks')"
    expected = run_sql(
        small_data, "SELECT * FROM {weekly_run} WHERE " + unaffected_filter
    )
    assert_same_rows(job.table_counts().filter(unaffected_filter), expected)

    new_schema_job = replace(
        job, settings=replace(job.settings, schema=make_unique_name("weekly"))
    )
    new_schema_job.run()
    assert collect_gold_rows(new_schema_job) == collect_gold_rows(job)


def test_silver_and_gold_match_reference_sql_with_tied_records(
    spark, awkward_data, tmp_path
):
    job = load_job_from_file(
        spark, write_config_file(tmp_path, awkward_data), REPORT_AS_OF
    )
    with settings(spark, LARGE_DATA_CONF):
        job.run()

    def read_table(name):
        return spark.table(f"{job.settings.schema}.{name}")

    fields = [name for name in SERVICE_FIELDS if name != "location"]
    expected_bronze = run_sql(awkward_data, "{backfill_records}").select(fields)
    assert_same_rows(read_table("bronze_complaints").select(fields), expected_bronze)

    stage_outputs = {
        "bronze_complaints": read_table("bronze_complaints"),
        "stored_tickets": read_table("silver_complaints"),
    }
    export_dir = write_data_dir(
        tmp_path, {name: df.toArrow().to_pylist() for name, df in stage_outputs.items()}
    )
    assert_same_rows(
        read_table("silver_complaints"), run_sql(export_dir, "{silver_first_load}")
    )
    for table in (gold.AGENCY_PERFORMANCE, gold.BOROUGH_METRICS, gold.CHANNEL_TRENDS):
        assert_same_rows(
            read_table(table.name), run_sql(export_dir, f"{{{table.name}}}")
        )


def test_incremental_silver_reads_only_new_loads_and_matches_full_rebuild(
    spark, awkward_data, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "ticketmill.streaming")
    job = load_job_from_file(
        spark, write_config_file(tmp_path, awkward_data), REPORT_AS_OF
    )
    for run_time in (at("2026-06-01"), REPORT_AS_OF):
        incremental_settings = replace(
            job.settings,
            clock=run_time,
            incremental_silver=True,
            drop_stale_gold_rows=True,
        )
        replace(job, settings=incremental_settings).run()
    processed_counts = [
        int(count) for count in re.findall(r"(\d+) versions", caplog.text)
    ]
    incremental_gold_rows = collect_gold_rows(job)

    job.run(["silver", "gold"])
    silver_df, live_df = (
        spark.table(f"{job.settings.schema}.silver_complaints{suffix}")
        for suffix in ("", "_live")
    )
    assert_same_rows(live_df.select(silver_df.columns), silver_df)
    assert collect_gold_rows(job) == incremental_gold_rows
    counts = dict(collect_rows(job.table_counts(), "table_name", "tickets"))
    assert (
        len(processed_counts) == 2
        and sum(processed_counts) == counts["bronze_complaints"]
    )
    assert (
        counts["quality_checks"]
        == counts["silver_complaints_live"]
        == counts["silver_complaints"]
    )


def test_incremental_silver_is_empty_without_landed_files(spark, empty_data, tmp_path):
    job = load_job_from_file(
        spark, write_config_file(tmp_path, empty_data), REPORT_AS_OF
    )
    replace(job, settings=replace(job.settings, incremental_silver=True)).run(
        ["setup", "bronze", "silver"]
    )
    expected = [
        ("bronze_complaints", 0, 0),
        ("quality_checks", 1, 0),
        ("silver_complaints_live", 0, 0),
    ]
    assert collect_rows(job.table_counts()) == expected


def test_quality_gate_failure_blocks_downstream_stages(spark, bad_key_data, tmp_path):
    job = load_job_from_file(
        spark, write_config_file(tmp_path, bad_key_data), REPORT_AS_OF
    )
    with pytest.raises(QualityGateError):
        job.run()
    assert collect_rows(job.table_counts(), "table_name") == [("bronze_complaints",)]


def test_cli_runs_selected_stages(spark, small_data, tmp_path, capsys):
    config_path = write_config_file(tmp_path, small_data)
    cli.main(
        [
            "run",
            config_path,
            "--clock",
            "2026-01-01",
            "--stage",
            "bronze",
            "--stage",
            "extract",
        ]
    )
    stdout = capsys.readouterr().out
    assert "bronze_complaints" in stdout and "silver_complaints" not in stdout
    assert (tmp_path / "my landing" / "ingest_date=2026-01-01").is_dir()


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    cli.main(["list"])
    assert (
        len(capsys.readouterr().out.splitlines()) == len(cli.discover_queries()) > 100
    )
    assert "load_bronze" not in cli.discover_queries()
    cli.main(
        ["query", "channel_trends", small_data, "--output", str(tmp_path / "result")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(small_data, "{channel_trends}"),
    )


def test_example_config_is_valid(spark):
    job = load_job_from_file(
        spark,
        str(Path(__file__).parents[1] / "conf" / "weekly.toml"),
        at("2026-06-01T10:00+02:00"),
    )
    assert (job.settings.start, job.settings.clock) == (
        at("2025-10-01"),
        at("2026-06-01T08:00"),
    )
    assert (job.ticket_service.client.timeout, job.weather_archive.client.timeout) == (
        120,
        30,
    )


def test_config_validation_reports_all_errors(spark, tmp_path):
    path = tmp_path / "job.toml"
    path.write_text('[job]\nshema = "typo"\n')
    with pytest.raises(
        ValueError,
        match="unknown setting job.shema; job.schema is missing.*weather needs either",
    ):
        load_job_from_file(spark, str(path), REPORT_AS_OF)
