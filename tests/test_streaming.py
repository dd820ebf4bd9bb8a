"""Tests for streaming recovery from mid-batch failures and for late-arriving data."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    bronze,
    inject_failure_once,
    collect_rows,
    run_sql,
    settings,
    tickets,
)
from ticketmill.dataset import (
    REPORT_AS_OF,
    load_bronze,
    load_table,
    load_tickets,
    load_weather,
)
from ticketmill.operators.cleaning import silver_rows
from ticketmill.sources.restore import restore_files
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.shards import ShardingScheme
from ticketmill.streaming import arrivals, closures, versions
from ticketmill.streaming.runner import replay

SMALL_SHARDS = ShardingScheme(span=20, count=3)


def with_small_shards(job):
    return partial(job, sharding=SMALL_SHARDS)


# Each case lists the job, its input loader, the reference SQL, and the write after which its second batch fails.
FAILURE_POINTS = [
    (
        with_small_shards(versions.maintain_silver),
        load_bronze,
        "stream_silver_upsert",
        (HadoopDirectory, "write_json", 2),
    ),
    (
        with_small_shards(versions.maintain_open_backlog),
        load_bronze,
        "stream_open_backlog",
        (HadoopDirectory, "write_json", 4),
    ),
    (
        with_small_shards(versions.log_changes),
        load_bronze,
        "stream_replay_dedup",
        (AppendOnlyTable, "append", 2),
    ),
    (
        with_small_shards(closures.match_closures),
        load_bronze,
        "stream_closure_match",
        (AppendOnlyTable, "append", 2),
    ),
    (
        arrivals.count_intake,
        load_tickets,
        "stream_intake_sliding",
        (HadoopDirectory, "write_json", 2),
    ),
    (
        arrivals.track_sessions,
        load_tickets,
        "stream_address_sessions",
        (HadoopDirectory, "write_json", 2),
    ),
]


@pytest.mark.parametrize(
    ("job", "load", "sql", "stop"),
    FAILURE_POINTS,
    ids=[case[2] for case in FAILURE_POINTS],
)
def test_batch_replay_after_crash_is_idempotent(
    warehouse, awkward_data, monkeypatch, job, load, sql, stop
):
    target_class, method_name, call_number = stop
    monkeypatch.setattr(
        target_class,
        method_name,
        inject_failure_once(
            getattr(target_class, method_name), call_number, after=True
        ),
    )
    streams = replay(
        load(warehouse.spark, awkward_data), (F.month("_ingested_at") < 7).cast("int")
    )
    job(warehouse, next(streams))
    stream = next(streams)
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        job(warehouse, stream)
    expected = run_sql(awkward_data, f"{{{sql}}}")
    assert_same_rows(
        job(warehouse, stream).read().select(expected.column_names), expected
    )


def test_channel_trends_recover_from_crash_between_silver_and_gold(
    warehouse, landing, awkward_data, monkeypatch
):
    restore_files(load_table(warehouse.spark, awkward_data, "landing_lines"), landing)
    monkeypatch.setattr(
        HadoopDirectory,
        "write_json",
        inject_failure_once(HadoopDirectory.write_json, on_call=4, after=True),
    )
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        versions.maintain_channel_trends(
            warehouse, landing.line_stream(files_per_batch=3), SMALL_SHARDS
        )
    trends = versions.maintain_channel_trends(
        warehouse, landing.line_stream(files_per_batch=3), SMALL_SHARDS
    )
    assert_same_rows(trends.read(), run_sql(awkward_data, "{stream_landing_to_gold}"))


def test_batch_skips_unaffected_shards_and_logs_rows_without_id(
    spark, warehouse, caplog
):
    second_file = {"_source_file": "2"}
    bronze_df = bronze(
        spark,
        {"_source_file": "1"},
        second_file | {"unique_key": "25"},
        second_file | {"unique_key": "none"},
    )
    files = []
    for stream in replay(bronze_df, F.col("_source_file").cast("int")):
        silver = versions.maintain_silver(warehouse, stream, SMALL_SHARDS)
        files.append(
            dict(silver.read().select("complaint_id", "_metadata.file_path").collect())
        )
    assert set(files[1]) == {1, 25}
    assert files[0][1] == files[1][1]
    assert "1 rows skipped" in caplog.text


def test_backlog_group_is_deleted_when_last_ticket_is_closed_or_reassigned(
    spark, warehouse
):
    states = [
        {"agency": "A"},
        {"agency": "B"},
        {"agency": "B", "closed_date": "2026-02-04T00:00:00"},
        {"agency": "A"},
    ]
    bronze_df = bronze(
        spark,
        *(
            state | {"unique_key": "1", "_source_file": str(n)}
            for n, state in enumerate(states)
        ),
    )
    backlogs = [
        collect_rows(
            versions.maintain_open_backlog(warehouse, stream).read(),
            "agency",
            "open_count",
        )
        for stream in replay(bronze_df, F.col("_source_file").cast("int"))
    ]
    assert backlogs == [[("A", 1)], [("B", 1)], [], [("A", 1)]]


def test_late_ticket_merges_sessions_across_month_boundary(spark, warehouse):
    event_times = [
        at("2026-01-31T18:00"),
        at("2026-02-01T06:00"),
        at("2026-02-01T00:00"),
    ]
    tickets_df = tickets(
        spark,
        *(
            {"incident_address": "1 MILL LANE", "created_at": event_time}
            for event_time in event_times
        ),
    )
    sessions = [
        collect_rows(
            arrivals.track_sessions(warehouse, stream).read(),
            "first_at",
            "last_at",
            "ticket_count",
        )
        for stream in replay(tickets_df, F.col("complaint_id"))
    ]
    assert len(sessions[1]) == 2
    assert sessions[2] == [(event_times[0], event_times[0] + timedelta(hours=12), 3)]


def test_tie_breaking_on_identical_lineage_matches_batch_job(spark, warehouse):
    cities = enumerate([" b", "a", "N/A", "c"])
    bronze_df = bronze(
        spark,
        *(
            {"unique_key": key, "city": city, "bbl": str(n)}
            for n, city in cities
            for key in "12"
        ),
    )
    for stream in replay(bronze_df, F.expr("(int(bbl) + int(unique_key)) % 2")):
        silver = versions.maintain_silver(warehouse, stream)
    assert_same_rows(
        silver.read().drop(*versions.METADATA_COLUMNS), silver_rows(bronze_df)
    )


def test_window_aggregation_has_one_state_store_per_shuffle_partition(spark, warehouse):
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        windows = arrivals.count_intake(
            warehouse, next(replay(tickets(spark, {}), F.lit(0)))
        )
    state_stores = HadoopDirectory(
        spark, warehouse.checkpoint(arrivals.INTAKE_WINDOWS)
    ).entries("state/0")
    assert sum(map(str.isdigit, state_stores)) == 11
    assert collect_rows(windows.read(), "ticket_count") == [(1,)] * 4


def make_bronze_record(batch_id, key, ingest_day, **overrides):
    return {
        "bbl": str(batch_id),
        "unique_key": str(key),
        "_ingested_at": at(f"2026-02-{ingest_day}"),
        **overrides,
    }


def get_files_by_ticket(table):
    return dict(table.read().select("complaint_id", "_metadata.file_path").collect())


def test_stale_versions_rewrite_no_files_and_expiry_preserves_current_rows(
    spark, warehouse
):
    records = [make_bronze_record(0, key, 15) for key in (1, 21, 41)]
    records += [
        make_bronze_record(1, 1, 10),
        make_bronze_record(1, 21, 15),
        make_bronze_record(2, 1, 10),
        make_bronze_record(2, 41, 20, city="Ford"),
    ]
    table_dir = Path(warehouse.folder.child(versions.LIVE_SILVER).removeprefix("file:"))
    files = []
    for stream in replay(bronze(spark, *records), F.col("bbl").cast("int")):
        silver = versions.maintain_silver(warehouse, stream, SMALL_SHARDS)
        files.append(get_files_by_ticket(silver))
    assert files[0] == files[1]
    assert [key for key in files[2] if files[2][key] != files[1][key]] == [41]
    assert len(list(table_dir.iterdir())) == 2

    warehouse.expire_superseded()
    assert {f"file:{path}" for path in table_dir.rglob("*.parquet")} == set(
        files[2].values()
    )
    assert_same_rows(
        silver.read().drop(*versions.METADATA_COLUMNS),
        silver_rows(bronze(spark, *records)),
    )


def test_closure_matching_reprocesses_only_tickets_in_batch(
    spark, warehouse, monkeypatch
):
    matched_ids = []
    original_matches = closures._matches

    def spy_on_matches(events_df, within):
        matched_ids.append({key for (key,) in collect_rows(events_df, "complaint_id")})
        return original_matches(events_df, within)

    monkeypatch.setattr(closures, "_matches", spy_on_matches)
    records = [make_bronze_record(0, key, 10) for key in (1, 2, 21, 22)]
    records += [
        make_bronze_record(1, 2, 15, closed_date="2026-02-11T00:00:00"),
        make_bronze_record(1, 21, 15),
    ]
    files = [
        get_files_by_ticket(
            closures.match_closures(warehouse, stream, sharding=SMALL_SHARDS)
        )
        for stream in replay(bronze(spark, *records), F.col("bbl").cast("int"))
    ]
    assert matched_ids == [{1, 2, 21, 22}, {2, 21}]
    assert files[0][2] != files[1][2] and files[0][21] == files[1][21]


def test_alerts_are_written_exactly_once_after_mid_write_failure(
    spark, warehouse, medium_data, tmp_path
):
    failure_flag = tmp_path / "power_cut"

    @F.udf("string")
    def get_address_or_fail(address, complaint_id):
        if failure_flag.exists() and complaint_id % 3 == 0:
            raise RuntimeError("PowerCut")
        return address

    def run_job(stream):
        flaky_stream = stream.withColumn(
            "incident_address", get_address_or_fail("incident_address", "complaint_id")
        )
        return arrivals.raise_freezing_alerts(
            warehouse, flaky_stream, load_weather(spark, medium_data), REPORT_AS_OF
        )

    repartitioned_df = load_tickets(spark, medium_data).repartitionById(
        3, F.expr("int(complaint_id % 3)")
    )
    streams = replay(repartitioned_df, F.expr("complaint_id % 2"))
    run_job(next(streams))
    stream = next(streams)
    failure_flag.touch()
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        run_job(stream)
    failure_flag.unlink()
    assert_same_rows(
        run_job(stream).read(), run_sql(medium_data, "{stream_freezing_alerts}")
    )
