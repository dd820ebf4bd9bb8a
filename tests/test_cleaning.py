"""Tests for cleaning, type casting and deduplication. The corrupted values are synthetic."""

from tests.support import (
    CREATED_AT,
    at,
    bronze,
    closed_after,
    collect_rows,
    tickets,
    collect_column,
)
from ticketmill.functions.lifecycle import MAX_DURATION_SECONDS
from ticketmill.operators import cleaning
from ticketmill.schema import TICKET_COLUMNS


def clean_field_values(spark, field, column, values):
    return collect_column(
        cleaning.clean_versions(bronze(spark, *({field: value} for value in values))),
        column,
    )


def test_select_ticket_columns_renames_without_changing_values(spark):
    selected_df = cleaning.select_ticket_columns(
        bronze(spark, {"descriptor": " COLD ", "street_name": "MILL LANE"})
    )
    assert tuple(selected_df.columns) == TICKET_COLUMNS
    assert collect_rows(selected_df, "complaint_id", "description") == [("1", " COLD ")]


def test_whitespace_is_trimmed_before_collapsing(spark):
    cases = {
        "  TAPS   run cold ": "TAPS run cold",
        "a\t\r\nb": "a b",
        "\tN/A\n": " N/A ",
        "a\xa0\xa0b": "a\xa0\xa0b",
    }
    assert clean_field_values(spark, "descriptor", "description", cases) == list(
        cases.values()
    )


def test_placeholders_are_nullified_only_on_full_match(spark):
    values = ["", "   ", "n/A", " UNSPECIFIED ", "Unknown", None, "unknown smell"]
    assert clean_field_values(spark, "descriptor", "description", values) == [
        None
    ] * 6 + ["unknown smell"]


def test_placeholders_are_configurable(spark):
    df = tickets(spark, {"city": "Don't \\ know"}, {"city": "N/A"})
    assert collect_column(
        cleaning.nullify_placeholders(df, ["city"], ["don't \\ know"]), "city"
    ) == [None, "N/A"]
    assert collect_column(cleaning.nullify_placeholders(df, ["city"], []), "city") == [
        "Don't \\ know",
        "N/A",
    ]


def test_casing_differs_by_column(spark):
    text = "o'nell-on-SEA éast"
    fields = dict.fromkeys(
        ["agency", "borough", "city", "open_data_channel_type", "complaint_type"], text
    )
    result = cleaning.clean_versions(bronze(spark, fields))
    assert collect_rows(result, "agency", "complaint_type") == [
        ("O'NELL-ON-SEA ÉAST", text)
    ]
    assert collect_rows(result, "borough", "city", "intake_channel") == [
        ("O'nell-on-sea Éast",) * 3
    ]


def test_invalid_or_incomplete_timestamps_become_null(spark):
    valid = [
        "2026-02-03T04:05:06",
        "2026-02-03T04:05:06.25",
        "2026-02-03T04:05:06.1234567",
    ]
    invalid = [
        "soon",
        "2026",
        "2026-02-03",
        "2026-02-30T00:00:00",
        "2026-02-03T04:05:06Z",
        "0000-01-01T00:00:00",
    ]
    assert clean_field_values(spark, "closed_date", "closed_at", valid + invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


def test_keys_must_be_64_bit_integers(spark):
    keys = [" 7 ", "\t8\n", "+009", "-1", "1.0", "1 2", "x", "9223372036854775808"]
    assert clean_field_values(spark, "unique_key", "complaint_id", keys) == [
        None
    ] * 4 + [-1, 7, 8, 9]


def test_closed_date_overrides_status(spark):
    closed = {"closed_date": "2026-02-04T00:00:00"}
    bronze_df = bronze(
        spark,
        closed,
        {},
        closed | {"status": "Pending"},
        {"status": "Pending"},
        {"status": "Closed"},
    )
    assert collect_column(cleaning.clean_versions(bronze_df), "status") == [
        "Closed",
        "Open",
        "Closed",
        "Pending",
        "Closed",
    ]


def test_deduplication_applies_tiebreakers_in_order(spark):
    updated_field = "resolution_action_updated_date"
    version_pairs = [
        (
            {updated_field: "2026-02-05T00:00:00"},
            {updated_field: "2026-02-04T00:00:00", "_ingested_at": at("2026-12-01")},
        ),
        (
            {updated_field: "1999-01-01T00:00:00"},
            {updated_field: "soon", "_ingested_at": at("2026-12-01")},
        ),
        (
            {"_ingested_at": at("2026-12-01"), "_source_file": "a"},
            {"_source_file": "b"},
        ),
        ({"_source_file": "a"}, {"_source_file": " b"}),
        ({}, {"unique_key": " 4"}),
    ]
    versions = [
        {"unique_key": str(key), "descriptor": outcome} | version
        for key, pair in enumerate(version_pairs)
        for outcome, version in zip(("wins", "loses"), pair)
    ]
    for ordered in (versions, versions[::-1]):
        assert collect_column(
            cleaning.deduplicate_versions(bronze(spark, *ordered)), "description"
        ) == ["wins"] * len(version_pairs)


def test_deduplication_breaks_lineage_ties_by_content(spark):
    versions = [{"unique_key": "1", "descriptor": text} for text in "acb"]
    for ordered in (versions, versions[::-1]):
        assert collect_column(
            cleaning.silver_rows(bronze(spark, *ordered)), "description"
        ) == ["c"]


def test_null_ids_deduplicate_to_one_row(spark):
    bronze_df = bronze(
        spark, {"unique_key": "x"}, {"unique_key": ""}, {"unique_key": "5"}
    )
    assert collect_column(cleaning.deduplicate_versions(bronze_df), "complaint_id") == [
        None,
        5,
    ]
    assert collect_column(cleaning.get_current_tickets(bronze_df), "complaint_id") == [
        5
    ]


def test_durations_are_validated_at_second_precision_and_rounded_half_up(spark):
    durations = [-1, 0, 17, 18, 5652, MAX_DURATION_SECONDS, MAX_DURATION_SECONDS + 1]
    rows = [
        *(closed_after(seconds=seconds) for seconds in durations),
        {},
        {"created_at": None, "closed_at": CREATED_AT},
    ]
    result = cleaning.add_duration_columns(tickets(spark, *rows))
    assert collect_column(result, "_duration_valid") == [
        False,
        True,
        True,
        True,
        True,
        True,
        False,
        True,
        True,
    ]
    assert collect_column(result, "response_time_hours") == [
        None,
        0,
        0,
        0.01,
        1.57,
        43830,
        None,
        None,
        None,
    ]
    assert dict(result.dtypes)["response_time_hours"] == "decimal(10,2)"


def test_max_duration_is_configurable(spark):
    result = cleaning.add_duration_columns(
        tickets(spark, closed_after(hours=1), closed_after(hours=2)), 3600
    )
    assert collect_column(result, "response_time_hours") == [1, None]
