"""Parse, clean and deduplicate raw ticket versions into one typed row per ticket.

Every step is a DataFrame transformation. Parsing and cleaning are simple projections, so they also work
on streaming DataFrames; selecting each ticket's latest version takes one shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import (
    MAX_DURATION_SECONDS,
    centihours,
    is_duration_valid,
)
from ticketmill.functions.text import (
    PLACEHOLDERS,
    parse_id,
    normalize_whitespace,
    without_placeholder,
)
from ticketmill.functions.times import parse_timestamp
from ticketmill.operators.ordering import first_per_key
from ticketmill.schema import (
    RAW_TICKET_COLUMNS,
    TICKET_COLUMNS,
    TICKET_KEY,
    TICKET_TEXT_COLUMNS,
    TICKET_TIME_COLUMNS,
)

CLEANED_TEXT_COLUMNS = (*TICKET_TEXT_COLUMNS, "_source_file")

# Tie-breakers for versions with equal timestamps. They use raw values, since cleaning could make them equal.
TIE_BREAKERS = {"_raw_source_file": "_source_file", "_raw_key": "unique_key"}
VERSION_ORDER = ("last_updated_at", "_ingested_at", *TIE_BREAKERS)

# If a file has two different versions with the same key, these content columns break the tie, in this order.
TEXT_HASH = "_raw_text_hash"
LIFECYCLE_CONTENT_COLUMNS = ("closed_at", "created_at")
ALL_CONTENT_COLUMNS = (*LIFECYCLE_CONTENT_COLUMNS, TEXT_HASH)

_CASING = {
    "agency": F.upper,
    "borough": F.initcap,
    "intake_channel": F.initcap,
    "city": F.initcap,
}


def select_ticket_columns(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 15 ticket columns under their analytic names, still as raw strings, followed by ``keep``."""
    return bronze.selectExpr(
        *(f"{raw} AS {name}" for raw, name in zip(RAW_TICKET_COLUMNS, TICKET_COLUMNS)),
        *keep,
    )


def collapse_whitespace(
    df: DataFrame, columns: Sequence[str] = CLEANED_TEXT_COLUMNS
) -> DataFrame:
    """Trim the columns and collapse each run of whitespace to a single space."""
    return df.withColumns({name: normalize_whitespace(name) for name in columns})


def nullify_placeholders(
    df: DataFrame,
    columns: Sequence[str] = CLEANED_TEXT_COLUMNS,
    placeholders: Collection[str] = PLACEHOLDERS,
) -> DataFrame:
    """Replace placeholder values such as ``N/A`` with null."""
    return df.withColumns(
        {name: without_placeholder(name, placeholders) for name in columns}
    )


def normalize_case(df: DataFrame) -> DataFrame:
    """Convert agency codes to upper case, and boroughs, cities and intake channels to title case."""
    return df.withColumns(
        {name: convert_case(name) for name, convert_case in _CASING.items()}
    )


def parse_key_and_times(df: DataFrame) -> DataFrame:
    """Parse the ticket id and lifecycle timestamps. Unparseable values become null."""
    return df.withColumns(
        {
            TICKET_KEY: parse_id(TICKET_KEY),
            **{name: parse_timestamp(name) for name in TICKET_TIME_COLUMNS},
        }
    )


def reconcile_status(df: DataFrame) -> DataFrame:
    """Set the status to ``Closed`` if ``closed_at`` is set; otherwise default a null status to ``Open``."""
    return df.withColumn(
        "status", F.expr("IF(closed_at IS NULL, coalesce(status, 'Open'), 'Closed')")
    )


def clean_text(parsed: DataFrame) -> DataFrame:
    """Apply all text cleaning steps to versions whose timestamps are already parsed."""
    return reconcile_status(
        normalize_case(nullify_placeholders(collapse_whitespace(parsed)))
    )


def parse_versions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the id and timestamps of every raw version. Text columns and those in ``keep`` stay raw."""
    return parse_key_and_times(select_ticket_columns(bronze, keep))


def clean_versions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and clean every raw version without dropping rows. Raw columns in ``keep`` pass through unchanged."""
    return clean_text(parse_versions(bronze, keep))


def clean_versions_with_tie_breakers(bronze: DataFrame) -> DataFrame:
    """Like :func:`clean_versions`, but include the raw tie-breakers that :func:`latest_first_order` sorts by."""
    return clean_text(_parse_with_tie_breakers(bronze))


def latest_first_order(settle_by: Sequence[str] = ()) -> list[Column]:
    """Return a descending sort order by update time, ingestion time, source file and raw key, then ``settle_by``."""
    return [F.desc_nulls_last(name) for name in (*VERSION_ORDER, *settle_by)]


def get_latest_versions(
    bronze: DataFrame,
    per: Sequence[str] = (TICKET_KEY,),
    keep: Sequence[str] = (),
    settle_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row of :func:`clean_versions_with_tie_breakers` for each ``per`` group.

    Text is cleaned after deduplication, so only the retained rows are processed. The extra
    tie-breaker columns in ``settle_by`` are read and shuffled even if the caller does not use them.
    """
    return clean_text(
        first_per_key(
            _parse_with_tie_breakers(bronze, keep), per, latest_first_order(settle_by)
        )
    )


def deduplicate_versions(
    bronze: DataFrame, keep: Sequence[str] = (), settle_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest cleaned version per id. Null ids collapse into one row for the quality gate to detect."""
    return get_latest_versions(bronze, keep=keep, settle_by=settle_by).drop(
        *TIE_BREAKERS, TEXT_HASH
    )


def get_current_tickets(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest cleaned version of every ticket with a non-null id."""
    return deduplicate_versions(bronze, keep).filter(f"{TICKET_KEY} IS NOT NULL")


def flag_duration(
    tickets: DataFrame, max_seconds: int = MAX_DURATION_SECONDS
) -> DataFrame:
    """Add ``_duration_valid``. Tickets with invalid durations are flagged, not dropped, so they are still counted."""
    return tickets.withColumn("_duration_valid", is_duration_valid(max_seconds))


def add_response_hours(
    tickets: DataFrame, max_seconds: int = MAX_DURATION_SECONDS
) -> DataFrame:
    """Add ``response_time_hours`` as an exact decimal, or null if the ticket is open or its duration is invalid."""
    hours = centihours(max_seconds).cast("decimal(10,0)") * F.lit("0.01").cast(
        "decimal(2,2)"
    )
    return tickets.withColumn("response_time_hours", hours.cast("decimal(10,2)"))


def add_duration_columns(
    tickets: DataFrame, max_seconds: int = MAX_DURATION_SECONDS
) -> DataFrame:
    """Add the silver table's derived columns, ``_duration_valid`` and ``response_time_hours``."""
    return add_response_hours(flag_duration(tickets, max_seconds), max_seconds)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Build silver from bronze: one cleaned row per id with duration columns, independent of input order."""
    return add_duration_columns(
        deduplicate_versions(bronze, settle_by=ALL_CONTENT_COLUMNS)
    )


def select_audit_columns(bronze: DataFrame) -> DataFrame:
    """Return the id, ingestion time and duration flag of :func:`silver_rows` without reading the text columns."""
    latest_versions = first_per_key(
        _parse_with_tie_breakers(bronze),
        [TICKET_KEY],
        latest_first_order(LIFECYCLE_CONTENT_COLUMNS),
    )
    return flag_duration(latest_versions).select(
        TICKET_KEY, "_ingested_at", "_duration_valid"
    )


def _parse_with_tie_breakers(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    with_tie_breakers = bronze.selectExpr(
        "*", *(f"{raw} AS {name}" for name, raw in TIE_BREAKERS.items())
    )
    text_hash = F.expr(f"xxhash64({', '.join(TICKET_TEXT_COLUMNS)})")
    return parse_versions(with_tie_breakers, [*keep, *TIE_BREAKERS]).withColumn(
        TEXT_HASH, text_hash
    )
