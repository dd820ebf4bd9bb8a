"""Data skew tests on synthetic tables where one address, timestamp or ticket accounts for a third of the rows.

A self-join on the hot key would produce billions of pairs, so these tests would not finish.
"""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, bronze, collect_rows, settings
from ticketmill.reports.history import build_version_history
from ticketmill.reports.recurrence import incident_clusters, find_repeats_after_closure

HOT_KEY_ROWS = 60_000


@pytest.fixture
def filings(spark):
    """Yield tickets created one second apart. The first third share an address; the rest have unique addresses."""
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(3 * HOT_KEY_ROWS).selectExpr(
            "id AS complaint_id",
            f"IF(id < {HOT_KEY_ROWS}, '1 MILL LANE', id || ' LONG ROAD') AS incident_address",
            "'Noise' AS complaint_type",
            "'HQB' AS agency",
            "timestamp_seconds(1770000000 + id) AS created_at",
        )


def to_bronze(filings, **overrides):
    defaults = {
        "unique_key": "string(complaint_id)",
        "created_date": "replace(string(created_at), ' ', 'T')",
        "_ingested_at": "TIMESTAMP '2026-03-01'",
        "_source_file": "string(complaint_id)",
    }
    df = filings.withColumns(
        {name: F.expr(sql) for name, sql in (defaults | overrides).items()}
    )
    return bronze(df.sparkSession).unionByName(
        df.drop("complaint_id", "created_at"), allowMissingColumns=True
    )


def test_repeats_at_hot_address_link_to_previous_ticket(filings):
    repeats = find_repeats_after_closure(
        filings.withColumn("closed_at", F.col("created_at"))
    )
    assert collect_rows(
        repeats.groupBy(F.expr("complaint_id - previous_id")).count()
    ) == [(1, HOT_KEY_ROWS - 1)]


def test_tickets_with_same_address_and_timestamp_form_one_incident(filings):
    incidents = incident_clusters(
        to_bronze(filings, created_date="'2026-02-03T09:00:00'")
    )
    sizes = incidents.groupBy("incident_size").agg(F.count("*"), F.min("incident_id"))
    assert collect_rows(sizes) == [
        (1, 2 * HOT_KEY_ROWS, HOT_KEY_ROWS),
        (HOT_KEY_ROWS, HOT_KEY_ROWS, 0),
    ]


def test_repeatedly_fetched_ticket_has_one_history_version(filings):
    history = build_version_history(
        to_bronze(
            filings,
            unique_key=f"string(IF(complaint_id < {HOT_KEY_ROWS}, 0, complaint_id))",
        )
    )
    assert collect_rows(history.groupBy("version_no").count()) == [
        (1, 2 * HOT_KEY_ROWS + 1)
    ]
