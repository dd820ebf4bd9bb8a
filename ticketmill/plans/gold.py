"""Gold table definitions (keys and descriptions), publishing and reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.times import utc_now
from ticketmill.operators import metrics
from ticketmill.storage.catalog import TableDescription
from ticketmill.storage.tables import Table
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldTable:
    """A published aggregate table. Its descriptions should be enough for an analyst to use it."""

    name: str
    keys: tuple[str, ...]
    description: TableDescription

    def publish(
        self, warehouse: Warehouse, df: DataFrame, drop_stale: bool = False
    ) -> Table:
        """Upsert ``df`` with null-safe key matching and reapply the catalog descriptions.

        An upsert keeps stale rows whose key no longer occurs, such as the null-month row of an agency/type
        pair that has since closed a ticket. Set ``drop_stale`` to remove them by overwriting the table.
        """
        table = warehouse.table(self.name)
        df = self.description.annotate(df)
        if drop_stale:
            table.overwrite(df)
        else:
            table.upsert(df, self.keys)
        table.describe(self.description)
        log.info("published %s", table.name)
        return table


_COMPLAINT_TYPE = (
    "What the ticket is about, in the service's own spelling; null if it didn't say."
)
_RESOLUTION_METRIC_DESCRIPTIONS = {
    "closed_count": "Number of tickets with a closing time, those with an implausible duration included.",
    "median_response_time_hours": "Hours within which half of the closed tickets were resolved; null if none is timed.",
    "p90_response_hours": "Hours within which nine in ten of the closed tickets were resolved; null if none is timed.",
}

AGENCY_PERFORMANCE = GoldTable(
    "gold_agency_performance",
    ("agency", "complaint_type", "month"),
    TableDescription(
        "How fast each agency resolves each type of complaint, month by month, and what it still has open.",
        {
            "agency": "Short code of the agency that handles the ticket; null if unknown.",
            "complaint_type": _COMPLAINT_TYPE,
            "month": "First instant of the month of closing (UTC); null on a row that only reports a backlog.",
            **_RESOLUTION_METRIC_DESCRIPTIONS,
            "open_count": "The pair's tickets without a closing time. It repeats on every month, so don't add it up.",
            "median_open_age_hours": "Median age of the pair's open tickets at the time of the run, in whole hours.",
        },
    ),
)

BOROUGH_METRICS = GoldTable(
    "gold_borough_metrics",
    ("borough", "complaint_type"),
    TableDescription(
        "How fast each type of complaint is resolved in each borough over the whole period, and what is still open.",
        {
            "borough": "Where the incident happened. Tickets that name no borough are counted under null.",
            "complaint_type": _COMPLAINT_TYPE,
            **_RESOLUTION_METRIC_DESCRIPTIONS,
            "open_count": "Number of tickets without a closing time, whatever their status says.",
            "median_open_age_hours": "Median age of the open tickets at the time of the run, in whole hours.",
        },
    ),
)

CHANNEL_TRENDS = GoldTable(
    "gold_channel_trends",
    ("intake_channel", "month"),
    TableDescription(
        "How residents file their tickets, month by month.",
        {
            "intake_channel": "The way the ticket came in, such as 'Phone' or 'Online'; null if unknown.",
            "month": "First instant of the month of filing (UTC); null if the creation time is unreadable.",
            "complaint_count": "Number of tickets, open or closed.",
        },
    ),
)

WEATHER_DATE = GoldTable(
    "gold_weather_date",
    ("date",),
    TableDescription(
        "Each day's temperatures next to its number of heating complaints, days without any included.",
        {
            "date": "A day for which the weather table has a row.",
            "temperature_2m_max": "The day's highest air temperature, in degrees Celsius.",
            "temperature_2m_min": "The day's lowest air temperature, in degrees Celsius.",
            "temperature_2m_mean": "The day's average air temperature, in degrees Celsius.",
            "complaint_count": "Number of tickets about lost heat or hot water that were filed on the day.",
        },
    ),
)

_DICTIONARY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "column_no": pa.int32(),
        "table_comment": pa.string(),
        "column_comment": pa.string(),
    }
)


def build_data_dictionary(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per column of the given tables, with the table and column comments from the catalog."""
    catalog, entries = warehouse.spark.catalog, []
    for name in table_names:
        table = warehouse.table(name)
        fields = table.read().schema.fields
        table_comment = catalog.getTable(table.name).description
        for position, field in enumerate(fields, start=1):
            entry = (
                name,
                field.name,
                position,
                table_comment,
                field.metadata.get("comment"),
            )
            entries.append(dict(zip(_DICTIONARY_SCHEMA.names, entry)))
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(entries, _DICTIONARY_SCHEMA)
    )


def reconcile_gold(warehouse: Warehouse, tickets: DataFrame) -> DataFrame:
    """Compare every count in the stored gold tables, by key, with the count recomputed from ``tickets``.

    Returns one row per table and metric, with its published and expected totals. ``stale_rows`` have a key
    that no longer occurs, ``missing_rows`` were never published, and ``differing_rows`` have a different value
    or are duplicated. A metric is ``balanced`` only if all three are zero, so errors cannot cancel out.
    """
    dates = warehouse.table(WEATHER_DATE.name).read().select("date")
    expected = (
        (AGENCY_PERFORMANCE, metrics.agency_performance(tickets, utc_now())),
        (BOROUGH_METRICS, metrics.borough_metrics(tickets, utc_now())),
        (CHANNEL_TRENDS, metrics.channel_trends(tickets)),
        (WEATHER_DATE, metrics.add_daily_volume(dates, tickets)),
    )
    comparisons = (
        _compare_counts(table, warehouse.table(table.name).read(), df)
        for table, df in expected
    )
    return reduce(DataFrame.union, comparisons)


def _compare_counts(
    table: GoldTable, published: DataFrame, expected: DataFrame
) -> DataFrame:
    count_columns = [name for name in expected.columns if name.endswith("_count")]
    sides = (
        df.select(*table.keys, F.struct(*count_columns).alias(side))
        for side, df in (("published", published), ("expected", expected))
    )
    counts_by_key = (
        DataFrame.unionByName(*sides, allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(
            F.max("published").alias("published"),
            F.max("expected").alias("expected"),
            F.count("*").alias("rows"),
        )
    )

    def compare_metric(metric: str) -> Column:
        published_count = F.col("published")[metric]
        expected_count = F.col("expected")[metric]
        is_matched = F.col("published").isNotNull() & F.col("expected").isNotNull()
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(metric).alias("figure"),
            F.zeroifnull(F.sum(published_count)).alias("published_total"),
            F.zeroifnull(F.sum(expected_count)).alias("expected_total"),
            F.count_if(F.col("expected").isNull()).alias("stale_rows"),
            F.count_if(F.col("published").isNull()).alias("missing_rows"),
            F.count_if(
                is_matched
                & (~published_count.eqNullSafe(expected_count) | (F.col("rows") > 2))
            ).alias("differing_rows"),
        )

    comparisons = counts_by_key.agg(
        F.array(*map(compare_metric, count_columns)).alias("balances")
    ).select(F.inline("balances"))
    return comparisons.withColumn(
        "balanced", F.expr("stale_rows + missing_rows + differing_rows = 0")
    )
