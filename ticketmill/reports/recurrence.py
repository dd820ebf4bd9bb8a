"""Reports on related tickets: repeat complaints after closure, and multiple reports of one incident.

Tickets can be heavily skewed toward a single address, so both reports avoid pairwise self-joins.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.times import time_bucket_index
from ticketmill.operators.bursts import assign_burst_numbers, tickets_to_spans
from ticketmill.operators.cleaning import get_current_tickets
from ticketmill.operators.components import connected_components
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.ordering import as_of_join
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.scratch import materialize


def find_repeats_after_closure(
    tickets: DataFrame, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return tickets created soon after a closure of the same type and address, matched to the latest such closure."""
    join_keys = ["incident_address", "complaint_type"]
    valid_tickets = tickets.dropna(subset=[*join_keys, "created_at"])
    created = F.col("created_at")
    closed = F.col("closed_at")

    # The previous ticket must be strictly older, so shift zero-duration closures forward by one microsecond.
    closures = valid_tickets.filter(closed >= created).select(
        *join_keys,
        F.greatest(closed, created + F.lit(timedelta(microseconds=1))).alias(
            "created_at"
        ),
        F.struct("closed_at", TICKET_KEY, "agency").alias("match"),
    )
    filings = valid_tickets.select(TICKET_KEY, *join_keys, "created_at")
    return (
        as_of_join(filings, closures, join_keys, "created_at", TICKET_KEY)
        .filter(created <= F.col("match.closed_at") + F.lit(within))
        .select(
            *filings.columns,
            F.col(f"match.{TICKET_KEY}").alias("previous_id"),
            F.col("match.closed_at").alias("previous_closed_at"),
            F.col("match.agency").alias("previous_agency"),
        )
    )


def incident_clusters(
    bronze: DataFrame, gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Cluster tickets into incidents and label each ticket with its cluster's minimum id and size.

    Tickets of the same type are linked if they are at most ``gap`` apart and share an address or a tax lot.
    Linked tickets at one location form a burst, so each ticket only needs an edge between the minimum ids of
    its address burst and its lot burst. Connected components then runs on this much smaller graph.
    """
    tax_lot = F.when(F.col("bbl").rlike(r"\A\d+\z"), F.col("bbl"))
    tickets = materialize(
        get_current_tickets(bronze, keep=["bbl"]).select(
            TICKET_KEY,
            "complaint_type",
            "created_at",
            F.array("incident_address", tax_lot).alias("places"),
        ),
        "tickets",
    )
    burst_keys = ["complaint_type", "place_kind", "place"]
    locations = tickets.select(
        "*", F.posexplode("places").alias("place_kind", "place")
    ).drop("places")

    # Most bursts contain a single ticket and contribute no edges.
    burst_window = Window.partitionBy(*burst_keys, "burst_no")
    buckets = assign_burst_numbers(
        tickets_to_spans(locations, burst_keys), burst_keys, gap
    ).select(
        *burst_keys,
        "slot",
        F.min("min_id").over(burst_window).alias("leader"),
        F.sum("ticket_count").over(burst_window).alias("size"),
    )
    leaders = materialize(buckets.filter("size > 1").drop("size"), "slots")
    with_leaders = join_lookup(
        locations.withColumn("slot", time_bucket_index("created_at", gap)),
        leaders,
        [*burst_keys, "slot"],
        TICKET_KEY,
    )
    edges = materialize(
        with_leaders.groupBy(TICKET_KEY).agg(
            F.least(F.min("leader"), TICKET_KEY).alias("node"),
            F.max("leader").alias("other"),
        ),
        "ties",
    )

    components = connected_components(edges.select("node", "other"))
    members = join_lookup(edges, components, ["node"], TICKET_KEY).select(
        TICKET_KEY, F.coalesce("component", "node").alias("incident_id")
    )
    sizes = (
        members.groupBy("incident_id")
        .agg(F.count("*").alias("incident_size"))
        .filter("incident_size > 1")
    )
    return join_lookup(
        members, materialize(sizes, "sizes"), ["incident_id"], TICKET_KEY
    ).fillna({"incident_size": 1})
