"""Schemas and column names for the raw, ticket and weather tables."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# The 44 fields of a ticket service record, in alphabetical order.
SERVICE_FIELDS = tuple("""
    address_type agency agency_name bbl borough bridge_highway_direction bridge_highway_name
    bridge_highway_segment city closed_date community_board complaint_type council_district
    created_date cross_street_1 cross_street_2 descriptor descriptor_2 due_date facility_type
    incident_address incident_zip intersection_street_1 intersection_street_2 landmark latitude
    location location_type longitude open_data_channel_type park_borough park_facility_name
    police_precinct resolution_action_updated_date resolution_description road_ramp status
    street_name taxi_company_borough taxi_pick_up_location unique_key vehicle_type
    x_coordinate_state_plane y_coordinate_state_plane
    """.split())

# Raw fields are kept as strings so that malformed values cannot fail a load. The silver job casts them.
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in SERVICE_FIELDS])

BRONZE_SCHEMA = StructType(
    [
        *RAW_SCHEMA.fields,
        StructField("_ingested_at", TimestampType()),
        StructField("_source_file", StringType()),
    ]
)

TICKET_KEY = "complaint_id"
TICKET_TIME_COLUMNS = ("created_at", "closed_at", "last_updated_at")
TICKET_TEXT_COLUMNS = (
    "agency",
    "agency_name",
    "complaint_type",
    "description",
    "borough",
    "status",
    "intake_channel",
    "incident_address",
    "city",
)
LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
TICKET_COLUMNS = (
    TICKET_KEY,
    *TICKET_TIME_COLUMNS,
    *TICKET_TEXT_COLUMNS,
    *LINEAGE_COLUMNS,
)

# Maps each renamed ticket column to its source field in the service.
COLUMN_TO_SERVICE_FIELD = {
    "complaint_id": "unique_key",
    "created_at": "created_date",
    "closed_at": "closed_date",
    "last_updated_at": "resolution_action_updated_date",
    "description": "descriptor",
    "intake_channel": "open_data_channel_type",
}

# The bronze columns needed to build a ticket.
RAW_TICKET_COLUMNS = tuple(
    COLUMN_TO_SERVICE_FIELD.get(name, name) for name in TICKET_COLUMNS
)

# The complaint type for heat or hot water outages, exactly as the service spells it.
HEATING = "HEAT/HOT WATER"

# The weather archive's daily air temperatures, in degrees Celsius.
TEMPERATURE_COLUMNS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
)
