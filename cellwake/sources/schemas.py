"""Explicit schemas for the input tables. Schema inference is never used."""

_RING_TYPE = "ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>"

RECORD_SCHEMA = (
    "record_id BIGINT, user_id BIGINT, ts TIMESTAMP, cell_id BIGINT, event_type STRING"
)
RECORD_COLUMNS = ("record_id", "user_id", "ts", "cell_id", "event_type")

SIGNALS_SCHEMA = f"{RECORD_SCHEMA}, received_ts TIMESTAMP"

EVENT_TYPES = ("periodic", "handover", "data", "call", "sms", "attach", "detach")

TABLE_SCHEMAS = {
    "signals": SIGNALS_SCHEMA,
    "signal_lines": "line_id BIGINT, file_name STRING, fmt STRING, raw_line STRING",
    "subscribers": (
        "user_id BIGINT, device_class STRING, age_band STRING, home_region STRING, "
        "opted_out_ts TIMESTAMP"
    ),
    "travel_diaries": (
        "entry_id BIGINT, user_id BIGINT, start_ts TIMESTAMP, end_ts TIMESTAMP, "
        "travel_mode STRING, activity STRING, remark STRING"
    ),
    "gps_fixes": (
        "fix_id BIGINT, user_id BIGINT, ts TIMESTAMP, lon DOUBLE, lat DOUBLE, accuracy_m DOUBLE"
    ),
    "cells": "cell_id BIGINT, lon DOUBLE, lat DOUBLE, zone_id BIGINT",
    "cell_changes": (
        "change_id BIGINT, cell_id BIGINT, effective_ts TIMESTAMP, retired BOOLEAN, "
        "lon DOUBLE, lat DOUBLE, zone_id BIGINT"
    ),
    "zones": (
        "zone_id BIGINT, zone_name STRING, district STRING, population BIGINT, jobs BIGINT, "
        f"area_km2 DOUBLE, boundary {_RING_TYPE}"
    ),
    "venues": f"venue_id BIGINT, venue_name STRING, kind STRING, outline {_RING_TYPE}",
    "road_nodes": "node_id BIGINT, lon DOUBLE, lat DOUBLE",
    "road_links": "link_id BIGINT, from_node BIGINT, to_node BIGINT, length_m INT, speed_kmh INT",
    "driven_links": (
        "pass_id BIGINT, user_id BIGINT, link_id BIGINT, enter_ts TIMESTAMP, exit_ts TIMESTAMP"
    ),
    "cell_antennas": "cell_id BIGINT, azimuth_deg INT, beam_deg INT, range_m INT",
}
