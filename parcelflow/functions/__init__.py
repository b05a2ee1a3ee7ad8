"""Column expressions shared by the batch and streaming jobs."""

from parcelflow.functions.geo import grid_cell, haversine_km, valid_coordinates
from parcelflow.functions.money import order_value
from parcelflow.functions.status import (
    EVENT_STAGE_ORDER,
    canonical_event_status,
    canonical_order_status,
    event_stage_rank,
)
from parcelflow.functions.text import normalize_token, title_case
from parcelflow.functions.times import (
    file_stamp,
    parse_event_time,
    parse_iso_timestamp,
    parse_last_update,
    reformat_last_update,
)

__all__ = [
    "EVENT_STAGE_ORDER",
    "canonical_event_status",
    "canonical_order_status",
    "event_stage_rank",
    "file_stamp",
    "grid_cell",
    "haversine_km",
    "normalize_token",
    "order_value",
    "parse_event_time",
    "parse_iso_timestamp",
    "parse_last_update",
    "reformat_last_update",
    "title_case",
    "valid_coordinates",
]
