"""SQL kept beside the reports it restates, for cross-checking in DuckDB.

Each ``<report>.sql`` file is a query over views named after the landed
tables; it may use the shared definitions in ``curated_views.sql`` (the
curated orders and status and the ping sets), which are prepended as CTEs.
"""

from importlib import resources

CHECKED_REPORTS = [
    "curated_orders",
    "curated_status_events",
    "order_status_summary",
    "daily_order_value",
    "customer_order_summary",
    "order_lifecycle",
    "orders_without_events",
    "top_items_by_value",
    "handover_orders",
    "courier_performance",
    "invalid_gps_report",
    "courier_latest_position",
    "orphan_status_events",
    "courier_sessions",
    "ping_gaps",
    "courier_distance_per_day",
    "asof_courier_status",
    "delivery_locations",
    "late_arrival_report",
    "warehouse_stock_summary",
    "merge_order_snapshots",
    "order_snapshot_changes",
    "merge_inventory_snapshots",
    "inventory_stock_history",
    "incremental_status_merge",
    "curated_inventory",
    "latest_snapshot_file",
    "unparsed_time_report",
    "order_funnel",
    "status_sequence_violations",
    "open_orders_without_tracking",
    "courier_daily_activity",
    "pings_per_cell_hour",
    "courier_minute_positions",
    "cancellation_rate_by_day",
    "item_demand_vs_stock",
    "top_couriers_by_deliveries",
    "landed_file_summary",
    "delivery_time_by_hour",
    "speed_outlier_hops",
    "duplicate_message_report",
    "delivery_grid_heatmap",
    "category_sales",
    "courier_handover_groups",
    "stock_reconciliation",
    "delivery_trips",
    "compact_landed_events",
    "allocate_stock",
    "courier_workload",
    "delivery_facts",
]

# Query names whose reference SQL file is named for what it computes.
QUERY_FOR_REPORT = {
    "curated_orders": "curate_orders",
    "curated_status_events": "curate_status_events",
    "curated_inventory": "curate_inventory",
}


def _text(name: str) -> str:
    return resources.files("parcelflow.plans").joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The report's SQL with the shared definitions available as CTEs."""
    body = _text(name)
    shared = _text("curated_views")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"
