"""Merging snapshot files into current tables, change capture and stock history.

An upsert keeps, per key, the row of the newest stamped file (ties by file
name) and the oldest file seen. That rule is commutative, associative and
idempotent, so merging pending snapshots together gives the same table as
merging them one by one in stamp order, and re-merging a snapshot changes
nothing. Merged state is stored as numbered versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.status import canonical_event_status, canonical_order_status
from parcelflow.functions.text import title_case
from parcelflow.functions.times import file_stamp, parse_event_time, parse_iso_timestamp, reformat_last_update
from parcelflow.layout import Layout
from parcelflow.operators.dedupe import first_per_key
from parcelflow.operators.joins import keep_known
from parcelflow.plans.curation import ORDER_TIEBREAK, curated_orders_frame
from parcelflow.session import prepare_session
from parcelflow.sinks.versioned import read_current, write_next
from parcelflow.sources import landed

ORDER_RAW_COLUMNS = ["order_id", "customer_id", "item_id", "quantity", "price", "status", "order_ts"]
INVENTORY_COLUMNS = ["item_id", "name", "category", "warehouse", "stock_level", "last_update"]


def _file_rank(stamp: str = "stamp", name: str = "source_file") -> F.Column:
    """Orderable key: newer stamp is greater, then greater name."""
    return F.struct(F.col(stamp).alias("s"), F.col(name).alias("f"))


# --- orders ----------------------------------------------------------------------


def order_representatives(raw: DataFrame) -> DataFrame:
    """One row per (stamped file, non-NULL order_id), chosen as curation chooses."""
    stamped = raw.withColumn("stamp", file_stamp("source_file")).where(
        F.col("stamp").isNotNull() & F.col("order_id").isNotNull()
    )
    parsed = stamped.withColumn("parsed_ts", parse_iso_timestamp("order_ts"))
    ordering = [F.col("parsed_ts").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ORDER_TIEBREAK]
    return first_per_key(parsed, ["source_file", "order_id"], ordering)


def _order_state_rows(reps: DataFrame) -> DataFrame:
    return reps.select(
        "order_id",
        F.struct(*ORDER_RAW_COLUMNS, "parsed_ts", "source_file", "stamp").alias("latest"),
        F.struct(F.col("stamp").alias("s"), F.col("source_file").alias("f")).alias("first"),
    )


def merge_order_state(state: DataFrame | None, reps: DataFrame) -> DataFrame:
    """Upsert representatives into the merged state (order_id, latest, first)."""
    rows = _order_state_rows(reps)
    if state is not None:
        rows = state.select("order_id", "latest", "first").unionByName(rows)
    return rows.groupBy("order_id").agg(
        F.max_by("latest", F.struct(F.col("latest.stamp"), F.col("latest.source_file"))).alias("latest"),
        F.min("first").alias("first"),
    )


def present_orders(state: DataFrame, newest_file: str | None) -> DataFrame:
    latest = F.col("latest")
    return state.select(
        "order_id",
        latest["customer_id"].alias("customer_id"),
        latest["item_id"].alias("item_id"),
        latest["quantity"].alias("quantity"),
        latest["price"].alias("price"),
        canonical_order_status(latest["status"]).alias("status"),
        latest["parsed_ts"].alias("order_ts"),
        F.col("first.f").alias("first_seen_file"),
        latest["source_file"].alias("last_seen_file"),
        (latest["source_file"] == F.lit(newest_file)).alias("in_latest"),
    )


def _newest_stamped_file(files: DataFrame) -> str | None:
    row = (
        files.where(F.col("stamp").isNotNull())
        .orderBy(F.col("stamp").desc(), F.col("source_file").desc())
        .limit(1)
        .collect()
    )
    return row[0]["source_file"] if row else None


def _pending_files(spark: SparkSession, layout: Layout, name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(stamped files of ``raw``, files already merged or None)."""
    files = landed.stamped_files(raw)
    merged = read_current(spark, layout.state(f"{name}_files"))
    return files, merged


def _merge_job(spark, layout, name, raw, to_reps, merge_state):
    files, merged = _pending_files(spark, layout, name, raw)
    pending = files.where(F.col("stamp").isNotNull())
    if merged is not None:
        pending = pending.join(merged.select("source_file"), "source_file", "left_anti")
    state = read_current(spark, layout.state(name))
    if pending.limit(1).count() > 0:
        new_rows = raw.join(pending.select("source_file"), "source_file", "left_semi")
        state = merge_state(state, to_reps(new_rows))
        write_next(state, layout.state(name))
        all_files = pending.select("source_file", "stamp")
        if merged is not None:
            all_files = merged.select("source_file", "stamp").unionByName(all_files)
        write_next(all_files.distinct(), layout.state(f"{name}_files"))
        state = read_current(spark, layout.state(name))
    merged = read_current(spark, layout.state(f"{name}_files"))
    return state, _newest_stamped_file(merged) if merged is not None else None


def run_merge_order_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every stamped orders snapshot not merged before; return the current table."""
    layout = Layout.for_tables(spark, tables_dir)
    raw = landed.read_landed(spark, tables_dir, landed.ORDERS)
    state, newest = _merge_job(spark, layout, "orders_merged", raw, order_representatives, merge_order_state)
    if state is None:
        return present_orders(merge_order_state(None, order_representatives(raw.limit(0))), None)
    return present_orders(state, newest)



def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Inserted, updated and deleted orders between consecutive stamped snapshots."""
    reps = order_representatives(raw).select(*ORDER_RAW_COLUMNS, "source_file")
    files = landed.stamped_files(raw).where(F.col("stamp").isNotNull())
    seq = Window.orderBy("stamp", "source_file")
    chain = files.select(
        F.col("source_file").alias("to_file"), F.lag("source_file").over(seq).alias("from_file")
    )
    new = reps.withColumnRenamed("source_file", "to_file")
    old = reps.withColumnRenamed("source_file", "from_file").join(chain, "from_file")
    old_cols = [F.col(f"o.{c}") for c in ORDER_RAW_COLUMNS]
    new_cols = [F.col(f"n.{c}") for c in ORDER_RAW_COLUMNS]
    joined = (
        new.join(chain, "to_file")
        .alias("n")
        .join(old.alias("o"), (F.col("n.to_file") == F.col("o.to_file")) & (F.col("n.order_id") == F.col("o.order_id")), "full")
    )
    same = F.lit(True)
    for o, n in zip(old_cols, new_cols):
        same = same & o.eqNullSafe(n)
    change = (
        F.when(F.col("o.order_id").isNull(), F.lit("insert"))
        .when(F.col("n.order_id").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return joined.select(
        F.coalesce("n.from_file", "o.from_file").alias("from_file"),
        F.coalesce("n.to_file", "o.to_file").alias("to_file"),
        F.coalesce("n.order_id", "o.order_id").alias("order_id"),
        change.alias("change"),
        F.col("o.status").alias("old_status"),
        F.col("n.status").alias("new_status"),
    ).where(F.col("change").isNotNull())


def order_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change data capture between consecutive orders snapshots."""
    prepare_session(spark)
    return snapshot_changes(landed.read_landed(spark, tables_dir, landed.ORDERS))


# --- inventory -------------------------------------------------------------------


def item_representatives(raw: DataFrame) -> DataFrame:
    """One document per (stamped file, non-NULL item_id): the smallest ``_id``."""
    stamped = raw.withColumn("stamp", file_stamp("source_file")).where(
        F.col("stamp").isNotNull() & F.col("item_id").isNotNull()
    )
    return first_per_key(stamped, ["source_file", "item_id"], [F.col("_id").asc_nulls_last()])


def merge_item_state(state: DataFrame | None, reps: DataFrame) -> DataFrame:
    rows = reps.select("item_id", F.struct(*INVENTORY_COLUMNS, "source_file", "stamp").alias("latest"))
    if state is not None:
        rows = state.select("item_id", "latest").unionByName(rows)
    return rows.groupBy("item_id").agg(
        F.max_by("latest", F.struct(F.col("latest.stamp"), F.col("latest.source_file"))).alias("latest")
    )


def present_items(state: DataFrame, newest_file: str | None) -> DataFrame:
    latest = F.col("latest")
    stock = F.coalesce(latest["stock_level"], F.lit(0))
    return state.select(
        "item_id",
        title_case(latest["name"]).alias("name"),
        title_case(latest["category"]).alias("category"),
        latest["warehouse"].alias("warehouse"),
        stock.cast("int").alias("stock_level"),
        (stock == 0).alias("stock_alert_flag"),
        reformat_last_update(latest["last_update"]).alias("last_update"),
        latest["source_file"].alias("last_seen_file"),
        (latest["source_file"] == F.lit(newest_file)).alias("active"),
    )


def run_merge_inventory_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every stamped inventory export not merged before; return the item table."""
    layout = Layout.for_tables(spark, tables_dir)
    raw = landed.read_landed(spark, tables_dir, landed.INVENTORY)
    state, newest = _merge_job(spark, layout, "items_merged", raw, item_representatives, merge_item_state)
    if state is None:
        return present_items(merge_item_state(None, item_representatives(raw.limit(0))), None)
    return present_items(state, newest)


def merged_inventory_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged item table computed in one pass, without stored state."""
    prepare_session(spark)
    raw = landed.read_landed(spark, tables_dir, landed.INVENTORY)
    newest = _newest_stamped_file(landed.stamped_files(raw))
    return present_items(merge_item_state(None, item_representatives(raw)), newest)


def stock_history(raw: DataFrame) -> DataFrame:
    """Periods of unchanged stock per item across consecutive stamped exports."""
    reps = item_representatives(raw).select(
        "item_id", "source_file", F.coalesce("stock_level", F.lit(0)).cast("int").alias("stock_level")
    )
    files = landed.stamped_files(raw).where(F.col("stamp").isNotNull())
    numbered = files.withColumn("e", F.row_number().over(Window.orderBy("stamp", "source_file")))
    rows = reps.join(numbered.select("source_file", "e"), "source_file")
    w = Window.partitionBy("item_id").orderBy("e")
    starts = (F.lag("e").over(w).isNull()) | (F.lag("e").over(w) != F.col("e") - 1) | (
        F.lag("stock_level").over(w) != F.col("stock_level")
    )
    versions = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = versions.groupBy("item_id", "_version").agg(
        F.min("e").alias("e_first"), F.max("e").alias("e_last"), F.first("stock_level").alias("stock_level")
    )
    stamps = numbered.select("e", "stamp")
    return (
        runs.join(stamps.withColumnRenamed("e", "e_first").withColumnRenamed("stamp", "valid_from"), "e_first")
        .join(
            stamps.select((F.col("e") - 1).alias("e_last"), F.col("stamp").alias("valid_to")),
            "e_last",
            "left",
        )
        .select("item_id", "valid_from", "valid_to", "stock_level")
    )


def inventory_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of each item's stock level."""
    prepare_session(spark)
    return stock_history(landed.read_landed(spark, tables_dir, landed.INVENTORY))


# --- status ------------------------------------------------------------------------

EVENT_KEY = ["order_id", "courier_id", "raw_status", "raw_ts"]


def status_event_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "courier_id",
        F.col("status").alias("raw_status"),
        F.col("ts").alias("raw_ts"),
        F.struct(
            file_stamp("source_file").isNull().alias("unstamped"),
            file_stamp("source_file").alias("stamp"),
            F.col("source_file").alias("name"),
        ).alias("first"),
    )


def merge_status_state(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert landed events: one row per event identity, earliest file kept."""
    if state is not None:
        rows = state.select(*EVENT_KEY, "first").unionByName(rows.select(*EVENT_KEY, "first"))
    return rows.groupBy(*EVENT_KEY).agg(F.min("first").alias("first"))


def present_status(state: DataFrame, order_ids: DataFrame) -> DataFrame:
    known = keep_known(state, order_ids.select("order_id").distinct(), "order_id")
    return known.select(
        "order_id",
        "courier_id",
        "raw_status",
        "raw_ts",
        canonical_event_status("raw_status").alias("status"),
        parse_event_time("raw_ts").alias("ts"),
        F.col("first.name").alias("first_file"),
    )


def run_incremental_status_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed status files not merged before into the stored event table."""
    layout = Layout.for_tables(spark, tables_dir)
    raw = landed.read_landed(spark, tables_dir, landed.STATUS)
    files = raw.select("source_file").distinct()
    merged = read_current(spark, layout.state("status_events_files"))
    pending = files if merged is None else files.join(merged, "source_file", "left_anti")
    state = read_current(spark, layout.state("status_events"))
    if pending.limit(1).count() > 0:
        new_rows = status_event_rows(raw.join(pending, "source_file", "left_semi"))
        nxt = merge_status_state(state, new_rows)
        write_next(nxt, layout.state("status_events"))
        all_files = pending if merged is None else merged.unionByName(pending)
        write_next(all_files.distinct(), layout.state("status_events_files"))
        state = read_current(spark, layout.state("status_events"))
    return present_status(state, curated_orders_frame(spark, tables_dir))
