"""The hourly feed load: orders, then tickets, then ticket events, for pending files.

A run takes every feed file not yet recorded in the progress ledger and loads
it as one batch with one load id.  Within a batch, files keep arrival order
(date folder, hour folder, file name) through windows on the record key, and
ids stored by earlier loads are skipped by an anti-join, so one batch of many
hours gives the same tables as hour-by-hour runs while dimensions stay the same.
The daily job changes dimensions, so the end-to-end plan runs one batch per
span of hours between two daily loads.

Writes go in this order: quarantine, facts, ticket history, orphan snapshots,
metrics, and last the progress ledger, which is the commit point.  A run that
stops anywhere before the ledger write is redone under the same load id; every
write replaces that load id's partitions or snapshot, so nothing is doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder import contracts as K
from larder.functions import columns as C
from larder.operators import facts as X
from larder.operators import quality as Q
from larder.plans.store import Store
from larder.sources.tables import ARRIVAL_ORDER, with_arrival

ORDER_FACTS = "fact_orders"
TICKET_FACTS = "fact_tickets"
TICKET_HISTORY = "ticket_history"
ORDER_ORPHANS = "orphan_fact_orders"
TICKET_ORPHANS = "orphan_fact_tickets"
QUARANTINE = "quarantine"
HOUR_METRICS = "hour_metrics"
LOAD_METRICS = "load_metrics"
PROGRESS = "_progress"

ORDER_FACT_SCHEMA = (
    "order_id string, customer_sk bigint, restaurant_id bigint, driver_sk bigint, region_id bigint, "
    "order_time timestamp_ntz, delivery_time timestamp_ntz, order_amount decimal(12,2), "
    "status string, delivery_duration_min int, is_on_time boolean, payment_method string, "
    "customer_id bigint, driver_id bigint, row_timestamp timestamp_ntz, source_file string, "
    "load_hour timestamp_ntz, order_date_id int, load_id bigint")
TICKET_FACT_SCHEMA = (
    "ticket_id string, order_id string, created_date_id int, customer_sk bigint, "
    "restaurant_id bigint, driver_sk bigint, region_id bigint, agent_sk bigint, reason_id bigint, "
    "priority_id bigint, channel_id bigint, ticket_create_time timestamp_ntz, "
    "sla_first_due_at timestamp_ntz, sla_resolve_due_at timestamp_ntz, "
    "first_response_at timestamp_ntz, resolved_at timestamp_ntz, status string, "
    "refund_amount decimal(12,2), resolve_from_creating_min decimal(10,2), "
    "resolve_from_response_min decimal(10,2), delay_of_resolving decimal(10,2), "
    "resolved_on_time boolean, source_file string, load_hour timestamp_ntz, load_id bigint")
ORDER_ORPHAN_SCHEMA = (
    "order_id string, customer_id bigint, restaurant_id bigint, driver_id bigint, "
    "region_id bigint, order_date_id int, order_time timestamp_ntz, delivery_time timestamp_ntz, "
    "order_amount decimal(12,2), status string, delivery_duration_min int, is_on_time boolean, "
    "payment_method string, is_customer_sk_orphan boolean, is_restaurant_sk_orphan boolean, "
    "is_driver_sk_orphan boolean, unmatched_fk_count int, rejection_reason string, "
    "rejected_at timestamp_ntz, row_timestamp timestamp_ntz, first_parked_hour timestamp_ntz, "
    "source_file string")
TICKET_ORPHAN_SCHEMA = (
    "ticket_id string, order_id string, created_date_id int, customer_id bigint, driver_id bigint, "
    "restaurant_id bigint, agent_id bigint, reason_id bigint, priority_id bigint, "
    "channel_id bigint, ticket_create_time timestamp_ntz, sla_first_due_at timestamp_ntz, "
    "sla_resolve_due_at timestamp_ntz, first_response_at timestamp_ntz, "
    "resolved_at timestamp_ntz, status string, refund_amount decimal(12,2), "
    "resolve_from_creating_min decimal(10,2), resolve_from_response_min decimal(10,2), "
    "delay_of_resolving decimal(10,2), resolved_on_time boolean, is_order_id_orphan boolean, "
    "is_agent_sk_orphan boolean, unmatched_fk_count int, rejection_reason string, "
    "rejected_at timestamp_ntz, first_parked_hour timestamp_ntz, source_file string")
HISTORY_SCHEMA = (
    "event_id string, ticket_id string, agent_id bigint, event_time timestamp_ntz, "
    "old_status string, new_status string, notes string, source_file string, "
    "load_hour timestamp_ntz, load_id bigint")
PROGRESS_SCHEMA = "load_id bigint, source_file string"


@dataclass
class Dimensions:
    """Current surrogate keys by business key, and the known restaurants."""

    customers: DataFrame  # customer_id, customer_sk
    drivers: DataFrame  # driver_id, driver_sk
    agents: DataFrame  # agent_id, agent_sk
    restaurants: DataFrame  # restaurant_id

    def kept(self, store: Store, load_id: int) -> Dimensions:
        """The same keys, stored once: looking for current versions reads all daily copies,
        and only of stored keys does Spark know beforehand which are few enough to broadcast."""
        return Dimensions(*(store.stage(getattr(self, f.name), f"{f.name}_keys", load_id)
                            for f in fields(self)))


# ---------------------------------------------------------------- row status


def stored_ids(store: Store, table: str, key: str, schema: str, load_id: int) -> DataFrame:
    """Ids stored by earlier loads (this load's own partitions left out).  A record that is
    sent again may carry other dates, so only the id tells whether it is stored."""
    return store.committed(table, schema).where(F.col("load_id") != load_id).select(key).distinct()


def still_parked(parked: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Parked rows without those that a corrected copy has just loaded."""
    return parked.join(rows.where(F.col("status_") == "loaded").select(key), key, "left_anti")


def first_copy_status(clean: DataFrame, key: str, done_before: DataFrame, resolved: Column,
                      valid: Column | None = None) -> DataFrame:
    """Status of each clean row: 'already_loaded', 'loaded' or 'orphaned'.

    The first clean copy of a key, in arrival order, whose parents are known loads.  Copies
    before it are orphaned, later ones already loaded, and so are all copies of keys that
    earlier loads stored.  ``parks`` marks the first copy of a key of which none loads.
    If rejected rows are among them, ``valid`` tells the clean ones; the others get no status.
    """
    valid = F.lit(True) if valid is None else valid
    w, at = Window.partitionBy(key), F.struct(*ARRIVAL_ORDER)
    flagged = clean.withColumns({"_ok": F.min(F.when(valid & resolved, at)).over(w),
                                 "_first": F.min(F.when(valid, at)).over(w)})
    flagged = flagged.join(done_before.withColumn("_before", F.lit(True)), key, "left")
    status = (F.when(F.col("_before").isNotNull() | (at > F.col("_ok")), F.lit("already_loaded"))
              .when(at == F.col("_ok"), F.lit("loaded")).otherwise(F.lit("orphaned")))
    parks = valid & F.col("_before").isNull() & F.col("_ok").isNull() & (at == F.col("_first"))
    return flagged.withColumns({"status_": F.when(valid, status), "parks": parks}) \
        .drop("_ok", "_first", "_before")


def with_parents(feed: DataFrame, resolve: Callable[[DataFrame], DataFrame], ids: list[str],
                 also: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows as received, with what ``resolve`` finds for their ``ids`` (and the columns
    ``also``)."""
    keyed = feed.select(F.struct("*").alias("_received"), *[X.as_long(c).alias(c) for c in ids], *also)
    found = resolve(keyed)
    return found.select("_received.*", *[c for c in found.columns if c not in keyed.columns])


def judged_rows(store: Store, feed: DataFrame, contract: K.Contract, rules: tuple[Q.Rule, ...],
                before: DataFrame, resolved: Column, load_id: int) -> DataFrame:
    """All rows of a feed batch with ``is_clean``, ``reason``, ``status_`` and ``parks``, staged.

    Checks for repeated keys and the search for first copies both need all rows of a key.
    They run in one go over the received columns, so whole rows are sent by key only once;
    measures are derived from the staged rows, where they are needed."""
    validated = Q.validate(feed, contract, rules).drop(
        "schema_reason", "violations", "business_reason", "stage")
    return store.stage(first_copy_status(validated, contract.key, before, resolved, F.col("is_clean")),
                       f"{contract.name}_status", load_id)


def quarantine_rows(validated: DataFrame, contract: K.Contract, load_id: int) -> DataFrame:
    """Rejected rows as received (values as text), reason prefixed with the table."""
    payload = [F.col(c).cast("string").alias(c) for c in contract.column_names]
    return validated.where(~F.col("is_clean")).select(
        F.col("arrival_date").alias("run_date"), F.lit(contract.name).alias("table_name"),
        "source_file", *payload,
        F.concat(F.lit(f"[{contract.name}] "), F.col("reason")).alias("rejection_reason"),
        F.lit(load_id).cast("bigint").alias("load_id"))


# ---------------------------------------------------------------- orders


def load_orders(store: Store, feed: DataFrame, dims: Dimensions, load_id: int,
                rules: tuple[Q.Rule, ...] = Q.RULES, contract: K.Contract = K.ORDERS,
                quarantined: bool = False) -> DataFrame:
    """Validate, quarantine, resolve and store one batch of order files.

    Rows that come from the quarantine (``quarantined``) aren't put there again.
    Returns the status of every clean row, for the metrics and the caller.
    """
    found = with_parents(
        feed, lambda rows: X.resolve_orders(rows, dims.customers, dims.drivers, dims.restaurants),
        ["customer_id", "restaurant_id", "driver_id"])
    before = stored_ids(store, ORDER_FACTS, "order_id", ORDER_FACT_SCHEMA, load_id)
    judged = judged_rows(store, found, contract, rules, before, F.col("resolved"), load_id)
    if not quarantined:
        store.write_load(quarantine_rows(judged, contract, load_id),
                         f"{QUARANTINE}/table=orders", ["run_date", "load_id"])
    rows = X.with_order_measures(Q.clean_rows(judged))

    facts = rows.where((F.col("status_") == "loaded")).select(
        "order_id", "customer_sk", "restaurant_id", "driver_sk", "region_id", "order_time",
        "delivery_time", F.col("order_amount_billed").alias("order_amount"),
        F.col("order_status").alias("status"), "delivery_duration_min", "is_on_time",
        "payment_method", "customer_id", "driver_id", F.col("arrival_ts").alias("row_timestamp"),
        "source_file", F.col("arrival_ts").alias("load_hour"), "order_date_id",
        F.lit(load_id).cast("bigint").alias("load_id"))
    store.write_load(facts, ORDER_FACTS, ["order_date_id", "load_id"])

    parked_before = store.read_snapshot(ORDER_ORPHANS, ORDER_ORPHAN_SCHEMA, before=load_id)
    new_orphans = rows.where("parks").select(
        "order_id", "customer_id", "restaurant_id", "driver_id", "region_id", "order_date_id",
        "order_time", "delivery_time", F.col("order_amount_billed").alias("order_amount"),
        F.col("order_status").alias("status"), "delivery_duration_min", "is_on_time",
        "payment_method", "is_customer_sk_orphan", "is_restaurant_sk_orphan",
        "is_driver_sk_orphan", F.col("unmatched_fk_count").cast("int"), "rejection_reason",
        F.col("arrival_ts").alias("rejected_at"), F.col("arrival_ts").alias("row_timestamp"),
        F.col("arrival_ts").alias("first_parked_hour"), "source_file")
    new_orphans = new_orphans.join(parked_before.select("order_id"), "order_id", "left_anti")
    store.write_snapshot(still_parked(parked_before, rows, "order_id").unionByName(new_orphans),
                         ORDER_ORPHANS, load_id)
    return rows


def order_hour_metrics(feed: DataFrame, rows: DataFrame) -> DataFrame:
    """Per arrival hour: files and order rows in, clean, rejected, loaded, already
    loaded and orphaned.  rows_in = rejected + already_loaded + loaded + orphaned."""
    totals = feed.groupBy("arrival_date", "arrival_hour").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows_in"))
    status = rows.groupBy("arrival_date", "arrival_hour").agg(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_if(F.col("status_") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("status_") == "already_loaded").alias("rows_already_loaded"),
        F.count_if(F.col("status_") == "orphaned").alias("rows_orphaned"))
    j = totals.join(status, ["arrival_date", "arrival_hour"], "left").na.fill(
        0, ["rows_clean", "rows_loaded", "rows_already_loaded", "rows_orphaned"])
    return j.select("arrival_date", "arrival_hour", "files", "rows_in", "rows_clean",
                    (F.col("rows_in") - F.col("rows_clean")).alias("rows_rejected"),
                    "rows_loaded", "rows_already_loaded", "rows_orphaned")


# ---------------------------------------------------------------- tickets


def load_tickets(store: Store, feed: DataFrame, dims: Dimensions, load_id: int,
                 rules: tuple[Q.Rule, ...] = Q.RULES, by_hour: bool = False) -> DataFrame:
    """Validate, quarantine, resolve and store one batch of ticket files, after the
    same batch's orders are stored (the order lookup reads the order facts).

    With ``by_hour`` a ticket finds only orders that loaded up to its own arrival hour, so a
    batch of many hours parks what loads hour by hour would park."""
    orders = store.visible(ORDER_FACTS, ORDER_FACT_SCHEMA, load_id).select(
        "order_id", "region_id", *(["load_hour"] if by_hour else []))
    found = with_parents(
        feed, lambda rows: X.resolve_tickets(rows, orders, dims.agents, dims.customers, dims.drivers),
        ["customer_id", "driver_id", "agent_id"], ("order_id", "arrival_ts"))
    before = stored_ids(store, TICKET_FACTS, "ticket_id", TICKET_FACT_SCHEMA, load_id)
    judged = judged_rows(store, found, K.TICKETS, rules, before, F.col("resolved"), load_id)
    store.write_load(quarantine_rows(judged, K.TICKETS, load_id),
                     f"{QUARANTINE}/table=tickets", ["run_date", "load_id"])
    rows = X.with_ticket_measures(Q.clean_rows(judged))

    times = {c: F.date_trunc("second", f"{c}_ts").cast("timestamp_ntz").alias(c)
             for c in ("sla_first_due_at", "sla_resolve_due_at", "first_response_at", "resolved_at")}
    facts = rows.where(F.col("status_") == "loaded").select(
        "ticket_id", "order_id", "created_date_id", "customer_sk", "restaurant_id", "driver_sk",
        "region_id", "agent_sk", "reason_id", "priority_id", "channel_id", "ticket_create_time",
        *times.values(), "status", F.col("refund").alias("refund_amount"),
        "resolve_from_creating_min", "resolve_from_response_min", "delay_of_resolving",
        "resolved_on_time", "source_file", F.col("arrival_ts").alias("load_hour"),
        F.lit(load_id).cast("bigint").alias("load_id"))
    store.write_load(facts, TICKET_FACTS, ["load_id"])

    parked_before = store.read_snapshot(TICKET_ORPHANS, TICKET_ORPHAN_SCHEMA, before=load_id)
    new_orphans = rows.where("parks").select(
        "ticket_id", "order_id", "created_date_id", "customer_id", "driver_id", "restaurant_id",
        "agent_id", "reason_id", "priority_id", "channel_id", "ticket_create_time",
        *times.values(), "status", F.col("refund").alias("refund_amount"),
        "resolve_from_creating_min", "resolve_from_response_min", "delay_of_resolving",
        "resolved_on_time", "is_order_id_orphan", "is_agent_sk_orphan",
        F.col("unmatched_fk_count").cast("int"), "rejection_reason",
        F.col("arrival_ts").alias("rejected_at"), F.col("arrival_ts").alias("first_parked_hour"),
        "source_file")
    new_orphans = new_orphans.join(parked_before.select("ticket_id"), "ticket_id", "left_anti")
    store.write_snapshot(still_parked(parked_before, rows, "ticket_id").unionByName(new_orphans),
                         TICKET_ORPHANS, load_id)
    return rows


# ---------------------------------------------------------------- ticket events


def load_events(store: Store, feed: DataFrame, load_id: int,
                rules: tuple[Q.Rule, ...] = Q.RULES) -> DataFrame:
    """Validate ticket status events and append the new ones to the ticket history."""
    before = stored_ids(store, TICKET_HISTORY, "event_id", HISTORY_SCHEMA, load_id)
    judged = judged_rows(store, feed, K.TICKET_EVENTS, rules, before, F.lit(True), load_id)
    store.write_load(quarantine_rows(judged, K.TICKET_EVENTS, load_id),
                     f"{QUARANTINE}/table=ticket_events", ["run_date", "load_id"])
    rows = Q.clean_rows(judged).withColumn("event_time", C.parse_timestamp("event_ts"))
    history = rows.where(F.col("status_") == "loaded").select(
        "event_id", "ticket_id", X.as_long("agent_id").alias("agent_id"), "event_time",
        "old_status", "new_status", "notes", "source_file", F.col("arrival_ts").alias("load_hour"),
        F.lit(load_id).cast("bigint").alias("load_id"))
    store.write_load(history, TICKET_HISTORY, ["load_id"])
    return rows


# ---------------------------------------------------------------- metrics


def feed_metrics(name: str, feed: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for a feed batch: rows in, rejected, loaded, already loaded, orphaned."""
    marks = feed.select(F.lit(1).alias("n"), F.lit(None).cast("string").alias("status_")) \
        .unionByName(rows.select(F.lit(0).alias("n"), "status_"))
    agg = marks.agg(
        F.sum("n").cast("bigint").alias("rows_in"),
        F.count_if(F.col("status_") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("status_") == "already_loaded").alias("rows_already_loaded"),
        F.count_if(F.col("status_") == "orphaned").alias("rows_orphaned"),
        F.count_if(F.col("status_").isNotNull()).alias("rows_clean"))
    return agg.select(F.lit(name).alias("feed"), "rows_in",
                      (F.coalesce("rows_in", F.lit(0)) - F.col("rows_clean")).alias("rows_rejected"),
                      "rows_loaded", "rows_already_loaded", "rows_orphaned")


def load_report(store: Store) -> DataFrame:
    """Per feed, over committed loads: rows loaded, rejected, orphaned and skipped as
    already loaded.  loaded + rejected + orphaned + skipped = rows delivered."""
    m = store.committed(LOAD_METRICS)
    return m.groupBy("feed").agg(
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.sum("rows_orphaned").cast("bigint").alias("rows_orphaned"),
        F.sum("rows_already_loaded").cast("bigint").alias("rows_skipped"))


# ---------------------------------------------------------------- the run


FEEDS = (K.ORDERS, K.TICKETS, K.TICKET_EVENTS)


def pending_files(store: Store, feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed files that no committed load has recorded as loaded; files of a load that
    stopped on its way are pending again."""
    files = None
    for df in feeds.values():
        f = df.select("source_file").distinct()
        files = f if files is None else files.unionByName(f)
    done = store.committed(PROGRESS, PROGRESS_SCHEMA).select("source_file")
    return files.distinct().join(done, "source_file", "left_anti")


def run_hourly(store: Store, feeds: dict[str, DataFrame], dims: Dimensions,
               files: DataFrame | None = None, rules: tuple[Q.Rule, ...] = Q.RULES) -> int | None:
    """Load pending feed files (optionally only those in ``files``) as one batch.

    ``feeds`` maps 'orders', 'tickets', 'ticket_events' to landed rows with
    ``source_file``.  Returns the load id, or None when nothing was pending.
    """
    pending = pending_files(store, feeds)
    if files is not None:
        pending = pending.join(files.select("source_file"), "source_file", "left_semi")
    load_id = store.next_load_id()
    pending = store.stage(pending, "pending_files", load_id)
    if pending.isEmpty():
        return None
    batch = {name: with_arrival(df.join(pending, "source_file", "left_semi"))
             for name, df in feeds.items()}
    dims = dims.kept(store, load_id)

    orders = load_orders(store, batch["orders"], dims, load_id, rules)
    metrics = order_hour_metrics(batch["orders"], orders).withColumn(
        "load_id", F.lit(load_id).cast("bigint"))
    store.write_load(metrics, HOUR_METRICS, ["load_id"])
    tickets = load_tickets(store, batch["tickets"], dims, load_id, rules)
    events = load_events(store, batch["ticket_events"], load_id, rules)
    report = feed_metrics("orders", batch["orders"], orders).unionByName(
        feed_metrics("tickets", batch["tickets"], tickets)).unionByName(
        feed_metrics("ticket_events", batch["ticket_events"], events))
    store.write_load(report.withColumn("load_id", F.lit(load_id).cast("bigint")), LOAD_METRICS,
                     ["load_id"])
    store.write_load(pending.select(F.lit(load_id).cast("bigint").alias("load_id"), "source_file"),
                     PROGRESS, ["load_id"])
    store.commit_load(load_id, "hourly", "feeds")
    return load_id


def landed_feeds(land) -> dict[str, DataFrame]:
    return {c.name: land.table(c.table) for c in FEEDS}

