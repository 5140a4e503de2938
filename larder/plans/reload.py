"""The way back from quarantine: rejected orders load once the rules have changed.

Quarantined rows keep every value as it was delivered, so they can be validated again under
another rule set.  What passes loads like a new file would, from the earliest file first, and
parked tickets of these orders follow.  Rows that still fail stay where they are, and orders that
are stored are never loaded again, so a second run does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import contracts as K
from larder.operators import quality as Q
from larder.plans import hourly as H
from larder.plans.replay import replay_tickets
from larder.plans.store import Store
from larder.sources.tables import with_arrival

#: Orders with one of these states are never delivered and may lack a delivery time.
UNDELIVERED = ("Cancelled", "Refunded")

ORDERS = K.ORDERS.with_nullable("delivered_at")
RULES = (*Q.RULES, Q.Rule("not_delivered", ("order_status",),
                          lambda c: F.col("delivered_at").isNull() & ~c.isin(*UNDELIVERED)))


def reload_orders(store: Store, dims: H.Dimensions, rules: tuple[Q.Rule, ...] = RULES,
                  contract: K.Contract = ORDERS) -> int:
    """Validate all quarantined orders again, load those that pass and retry parked tickets.
    Returns the load id."""
    load_id = store.next_load_id()
    dims = dims.kept(store, load_id)
    rows = store.committed(f"{H.QUARANTINE}/table=orders", ", ".join(
        ["source_file string", *(f"{c} string" for c in K.ORDERS.column_names), "load_id bigint"]))
    H.load_orders(store, with_arrival(rows.drop("load_id")), dims, load_id, rules, contract,
                  quarantined=True)
    replay_tickets(store, dims, load_id)
    store.commit_load(load_id, "reload", contract.name)
    return load_id


def released(store: Store, load_id: int) -> DataFrame:
    """The orders that a reload has stored, each with the tickets it released."""
    orders = store.committed(H.ORDER_FACTS, H.ORDER_FACT_SCHEMA).where(F.col("load_id") == load_id)
    tickets = store.committed(H.TICKET_FACTS, H.TICKET_FACT_SCHEMA).where(F.col("load_id") == load_id) \
        .groupBy("order_id").agg(F.count("*").alias("n"), F.sum("refund_amount").alias("refunds"))
    return orders.join(tickets, "order_id", "left").select(
        "order_id", "source_file", F.col("status").alias("order_status"), "order_amount",
        F.coalesce("n", F.lit(0)).alias("tickets_released"),
        F.coalesce("refunds", F.lit(0)).cast("decimal(18,2)").alias("refunds_released"))
