"""Order and ticket facts: shaping, service-level measures, key lookups and orphans.

A fact row loads only when its parents are known.  Lookups are left joins on
business keys against current dimension versions, so the same pass yields both
the loadable rows and the orphans with their diagnostics.  Dimension sides are
left to adaptive execution: it broadcasts them when their runtime size is below
the broadcast threshold and otherwise runs a sort-merge join whose skewed
partitions (a hot restaurant or customer) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder.functions import columns as C

ON_TIME_MINUTES = 45


@C.expression_cache
def as_long(c: str | Column) -> Column:
    """Integer id from a value that may be text or a float such as '12.0'; a
    fractional or non-numeric id gives null."""
    d = C.strip(c).try_cast(DecimalType(38, 9))
    return F.when(d == F.floor(d), d.cast("bigint"))


@C.expression_cache
def money(c: str | Column, precision: int = 12) -> Column:
    """Money as decimal(precision, 2), rounded half-up; null when it needs more
    integer digits than the type holds."""
    d = C.strip(c).try_cast(DecimalType(38, 9))
    bound = F.lit(10 ** (precision - 2)).cast(DecimalType(38, 9))
    return F.when(F.abs(d) < bound, d.try_cast(DecimalType(precision, 2)))


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the first in the given order (earliest file wins)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ---------------------------------------------------------------- orders


def order_fact(valid: DataFrame) -> DataFrame:
    """Shape valid order rows: date key, whole-second times, the billed amount.

    The fact's amount is the order's total (amount + fee - discount), not the
    item amount.
    """
    created = C.parse_timestamp("order_created_at")
    delivered = C.parse_timestamp("delivered_at")
    return valid.select(
        "order_id",
        C.date_key(created).alias("order_date_id"),
        as_long("customer_id").alias("customer_id"),
        as_long("restaurant_id").alias("restaurant_id"),
        as_long("driver_id").alias("driver_id"),
        as_long("region_id").alias("region_id"),
        C.whole_seconds(created).alias("order_time"),
        C.whole_seconds(delivered).alias("delivery_time"),
        money("total_amount", 12).alias("order_amount"),
        F.col("order_status").alias("status"),
    )


def delivery_sla(created: Column, delivered: Column, target: int = ON_TIME_MINUTES) -> list[Column]:
    """Truncated delivery minutes (null times give 0) and the on-time flag."""
    minutes = F.coalesce(C.minutes_between(created, delivered), F.lit(0)).cast("int")
    return [minutes.alias("delivery_duration_min"), (minutes <= target).alias("is_on_time")]


def with_order_measures(valid: DataFrame, target: int = ON_TIME_MINUTES) -> DataFrame:
    """Valid orders with typed ids, times, money and delivery measures (one projection)."""
    created = C.parse_timestamp("order_created_at")
    delivered = C.parse_timestamp("delivered_at")
    typed = {c: as_long(c).alias(c) for c in ("customer_id", "restaurant_id", "driver_id",
                                              "region_id")}
    rest = [F.col(c) for c in valid.columns if c not in typed]
    return valid.select(
        *rest, *typed.values(),
        created.alias("created_ts"), delivered.alias("delivered_ts"),
        F.to_date(created).alias("order_date"), C.date_key(created).alias("order_date_id"),
        C.whole_seconds(created).alias("order_time"),
        C.whole_seconds(delivered).alias("delivery_time"),
        money("total_amount", 12).alias("order_amount_billed"),
        *delivery_sla(created, delivered, target))


def resolve_orders(orders: DataFrame, customers: DataFrame, drivers: DataFrame,
                   restaurants: DataFrame) -> DataFrame:
    """Attach surrogate keys and orphan diagnostics to orders.

    ``customers`` (customer_id, customer_sk) and ``drivers`` (driver_id,
    driver_sk) hold current versions; ``restaurants`` holds known restaurant_id
    values.  Adds the three orphan flags, ``unmatched_fk_count``,
    ``rejection_reason`` ('Cust', 'Rest', 'Driv') and ``resolved``.
    """
    rest = restaurants.select("restaurant_id").distinct().withColumn("_rest", F.lit(True))
    j = (orders.join(customers, "customer_id", "left")
         .join(rest, "restaurant_id", "left")
         .join(drivers, "driver_id", "left"))
    flags = [(F.col("customer_sk").isNull(), "Cust"), (F.col("_rest").isNull(), "Rest"),
             (F.col("driver_sk").isNull(), "Driv")]
    count = C.count_true([f for f, _ in flags])
    return j.select(
        *[c for c in j.columns if c != "_rest"],
        F.col("_rest").isNotNull().alias("restaurant_known"),
        flags[0][0].alias("is_customer_sk_orphan"), flags[1][0].alias("is_restaurant_sk_orphan"),
        flags[2][0].alias("is_driver_sk_orphan"), count.alias("unmatched_fk_count"),
        C.joined_names(flags).alias("rejection_reason"), (count == 0).alias("resolved"))


ORDER_FACT_COLUMNS = ["order_id", "order_date_id", "customer_sk", "restaurant_id", "driver_sk",
                      "region_id", "order_time", "delivery_time", "order_amount", "status",
                      "delivery_duration_min", "is_on_time"]


def order_fact_rows(resolved: DataFrame) -> DataFrame:
    """Loaded order facts in warehouse layout."""
    return resolved.where("resolved").select(
        "order_id", "order_date_id", "customer_sk", "restaurant_id", "driver_sk", "region_id",
        "order_time", "delivery_time", F.col("order_amount_billed").alias("order_amount"),
        F.col("order_status").alias("status"), "delivery_duration_min", "is_on_time",
    )


# ---------------------------------------------------------------- tickets


TICKET_TIMES = ["created_at", "first_response_at", "resolved_at", "sla_first_due_at",
                "sla_resolve_due_at"]


def ticket_sla(created: Column, response: Column, resolved: Column, due: Column) -> list[Column]:
    """Resolution minutes from creation and from first response, minutes past the
    deadline (at least 0) and the on-time flag.  Null spans give 0."""
    dec = DecimalType(10, 2)
    return [
        F.coalesce(C.minutes_between(created, resolved), F.lit(0)).cast(dec)
        .alias("resolve_from_creating_min"),
        F.coalesce(C.minutes_between(response, resolved), F.lit(0)).cast(dec)
        .alias("resolve_from_response_min"),
        F.greatest(F.lit(0), F.coalesce(C.minutes_between(due, resolved), F.lit(0))).cast(dec)
        .alias("delay_of_resolving"),
        F.coalesce(resolved <= due, F.lit(False)).alias("resolved_on_time"),
    ]


def with_ticket_measures(valid: DataFrame) -> DataFrame:
    """Valid tickets with typed ids, parsed times, refunds and SLA measures (one projection)."""
    ids = ["customer_id", "driver_id", "restaurant_id", "agent_id", "reason_id", "priority_id",
           "channel_id"]
    ts = {t: C.parse_timestamp(t) for t in TICKET_TIMES}
    rest = [F.col(c) for c in valid.columns if c not in ids]
    return valid.select(
        *rest, *[as_long(c).alias(c) for c in ids],
        *[e.alias(f"{t}_ts") for t, e in ts.items()],
        F.to_date(ts["created_at"]).alias("created_date"),
        C.date_key(ts["created_at"]).alias("created_date_id"),
        C.whole_seconds(ts["created_at"]).alias("ticket_create_time"),
        F.coalesce(money("refund_amount", 12), F.lit(0).cast(DecimalType(12, 2))).alias("refund"),
        *ticket_sla(ts["created_at"], ts["first_response_at"], ts["resolved_at"],
                    ts["sla_resolve_due_at"]))


def ticket_fact(valid: DataFrame) -> DataFrame:
    t = with_ticket_measures(valid)
    return t.select(
        "ticket_id", "order_id", "created_date_id", "customer_id", "driver_id", "restaurant_id",
        "agent_id", "reason_id", "priority_id", "channel_id", "ticket_create_time",
        C.whole_seconds("sla_first_due_at_ts").alias("sla_first_due_at"),
        C.whole_seconds("sla_resolve_due_at_ts").alias("sla_resolve_due_at"),
        C.whole_seconds("first_response_at_ts").alias("first_response_at"),
        C.whole_seconds("resolved_at_ts").alias("resolved_at"),
        "status", F.col("refund").alias("refund_amount"),
    )


def resolve_tickets(tickets: DataFrame, loaded_orders: DataFrame, agents: DataFrame,
                    customers: DataFrame, drivers: DataFrame) -> DataFrame:
    """Attach the loaded order's region and surrogate keys to tickets.

    ``loaded_orders`` holds (order_id, region_id) of stored order facts: only its
    key columns are read, never broadcast by force.  A ticket loads when its order
    is loaded and its agent known; customer and driver keys may stay null.
    The region always comes from the order.  If ``loaded_orders`` has a load_hour, orders
    that loaded after the ticket arrived don't count.
    """
    timed = "load_hour" in loaded_orders.columns
    orders = loaded_orders.select("order_id", F.col("region_id").alias("_order_region"),
                                  (F.col("load_hour") if timed else F.lit(True)).alias("_order"))
    t = tickets.drop("region_id") if "region_id" in tickets.columns else tickets
    j = (t.join(orders, "order_id", "left")
         .join(agents, "agent_id", "left")
         .join(customers, "customer_id", "left")
         .join(drivers, "driver_id", "left"))
    missing_order = F.col("_order").isNull()
    if timed:
        missing_order = missing_order | (F.col("_order") > F.col("arrival_ts"))
    missing_agent = F.col("agent_sk").isNull()
    count = C.count_true([missing_order, missing_agent])
    return j.select(
        *[c for c in j.columns if c not in ("_order", "_order_region")],
        (~missing_order).alias("order_found"), F.col("_order_region").alias("region_id"),
        missing_order.alias("is_order_id_orphan"), missing_agent.alias("is_agent_sk_orphan"),
        count.alias("unmatched_fk_count"),
        F.when(missing_order, F.lit("Missing Order")).when(missing_agent, F.lit("Missing Agent"))
        .alias("rejection_reason"),
        (count == 0).alias("resolved"))


TICKET_FACT_COLUMNS = ["ticket_id", "order_id", "created_date_id", "customer_sk", "restaurant_id",
                       "driver_sk", "region_id", "agent_sk", "reason_id", "priority_id",
                       "channel_id", "ticket_create_time", "first_response_at", "resolved_at",
                       "status", "refund_amount", "resolve_from_creating_min",
                       "resolve_from_response_min", "delay_of_resolving", "resolved_on_time"]


def ticket_fact_rows(resolved: DataFrame) -> DataFrame:
    return resolved.where("resolved").select(
        "ticket_id", "order_id", "created_date_id", "customer_sk", "restaurant_id", "driver_sk",
        "region_id", "agent_sk", "reason_id", "priority_id", "channel_id", "ticket_create_time",
        C.whole_seconds("first_response_at_ts").alias("first_response_at"),
        C.whole_seconds("resolved_at_ts").alias("resolved_at"),
        "status", F.col("refund").alias("refund_amount"), "resolve_from_creating_min",
        "resolve_from_response_min", "delay_of_resolving", "resolved_on_time",
    )
