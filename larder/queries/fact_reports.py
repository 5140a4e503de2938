"""Fact shaping, key lookups, orphans and replays, as reports over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import contracts as K
from larder.operators import facts as X
from larder.plans.model import Warehouse
from larder.queries import warehouse_sql as S

BATCH_DATES = ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05"]


def order_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    o = wh.valid_orders
    return o.select("order_id", "order_date_id", "customer_id", "restaurant_id", "driver_id",
                    "region_id", "order_time", "delivery_time",
                    F.col("order_amount_billed").alias("order_amount"),
                    F.col("order_status").alias("status"))


def delivery_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.valid_orders.select("order_id", "delivery_duration_min", "is_on_time")


def ticket_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    t = wh.valid_tickets
    return t.select(
        "ticket_id", "order_id", "created_date_id", "customer_id", "driver_id", "restaurant_id",
        "agent_id", "reason_id", "priority_id", "channel_id", "ticket_create_time",
        *[F.date_trunc("second", f"{c}_ts").cast("timestamp_ntz").alias(c)
          for c in ("sla_first_due_at", "sla_resolve_due_at", "first_response_at", "resolved_at")],
        "status", F.col("refund").alias("refund_amount"))


def ticket_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.valid_tickets.select("ticket_id", "resolve_from_creating_min",
                                   "resolve_from_response_min", "delay_of_resolving",
                                   "resolved_on_time")


def order_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.resolved_orders.select("order_id", "customer_sk", "driver_sk", "restaurant_known")


def order_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.order_orphans.select(
        "order_id", "is_customer_sk_orphan", "is_restaurant_sk_orphan", "is_driver_sk_orphan",
        F.col("unmatched_fk_count").cast("int"), "rejection_reason")


def ticket_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.resolved_tickets.select("ticket_id", "order_found", "region_id", "agent_sk",
                                      "customer_sk", "driver_sk")


def ticket_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.resolved_tickets.where(~F.col("resolved")).select(
        "ticket_id", "is_order_id_orphan", "is_agent_sk_orphan",
        F.col("unmatched_fk_count").cast("int"), "rejection_reason")


def customer_orphan_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose customer first appears in a later daily copy, or never: the wait in days."""
    wh = Warehouse(spark, sf_dir)
    first_valid = wh.valid_master(K.CUSTOMERS).groupBy("customer_id").agg(
        F.min("batch_date").alias("first_valid_date"))
    j = wh.valid_orders.select("order_id", "customer_id", "order_date").join(
        first_valid, "customer_id", "left")
    return j.where(F.col("first_valid_date").isNull()
                   | (F.col("first_valid_date") > F.col("order_date"))).select(
        "order_id", "customer_id", "order_date", "first_valid_date",
        F.datediff("first_valid_date", "order_date").cast("int").alias("wait_days"))


def missing_names(df: DataFrame) -> F.Column:
    return F.when(F.col("resolved"), F.lit("")).otherwise(F.col("rejection_reason"))


def replay_order_orphans_frame(spark: SparkSession, sf_dir: str, first: str) -> DataFrame:
    """Orders parked against the first copy, re-resolved against all copies."""
    early = Warehouse(spark, sf_dir, batch_dates=[first])
    full = Warehouse(spark, sf_dir)
    parked = early.order_orphans.select("order_id")
    again = X.resolve_orders(full.valid_orders.join(parked, "order_id", "left_semi"),
                             full.customer_keys, full.driver_keys, full.restaurant_keys)
    return again


# ---------------------------------------------------------------- expected-result SQL

ORDER_FACT_SQL = "with " + S.VALID_ORDERS + """
select order_id, cast(strftime(created_ts, '%Y%m%d') as integer) as order_date_id, customer_id,
  restaurant_id, driver_id, region_id, date_trunc('second', created_ts) as order_time,
  date_trunc('second', delivered_ts) as delivery_time, billed as order_amount,
  order_status as status
from valid_orders
"""

DELIVERY_SLA_SQL = "with " + S.VALID_ORDERS + """
select order_id, cast(minutes as integer) as delivery_duration_min, minutes <= 45 as is_on_time
from valid_orders
"""

TICKET_SLA_SQL = "with " + S.VALID_TICKETS + """
select ticket_id, cast(resolve_min as decimal(10,2)) as resolve_from_creating_min,
  cast(date_sub('minute', response_ts, resolved_ts) as decimal(10,2)) as resolve_from_response_min,
  cast(delay as decimal(10,2)) as delay_of_resolving,
  coalesce(resolved_ts <= resolve_due_ts, false) as resolved_on_time
from valid_tickets
"""

ORDER_KEY_LOOKUP_SQL = S.LOADED_ORDER_CTES + """
select order_id, customer_sk, driver_sk, restaurant_known from resolved_orders
"""

ORDER_ORPHANS_SQL = S.LOADED_ORDER_CTES + """
select order_id, customer_sk is null as is_customer_sk_orphan,
  not restaurant_known as is_restaurant_sk_orphan, driver_sk is null as is_driver_sk_orphan,
  cast((customer_sk is null)::int + (not restaurant_known)::int + (driver_sk is null)::int
       as integer) as unmatched_fk_count,
  concat_ws(', ', case when customer_sk is null then 'Cust' end,
            case when not restaurant_known then 'Rest' end,
            case when driver_sk is null then 'Driv' end) as rejection_reason
from resolved_orders
where customer_sk is null or not restaurant_known or driver_sk is null
"""

TICKET_KEY_LOOKUP_SQL = S.LOADED_TICKET_CTES + """
select ticket_id, order_found, order_region_id as region_id, agent_sk, customer_sk, driver_sk
from resolved_tickets
"""

TICKET_ORPHANS_SQL = S.LOADED_TICKET_CTES + """
select ticket_id, not order_found as is_order_id_orphan, agent_sk is null as is_agent_sk_orphan,
  cast((not order_found)::int + (agent_sk is null)::int as integer) as unmatched_fk_count,
  case when not order_found then 'Missing Order' else 'Missing Agent' end as rejection_reason
from resolved_tickets
where not order_found or agent_sk is null
"""

CUSTOMER_ORPHAN_WAIT_SQL = "with " + S.VALID_ORDERS + "," + S.VALID_CUSTOMERS + """
, first_valid as (select customer_id, min(batch_date) as first_valid_date
                  from valid_customers group by 1)
select o.order_id, o.customer_id, o.order_date, f.first_valid_date,
  cast(f.first_valid_date - o.order_date as integer) as wait_days
from valid_orders o left join first_valid f on o.customer_id = f.customer_id
where f.first_valid_date is null or f.first_valid_date > o.order_date
"""

TICKET_FACT_SQL = "with " + S.VALID_TICKETS + """
select ticket_id, order_id, cast(strftime(created_ts, '%Y%m%d') as integer) as created_date_id,
  customer_id, driver_id, restaurant_id, agent_id, reason_id, priority_id, channel_id,
  date_trunc('second', created_ts) as ticket_create_time,
  date_trunc('second', first_due_ts) as sla_first_due_at,
  date_trunc('second', resolve_due_ts) as sla_resolve_due_at,
  date_trunc('second', response_ts) as first_response_at,
  date_trunc('second', resolved_ts) as resolved_at, status, coalesce(refund, 0) as refund_amount
from valid_tickets
"""
