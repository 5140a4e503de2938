"""The hourly feed job and its reports: facts, orphan store, history, metrics, quarantine.

Each function runs the job into a fresh folder under the shared checkpoint
folder and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder import contracts as K
from larder.operators import facts as X
from larder.operators import quality as Q
from larder.plans import hourly as H
from larder.plans import reload as RL
from larder.plans.model import Warehouse
from larder.plans.store import Store
from larder.queries import warehouse_sql as S
from larder.session import new_run_dir
from larder.sources.tables import Landing, with_arrival


def dimensions_of(wh: Warehouse) -> H.Dimensions:
    return H.Dimensions(wh.customer_keys, wh.driver_keys, wh.agent_keys, wh.restaurant_keys)


def run_feeds(spark: SparkSession, sf_dir: str, name: str) -> Store:
    """Run the hourly job over every landed feed file into a new store."""
    store = Store(spark, new_run_dir(spark, name))
    wh = Warehouse(spark, sf_dir)
    H.run_hourly(store, H.landed_feeds(wh.land), dimensions_of(wh))
    return store


def hourly_order_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = run_feeds(spark, sf_dir, "hourly_order_load")
    return store.read(H.ORDER_FACTS).select(*X.ORDER_FACT_COLUMNS)


def hourly_ticket_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = run_feeds(spark, sf_dir, "hourly_ticket_load")
    return store.read(H.TICKET_FACTS).select(*X.TICKET_FACT_COLUMNS)


def ticket_event_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = run_feeds(spark, sf_dir, "ticket_event_store")
    return store.read(H.TICKET_HISTORY).select("event_id", "ticket_id", "agent_id", "event_time",
                                               "old_status", "new_status", "notes")


def append_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order facts after a run and a second pass over the same files; the second
    pass finds every id stored and appends nothing."""
    store = run_feeds(spark, sf_dir, "append_facts")
    wh = Warehouse(spark, sf_dir)
    again = store.next_load_id()
    H.load_orders(store, with_arrival(wh.land.table(K.ORDERS.table)),
                  dimensions_of(wh).kept(store, again), again)
    return store.read(H.ORDER_FACTS).select("order_id", "source_file", "load_hour")


def park_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = run_feeds(spark, sf_dir, "park_orphans")
    parked = store.read_snapshot(H.ORDER_ORPHANS, H.ORDER_ORPHAN_SCHEMA)
    return parked.select("order_id", "customer_id", "restaurant_id", "driver_id", "region_id",
                         "order_amount", "rejection_reason", "unmatched_fk_count",
                         "first_parked_hour")


def order_row_status(wh: Warehouse) -> DataFrame:
    """Every clean order row with its load status, all files taken in arrival order."""
    clean = X.with_order_measures(Q.clean_rows(wh.validated_orders))
    resolved = X.resolve_orders(clean, wh.customer_keys, wh.driver_keys, wh.restaurant_keys)
    nothing = resolved.sparkSession.createDataFrame([], "order_id string")
    return H.first_copy_status(resolved, "order_id", nothing, F.col("resolved"))


def stream_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival hour: files and order rows in, clean, rejected, loaded, already loaded
    (in an earlier hour; copies within the hour in which an order loads count as loaded)
    and orphaned."""
    wh = Warehouse(spark, sf_dir)
    hour = F.struct("arrival_date", "arrival_hour")
    loaded = F.min(F.when(F.col("resolved"), hour)).over(Window.partitionBy("order_id"))
    rows = order_row_status(wh).withColumn("_loaded", loaded)
    status = F.when(F.col("_loaded") < hour, "already_loaded") \
        .when(F.col("resolved"), "loaded").otherwise("orphaned")
    return H.order_hour_metrics(wh.order_feed, rows.withColumn("status_", status))


def acceptance_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = stream_metrics(spark, sf_dir).groupBy("arrival_date").agg(
        F.sum("rows_in").alias("rows_in"), F.sum("rows_clean").alias("rows_clean"),
        F.sum("rows_loaded").alias("rows_loaded"))
    pct = DecimalType(5, 2)
    return m.select(
        "arrival_date", "rows_in",
        F.try_divide(F.col("rows_clean") * 100.0, F.col("rows_in")).cast(pct).alias("clean_pct"),
        F.try_divide(F.col("rows_loaded") * 100.0, F.col("rows_in")).cast(pct).alias("loaded_pct"))


def quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected order rows written to the quarantine area per run date, read back."""
    store = Store(spark, new_run_dir(spark, "quarantine_rows"))
    validated = Q.validate(Landing(spark, sf_dir).feed(K.ORDERS.table), K.ORDERS)
    store.write_load(H.quarantine_rows(validated, K.ORDERS, 1), f"{H.QUARANTINE}/table=orders",
                     ["run_date", "load_id"])
    q = store.read(f"{H.QUARANTINE}/table=orders")
    return q.select("run_date", "source_file", *K.ORDERS.column_names, "rejection_reason")


def quarantine_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders that load from the quarantine once undelivered ones may lack a delivery time,
    with the parked tickets that they release."""
    store = run_feeds(spark, sf_dir, "quarantine_reload")
    load_id = RL.reload_orders(store, dimensions_of(Warehouse(spark, sf_dir)))
    return RL.released(store, load_id)


# ---------------------------------------------------------------- expected-result SQL

_UNDELIVERED = "order_status in ('Cancelled', 'Refunded')"

QUARANTINE_RELOAD_SQL = S.LOADED_TICKET_CTES + f"""
, passing as (
  select f.* from orders_feed f
  where {S.not_null(["f." + c for c in S.ORDER_COLS if c != "delivered_at"])} and f.created_ts is not null
    and (f.delivered_ts is not null or f.delivered_at is null and {_UNDELIVERED})
    and order_amount >= 0 and delivery_fee >= 0 and discount_amount >= 0 and total_amount >= 0
    and customer_id in (select customer_id from customer_keys)
    and driver_id in (select driver_id from driver_keys)
    and restaurant_id in (select restaurant_id from restaurant_keys)
    and order_id not in (select order_id from loaded_orders)),
reloaded as (
  select * from passing
  qualify row_number() over (partition by order_id order by arrival_date, arrival_hour, source_file) = 1)
select r.order_id, r.source_file, r.order_status, cast(r.total_amount as decimal(12,2)) as order_amount,
  count(t.ticket_id) as tickets_released, coalesce(sum(t.refund), 0)::decimal(18,2) as refunds_released
from reloaded r left join (select * from resolved_tickets where agent_sk is not null) t using (order_id)
group by all
"""

STREAM_METRICS_SQL = S.LOADED_ORDER_CTES + f"""
, clean as (
  select f.*, k.customer_sk, d.driver_sk, r.restaurant_id is not null as restaurant_known
  from orders_feed f
  left join customer_keys k on f.customer_id = k.customer_id
  left join driver_keys d on f.driver_id = d.driver_id
  left join restaurant_keys r on f.restaurant_id = r.restaurant_id
  where f.copy_no = 1 and {S.not_null(["f." + c for c in S.ORDER_COLS])}
    and f.created_ts is not null and f.delivered_ts is not null and f.order_amount >= 0
    and f.delivery_fee >= 0 and f.discount_amount >= 0 and f.total_amount >= 0),
ranked as (
  select *, customer_sk is not null and driver_sk is not null and restaurant_known as ok,
    arrival_date + arrival_hour * interval 1 hour as folder_hour
  from clean),
status as (
  select arrival_date, arrival_hour,
    case when min(folder_hour) filter (where ok) over (partition by order_id) < folder_hour then 'already_loaded'
         when ok then 'loaded' else 'orphaned' end as s
  from ranked),
totals as (
  select arrival_date, arrival_hour, count(distinct source_file) as files, count(*) as rows_in
  from orders_feed group by 1, 2)
select t.arrival_date, t.arrival_hour, t.files, t.rows_in,
  count(s.s) as rows_clean, t.rows_in - count(s.s) as rows_rejected,
  count(*) filter (where s.s = 'loaded') as rows_loaded,
  count(*) filter (where s.s = 'already_loaded') as rows_already_loaded,
  count(*) filter (where s.s = 'orphaned') as rows_orphaned
from totals t left join status s on s.arrival_date = t.arrival_date and s.arrival_hour = t.arrival_hour
group by 1, 2, 3, 4
"""

ACCEPTANCE_RATES_SQL = """
select arrival_date, sum(rows_in) as rows_in,
  cast(100.0 * sum(rows_clean) / sum(rows_in) as decimal(5,2)) as clean_pct,
  cast(100.0 * sum(rows_loaded) / sum(rows_in) as decimal(5,2)) as loaded_pct
from (""" + STREAM_METRICS_SQL + """) m group by 1
"""

HOURLY_ORDER_LOAD_SQL = S.LOADED_ORDER_CTES + """
select order_id, cast(strftime(created_ts, '%Y%m%d') as integer) as order_date_id, customer_sk,
  restaurant_id, driver_sk, region_id, date_trunc('second', created_ts) as order_time,
  date_trunc('second', delivered_ts) as delivery_time, billed as order_amount,
  order_status as status, cast(minutes as integer) as delivery_duration_min,
  minutes <= 45 as is_on_time
from loaded_orders
"""

APPEND_FACTS_SQL = S.LOADED_ORDER_CTES + """
select order_id, source_file, arrival_date + arrival_hour * interval 1 hour as load_hour
from loaded_orders
"""

PARK_ORPHANS_SQL = S.LOADED_ORDER_CTES + """
select order_id, customer_id, restaurant_id, driver_id, region_id, billed as order_amount,
  concat_ws(', ', case when customer_sk is null then 'Cust' end,
            case when not restaurant_known then 'Rest' end,
            case when driver_sk is null then 'Driv' end) as rejection_reason,
  cast((customer_sk is null)::int + (not restaurant_known)::int + (driver_sk is null)::int
       as integer) as unmatched_fk_count,
  arrival_date + arrival_hour * interval 1 hour as first_parked_hour
from resolved_orders
where customer_sk is null or not restaurant_known or driver_sk is null
"""

HOURLY_TICKET_LOAD_SQL = S.LOADED_TICKET_CTES + """
select ticket_id, order_id, cast(strftime(created_ts, '%Y%m%d') as integer) as created_date_id,
  customer_sk, restaurant_id, driver_sk, order_region_id as region_id, agent_sk, reason_id,
  priority_id, channel_id, date_trunc('second', created_ts) as ticket_create_time,
  date_trunc('second', response_ts) as first_response_at,
  date_trunc('second', resolved_ts) as resolved_at, status, refund as refund_amount,
  cast(resolve_min as decimal(10,2)) as resolve_from_creating_min,
  cast(date_sub('minute', response_ts, resolved_ts) as decimal(10,2)) as resolve_from_response_min,
  cast(delay as decimal(10,2)) as delay_of_resolving,
  coalesce(resolved_ts <= resolve_due_ts, false) as resolved_on_time
from loaded_tickets
"""

TICKET_EVENT_STORE_SQL = f"""
with ev as (
  select *, {S.arrival()}, {S.ts('event_ts')} as event_time,
    row_number() over (partition by source_file, event_id) as copy_no
  from ticket_event_feed)
select event_id, ticket_id, agent_id, event_time, old_status, new_status, notes
from ev
where copy_no = 1 and event_id is not null and ticket_id is not null and agent_id is not null
  and event_ts is not null and new_status is not null and notes is not null
  and event_time is not null
qualify row_number() over (partition by event_id order by arrival_date, arrival_hour, source_file) = 1
"""

_ORDER_NULLS = " || ".join(f"case when {c} is null then 'Null: {c}; ' else '' end"
                           for c in S.ORDER_COLS)

QUARANTINE_ROWS_SQL = f"""
with flagged as (
  select *, {S.arrival()}, {_ORDER_NULLS} as nulls,
    row_number() over (partition by source_file, order_id) > 1 as dup,
    (case when order_created_at is not null and {S.ts('order_created_at')} is null
          then 'dtype_fail:order_created_at(datetime64[ns]);' else '' end ||
     case when delivered_at is not null and {S.ts('delivered_at')} is null
          then 'dtype_fail:delivered_at(datetime64[ns]);' else '' end) as dtype
  from order_feed),
reasons as (
  select *,
    nullif(trim(nulls || case when dup then 'duplicate:order_id' else '' end ||
                case when nulls = '' and not dup then dtype else '' end), '') as schema_reason,
    nullif(concat_ws('; ',
      case when order_amount < 0 then 'negative_amount:order_amount' end,
      case when delivery_fee < 0 then 'negative_amount:delivery_fee' end,
      case when discount_amount < 0 then 'negative_amount:discount_amount' end,
      case when total_amount < 0 then 'negative_amount:total_amount' end), '') as business_reason
  from flagged)
select arrival_date as run_date, source_file,
  {", ".join(f"cast({c} as varchar) as {c}" for c in S.ORDER_COLS)},
  '[orders] ' || coalesce(schema_reason, business_reason) as rejection_reason
from reasons where schema_reason is not null or business_reason is not null
"""
