"""The daily master job, replays of parked facts, and the end-to-end schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import contracts as K
from larder.operators import facts as X
from larder.plans import daily as DL
from larder.plans import hourly as H
from larder.plans.model import Warehouse
from larder.plans.replay import replay_orders, replay_tickets
from larder.plans.store import Store
from larder.queries import warehouse_sql as S
from larder.queries.load_jobs import dimensions_of
from larder.session import new_run_dir
from larder.sources.tables import Landing


def daily_master_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every pending batch date; report rows read, clean and quarantined per table."""
    store, vault = DL.new_stores(spark, new_run_dir(spark, "daily_master_load"))
    DL.run_pending(store, vault, Landing(spark, sf_dir))
    quality = store.committed(DL.QUALITY)
    state = DL.ledger_state(store.read(DL.LEDGER, DL.LEDGER_SCHEMA))
    return quality.join(state, "batch_date").select(
        "batch_date", "table_name", "rows_read", "rows_clean",
        (F.col("rows_read") - F.col("rows_clean")).alias("rows_quarantined"), "status")


def warehouse_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily loads at 06:00 interleaved with hourly feed loads over the whole span;
    returns the final order fact table."""
    store, vault = DL.new_stores(spark, new_run_dir(spark, "warehouse_end_to_end"))
    DL.run_schedule(store, vault, Landing(spark, sf_dir))
    return store.committed(H.ORDER_FACTS).select(*X.ORDER_FACT_COLUMNS)


def first_batch_date(land: Landing) -> str:
    return land.table(K.CUSTOMERS.table).agg(F.min("batch_date")).first()[0].isoformat()


def later_batch_dates(land: Landing, first: str) -> list[str]:
    # One row per daily copy: the dates drive the replay rounds in order.
    rows = (DL.batch_dates(land).where(F.col("batch_date") > F.to_date(F.lit(first)))
            .orderBy("batch_date").collect())
    return [r["batch_date"].isoformat() for r in rows]


def load_against_first_copy(spark: SparkSession, sf_dir: str, name: str) -> tuple[Store, str]:
    """Load every feed file with dimensions built from the first daily copy only."""
    store = Store(spark, new_run_dir(spark, name))
    land = Landing(spark, sf_dir)
    first = first_batch_date(land)
    early = Warehouse(spark, sf_dir, batch_dates=[first])
    H.run_hourly(store, H.landed_feeds(land), dimensions_of(early))
    return store, first


def replay_round(store: Store, dims: H.Dimensions, label: str) -> int:
    load_id = store.next_load_id()
    dims = dims.kept(store, load_id)
    replay_orders(store, dims, load_id)
    replay_tickets(store, dims, load_id)
    store.commit_load(load_id, "replay", label)
    return load_id


def replay_order_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders parked against the first copy, replayed against all copies."""
    store, _ = load_against_first_copy(spark, sf_dir, "replay_order_orphans")
    first_parked = store.read_snapshot(H.ORDER_ORPHANS, H.ORDER_ORPHAN_SCHEMA).select("order_id")
    load_id = replay_round(store, dimensions_of(Warehouse(spark, sf_dir)), "all copies")
    promoted = store.committed(H.ORDER_FACTS).where(F.col("load_id") == load_id).select(
        "order_id", "customer_sk", "driver_sk")
    still = store.read_snapshot(H.ORDER_ORPHANS, H.ORDER_ORPHAN_SCHEMA).select(
        "order_id", "rejection_reason")
    j = first_parked.join(promoted, "order_id", "left").join(still, "order_id", "left")
    return j.select("order_id", F.col("rejection_reason").isNull().alias("promoted"),
                    "customer_sk", "driver_sk",
                    F.coalesce("rejection_reason", F.lit("")).alias("still_missing"))


def replay_ticket_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickets parked against the first copy, replayed after the order replay."""
    store, _ = load_against_first_copy(spark, sf_dir, "replay_ticket_orphans")
    first_parked = store.read_snapshot(H.TICKET_ORPHANS, H.TICKET_ORPHAN_SCHEMA).select("ticket_id")
    load_id = replay_round(store, dimensions_of(Warehouse(spark, sf_dir)), "all copies")
    promoted = store.committed(H.TICKET_FACTS).where(F.col("load_id") == load_id).select(
        "ticket_id", "region_id")
    still = store.read_snapshot(H.TICKET_ORPHANS, H.TICKET_ORPHAN_SCHEMA).select(
        "ticket_id", "rejection_reason")
    j = first_parked.join(promoted, "ticket_id", "left").join(still, "ticket_id", "left")
    return j.select("ticket_id", F.col("rejection_reason").isNull().alias("promoted"), "region_id",
                    F.coalesce("rejection_reason", F.lit("")).alias("reason"))


def orphan_replay_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load against the first copy, then replay after each later copy joins the
    dimensions; report the round in which each valid order loaded."""
    store, first = load_against_first_copy(spark, sf_dir, "orphan_replay_rounds")
    land = Landing(spark, sf_dir)
    rounds = [(1, first)]
    seen = [first]
    for d in later_batch_dates(land, first):
        seen.append(d)
        dims = dimensions_of(Warehouse(spark, sf_dir, batch_dates=list(seen)))
        rounds.append((replay_round(store, dims, d), d))
    round_dates = spark.createDataFrame(rounds, "load_id bigint, loaded_on string").withColumn(
        "loaded_on", F.to_date("loaded_on"))
    loaded = store.committed(H.ORDER_FACTS).select("order_id", "load_id").join(
        F.broadcast(round_dates), "load_id")
    still = store.read_snapshot(H.ORDER_ORPHANS, H.ORDER_ORPHAN_SCHEMA).select(
        "order_id", "rejection_reason")
    valid = Warehouse(spark, sf_dir).valid_orders.select("order_id")
    j = valid.join(loaded, "order_id", "left").join(still, "order_id", "left")
    return j.select("order_id", "loaded_on",
                    F.coalesce("rejection_reason", F.lit("")).alias("missing"))


# ---------------------------------------------------------------- expected-result SQL

def _lookup_counts(name: str, table: str, key: str, cols: list[str]) -> str:
    return f"""
select batch_date, '{name}' as table_name, count(*) as rows_read,
  count(*) filter (where copy_no = 1 and {S.not_null(cols)}) as rows_clean
from {S.first_line(table, key)} group by 1"""


def _master_counts(name: str, table: str, valid: str, extra: str = "true") -> str:
    return f"""
select t.batch_date, '{name}' as table_name, count(*) as rows_read,
  count(*) filter (where v.line_no is not null and {extra}) as rows_clean
from {table} t left join {valid} v on v.source_file = t.source_file and v.line_no = t.line_no
group by 1"""


DAILY_MASTER_LOAD_SQL = "with " + ",".join([S.VALID_CUSTOMERS, S.VALID_DRIVERS, S.VALID_AGENTS,
                                            S.VALID_RESTAURANTS]) + """
, counts as (""" + " union all ".join([
    _lookup_counts("cities", "city_snapshot", "city_id",
                   ["city_id", "city_name", "country", "timezone"]),
    _lookup_counts("regions", "region_snapshot", "region_id",
                   ["region_id", "region_name", "city_id", "delivery_base_fee"]),
    _lookup_counts("segments", "segment_snapshot", "segment_id",
                   ["segment_id", "segment_name", "discount_pct", "priority_support"]),
    _lookup_counts("reasons", "reason_snapshot", "reason_id",
                   ["reason_id", "reason_name", "reason_category_id", "severity_level",
                    "typical_refund_pct"]),
    _lookup_counts("priorities", "priority_snapshot", "priority_id",
                   ["priority_id", "priority_code", "priority_name", "sla_first_response_min",
                    "sla_resolution_min"]),
    _master_counts("customers", "customer_snapshot", "valid_customers",
                   "exists (select 1 from segment_snapshot s where s.batch_date = t.batch_date "
                   "and s.segment_id = t.segment_id)"),
    _master_counts("restaurants", "restaurant_snapshot", "valid_restaurants",
                   "t.category_id between 1 and 10"),
    _master_counts("drivers", "driver_snapshot", "valid_drivers"),
    _master_counts("agents", "agent_snapshot", "valid_agents"),
]) + """)
select batch_date, table_name, rows_read, rows_clean, rows_read - rows_clean as rows_quarantined,
  'complete' as status
from counts
"""

FIRST_VALID_DATES = "with " + S.VALID_ORDERS + "," + S.DIMENSION_KEYS + """
, cf as (select customer_id, min(batch_date) as f from valid_customers group by 1),
df as (select driver_id, min(batch_date) as f from valid_drivers group by 1),
rf as (select restaurant_id, min(batch_date) as f from valid_restaurants group by 1),
af as (select agent_id, min(batch_date) as f from valid_agents group by 1),
first_copy as (select min(batch_date) as d from customer_snapshot),
orders as (
  select o.order_id, o.region_id, c.f as c_f, d.f as d_f, r.f as r_f,
    c.f is not null and d.f is not null and r.f is not null as loads_in_the_end,
    c.f = fc.d and d.f = fc.d and r.f = fc.d as loads_at_first,
    concat_ws(', ', case when c.f is null then 'Cust' end, case when r.f is null then 'Rest' end,
              case when d.f is null then 'Driv' end) as missing_in_the_end
  from valid_orders o cross join first_copy fc
  left join cf c on o.customer_id = c.customer_id
  left join df d on o.driver_id = d.driver_id
  left join rf r on o.restaurant_id = r.restaurant_id)"""

ORPHAN_REPLAY_ROUNDS_SQL = FIRST_VALID_DATES + """
select o.order_id,
  case when loads_in_the_end then greatest(fc.d, c_f, d_f, r_f) end as loaded_on,
  missing_in_the_end as missing
from orders o cross join first_copy fc
"""

REPLAY_ORDER_ORPHANS_SQL = FIRST_VALID_DATES + """
select o.order_id, loads_in_the_end as promoted,
  case when loads_in_the_end then k.customer_sk end as customer_sk,
  case when loads_in_the_end then dk.driver_sk end as driver_sk,
  missing_in_the_end as still_missing
from orders o
join valid_orders v on v.order_id = o.order_id
left join customer_keys k on v.customer_id = k.customer_id
left join driver_keys dk on v.driver_id = dk.driver_id
where not coalesce(loads_at_first, false)
"""

REPLAY_TICKET_ORPHANS_SQL = FIRST_VALID_DATES + "," + S.VALID_TICKETS + """
, judged as (
  select t.ticket_id, o.order_id is not null and o.loads_in_the_end as order_ok,
    coalesce(o.loads_at_first, false) as order_ok_first, a.f is not null as agent_ok,
    coalesce(a.f = fc.d, false) as agent_ok_first, o.region_id
  from valid_tickets t cross join first_copy fc
  left join orders o on t.order_id = o.order_id
  left join af a on t.agent_id = a.agent_id)
select ticket_id, order_ok and agent_ok as promoted,
  case when order_ok and agent_ok then region_id end as region_id,
  case when not order_ok then 'Missing Order' when not agent_ok then 'Missing Agent' else '' end
    as reason
from judged where not (order_ok_first and agent_ok_first)
"""
