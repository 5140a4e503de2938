"""Revenue reports over loaded orders (and the refunds of their loaded tickets).

Refunds are summed per order before they meet the orders, so a ticket-heavy
order never fans out the revenue sum; every aggregate is a hash aggregate with
map-side partial combine, which keeps hot keys (one restaurant takes a tenth of
all orders) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder import contracts as K
from larder.functions import columns as C
from larder.functions.ranking import rank_by
from larder.plans.model import Warehouse
from larder.queries import warehouse_sql as S

MONEY = DecimalType(18, 2)


def refunds_per_order(wh: Warehouse) -> DataFrame:
    return wh.loaded_tickets.groupBy("order_id").agg(F.sum("refund").alias("order_refunds"))


def orders_with_refunds(wh: Warehouse) -> DataFrame:
    return wh.loaded_orders.join(refunds_per_order(wh), "order_id", "left").withColumn(
        "order_refunds", F.coalesce("order_refunds", F.lit(0).cast(MONEY)))


def revenue_measures() -> list:
    revenue = F.sum("order_amount_billed").cast(MONEY)
    refunds = F.sum("order_refunds").cast(MONEY)
    return [F.count(F.lit(1)).alias("orders"), revenue.alias("revenue"), refunds.alias("refunds")]


def daily_revenue_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, revenue, refunds, net revenue and on-time rate per order date and region."""
    wh = Warehouse(spark, sf_dir)
    regions = wh.latest(K.REGIONS).select("region_id", "region_name")
    agg = orders_with_refunds(wh).groupBy("order_date", "region_id").agg(
        *revenue_measures(), F.count_if("is_on_time").alias("_on_time"))
    return agg.join(regions, "region_id", "left").select(
        "order_date", "region_id", "region_name", "orders", "revenue", "refunds",
        (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"),
        C.ratio("_on_time", "orders").alias("on_time_rate"),
    )


def revenue_by_restaurant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, revenue, refunds and revenue rank per restaurant over the whole span."""
    wh = Warehouse(spark, sf_dir)
    agg = orders_with_refunds(wh).groupBy("restaurant_id").agg(*revenue_measures())
    ranked = rank_by(agg, "revenue", "revenue_rank")
    return ranked.select(
        "restaurant_id", "orders", "revenue", "refunds",
        (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"),
        (F.col("revenue") / F.col("orders")).cast(DecimalType(12, 2)).alias("avg_order_value"),
        "revenue_rank",
    )


def segment_on_date(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Segment of each order's customer as of the order date (type 2 range join).

    Versions are few per customer, so the equi-join on customer_id followed by a
    date-range filter touches only that customer's versions; an order dated before
    the first version takes the first version.
    """
    v = wh.versions(K.CUSTOMERS).select(
        "customer_id", "start_date", "end_date", "segment_id",
        (F.row_number().over(Window.partitionBy("customer_id").orderBy("start_date")) == 1)
        .alias("_first"))
    j = orders.join(v, "customer_id", "inner").where(
        ((F.col("order_date") >= F.col("start_date")) | F.col("_first"))
        & (F.col("end_date").isNull() | (F.col("order_date") <= F.col("end_date"))))
    return j.drop("start_date", "end_date", "_first")


def revenue_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded orders, distinct customers and revenue per order date and segment."""
    wh = Warehouse(spark, sf_dir)
    segments = wh.latest(K.SEGMENTS).select("segment_id", "segment_name")
    tagged = segment_on_date(wh, wh.loaded_orders.select("order_id", "customer_id", "order_date",
                                                         "order_amount_billed"))
    agg = tagged.groupBy("order_date", "segment_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_amount_billed").cast(MONEY).alias("revenue"))
    return agg.join(segments, "segment_id", "left").select(
        "order_date", "segment_id", "segment_name", "orders", "customers", "revenue")


def payment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of loaded orders and revenue by payment method per city and day."""
    wh = Warehouse(spark, sf_dir)
    regions = wh.latest(K.REGIONS).select("region_id", "city_id")
    agg = wh.loaded_orders.join(regions, "region_id", "left").groupBy(
        "order_date", "city_id", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount_billed").cast(MONEY).alias("revenue"))
    day_city = Window.partitionBy("order_date", "city_id")
    return agg.select(
        "order_date", "city_id", "payment_method", "orders", "revenue",
        C.ratio(F.col("orders"), F.sum("orders").over(day_city)).alias("order_share"))


def top_customers(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the most loaded orders, then highest spend."""
    wh = Warehouse(spark, sf_dir)
    agg = wh.loaded_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount_billed").cast(MONEY).alias("spend"))
    # A top-k report: the global ordering runs over one row per customer and
    # Spark plans the limit as a per-partition top-k before the final merge.
    top = agg.orderBy(F.desc("orders"), F.desc("spend"), F.asc("customer_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("orders"), F.desc("spend"), F.asc("customer_id"))).cast("int"))
    current = wh.versions(K.CUSTOMERS).where("is_current").select("customer_id", "segment_id")
    return ranked.join(current, "customer_id", "left").select(
        "customer_id", "rank", "orders", "spend", "segment_id")


# ---------------------------------------------------------------- expected-result SQL


DAILY_REVENUE_BY_REGION_SQL = S.LOADED_TICKET_CTES + f"""
, order_refunds as (select order_id, sum(refund) as order_refunds from loaded_tickets group by 1)
select o.order_date, o.region_id, r.region_name, count(*) as orders,
  cast(sum(o.billed) as decimal(18,2)) as revenue,
  cast(sum(coalesce(f.order_refunds, 0)) as decimal(18,2)) as refunds,
  cast(sum(o.billed) - sum(coalesce(f.order_refunds, 0)) as decimal(18,2)) as net_revenue,
  cast(cast(count(*) filter (where o.minutes <= 45) / count(*) as varchar) as decimal(5,4)) as on_time_rate
from loaded_orders o left join order_refunds f on o.order_id = f.order_id
left join {S.latest('region_snapshot', 'region_id')} r on o.region_id = r.region_id
group by o.order_date, o.region_id, r.region_name
"""

REFUNDS_PER_ORDER_SQL = """
, order_refunds as (select order_id, sum(refund) as order_refunds from loaded_tickets group by 1)"""

REVENUE_BY_RESTAURANT_SQL = S.LOADED_TICKET_CTES + REFUNDS_PER_ORDER_SQL + """
, agg as (
  select o.restaurant_id, count(*) as orders, cast(sum(o.billed) as decimal(18,2)) as revenue,
    cast(sum(coalesce(f.order_refunds, 0)) as decimal(18,2)) as refunds
  from loaded_orders o left join order_refunds f on o.order_id = f.order_id
  group by o.restaurant_id)
select restaurant_id, orders, revenue, refunds, cast(revenue - refunds as decimal(18,2)) as net_revenue,
  cast(cast(cast(revenue as double) / orders as varchar) as decimal(12,2)) as avg_order_value,
  cast(rank() over (order by revenue desc) as integer) as revenue_rank
from agg
"""

PAYMENT_MIX_SQL = S.LOADED_ORDER_CTES + f"""
, agg as (
  select o.order_date, r.city_id, o.payment_method, count(*) as orders,
    cast(sum(o.billed) as decimal(18,2)) as revenue
  from loaded_orders o left join {S.latest('region_snapshot', 'region_id')} r
    on o.region_id = r.region_id
  group by 1, 2, 3)
select order_date, city_id, payment_method, orders, revenue,
  cast(cast(orders / sum(orders) over (partition by order_date, city_id) as varchar) as decimal(5,4)) as order_share
from agg
"""

TOP_CUSTOMERS_SQL = S.LOADED_ORDER_CTES + """
, agg as (
  select customer_id, count(*) as orders, cast(sum(billed) as decimal(18,2)) as spend
  from loaded_orders group by 1),
ranked as (
  select *, cast(row_number() over (order by orders desc, spend desc, customer_id) as integer) as rank
  from agg)
select r.customer_id, r.rank, r.orders, r.spend, v.segment_id
from ranked r
left join customer_keys k on r.customer_id = k.customer_id
left join (select customer_id, batch_date, any_value(segment_id) as segment_id
           from valid_customers group by 1, 2) v
  on v.customer_id = k.customer_id and v.batch_date = k.start_date
where r.rank <= 100
"""

REVENUE_BY_SEGMENT_SQL = S.LOADED_ORDER_CTES + f"""
, versions as (
  select customer_id, batch_date as start_date,
    lead(batch_date) over (partition by customer_id order by batch_date) - 1 as end_date,
    row_number() over (partition by customer_id order by batch_date) = 1 as is_first,
    v.segment_id
  from customer_changes c
  join (select customer_id, batch_date, any_value(segment_id) as segment_id
        from valid_customers group by 1, 2) v using (customer_id, batch_date)
  where prev is null or prev <> tracked),
tagged as (
  select o.*, v.segment_id from loaded_orders o join versions v
    on o.customer_id = v.customer_id
   and (o.order_date >= v.start_date or v.is_first)
   and (v.end_date is null or o.order_date <= v.end_date))
select t.order_date, t.segment_id, s.segment_name, count(*) as orders,
  count(distinct t.customer_id) as customers, cast(sum(t.billed) as decimal(18,2)) as revenue
from tagged t left join {S.latest('segment_snapshot', 'segment_id')} s on t.segment_id = s.segment_id
group by 1, 2, 3
"""
