"""Dimension, calendar and personal-data jobs over the daily master copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder import contracts as K
from larder.functions import columns as C
from larder.operators import dimensions as D
from larder.operators import privacy as P
from larder.plans.model import Warehouse
from larder.queries import warehouse_sql as S
from larder.session import new_run_dir
from larder.sources.tables import Landing


def strip_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean driver rows without personal columns, in the driver dimension's layout."""
    wh = Warehouse(spark, sf_dir)
    out = P.strip_pii(wh.valid_master(K.DRIVERS), K.DRIVERS)
    return out.withColumn("hire_date", C.parse_date_or_timestamp("hire_date").cast("date"))


def pii_vault(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer vault after all daily copies, written apart from the warehouse."""
    wh = Warehouse(spark, sf_dir)
    vault = P.vault_history(wh.valid_master(K.CUSTOMERS), K.CUSTOMERS)
    path = new_run_dir(spark, "pii_vault") + "/vault/dim_customer_pii"
    vault.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("customer_id", "full_name", "email", "phone", "first_seen")


def drop_loaded_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert-only restaurant lookup: a key keeps the values of its first valid date."""
    wh = Warehouse(spark, sf_dir)
    valid = wh.valid_master(K.RESTAURANTS).select(
        "restaurant_id", "restaurant_name", "category_id", "price_tier", "rating_avg",
        "prep_time_avg_min", "is_active", "batch_date", "source_file", "line_no")
    first = D.insert_only(valid, K.RESTAURANTS)
    return first.select(
        F.col("restaurant_id").cast("bigint"), "restaurant_name", "category_id", "price_tier",
        F.col("rating_avg").cast(DecimalType(3, 2)).alias("rating_avg"),
        F.col("prep_time_avg_min").cast(DecimalType(5, 2)).alias("prep_time_avg_min"),
        "is_active", "inserted_on")


def scd1_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region lookup after upserting every daily copy in order."""
    wh = Warehouse(spark, sf_dir)
    latest = D.scd1_latest(wh.valid_master(K.REGIONS), K.REGIONS,
                           ["region_name", "city_id", "delivery_base_fee"])
    return latest.select("region_id", "region_name", "city_id",
                         F.col("delivery_base_fee").cast(DecimalType(8, 2)).alias("delivery_base_fee"),
                         "last_updated")


def scd2_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per driver and consecutive pair of daily copies: did a tracked column change?"""
    wh = Warehouse(spark, sf_dir)
    flagged = D.change_flags(D.daily_rows(wh.valid_master(K.DRIVERS), K.DRIVERS), K.DRIVERS)
    # Copy dates are one per daily load: a tiny table, joined by broadcast.
    copies = wh.master(K.DRIVERS).select("batch_date").distinct()
    copies = copies.withColumn("prev_copy", F.lag("batch_date").over(Window.orderBy("batch_date")))
    j = flagged.join(F.broadcast(copies), "batch_date")
    return j.where(F.col("prev_date") == F.col("prev_copy")).select(
        "driver_id", "batch_date", "changed", "changed_columns")


def customer_versions_on(wh: Warehouse, batch_date: str) -> DataFrame:
    rows = wh.valid_master(K.CUSTOMERS).where(F.col("batch_date") == F.to_date(F.lit(batch_date)))
    return D.scd2_versions(D.daily_rows(rows, K.CUSTOMERS), K.CUSTOMERS,
                           keep=["gender", "signup_date"])


def scd2_merge(spark: SparkSession, sf_dir: str, first: str = "2026-03-02",
               second: str = "2026-03-03") -> DataFrame:
    """Customer dimension from the first copy, then one copy merged into it."""
    wh = Warehouse(spark, sf_dir)
    dim = customer_versions_on(wh, first)
    incoming = D.daily_rows(wh.valid_master(K.CUSTOMERS).where(
        F.col("batch_date") == F.to_date(F.lit(second))), K.CUSTOMERS)
    merged = D.scd2_merge(dim, incoming, K.CUSTOMERS, second, keep=["gender", "signup_date"])
    return merged.select(
        "customer_id", F.col("segment_id").cast("bigint"), "gender",
        C.parse_date_or_timestamp("signup_date").cast("date").alias("signup_date"),
        "start_date", "end_date", "is_current")


def scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full driver history from all daily copies."""
    wh = Warehouse(spark, sf_dir)
    return wh.versions(K.DRIVERS).select(
        "driver_id", "start_date", "end_date", "is_current", "shift", "vehicle_type", "rating_avg",
        "on_time_rate", "cancel_rate", "is_active")


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    return wh.versions(K.AGENTS).select("agent_id", "start_date",
                                        F.col("surrogate_key").alias("agent_sk"))


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar spanning the order feed's creation dates."""
    orders = Landing(spark, sf_dir).table(K.ORDERS.table)
    days = orders.select(F.to_date(C.parse_timestamp("order_created_at")).alias("d"))
    bounds = days.agg(F.min("d").alias("start"), F.max("d").alias("end")).where("start is not null")
    return D.calendar_from_ranges(bounds)


def extend_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar grown for every batch date of the customer copies, in order."""
    dates = Landing(spark, sf_dir).table(K.CUSTOMERS.table).select("batch_date").distinct()
    return D.extend_dim_date(None, dates)


def current_dimension_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, sf_dir)
    parts = []
    for name, contract in (("customer", K.CUSTOMERS), ("driver", K.DRIVERS), ("agent", K.AGENTS)):
        parts.append(wh.versions(contract).where("is_current").select(
            F.lit(name).alias("dimension"), F.col(contract.key).alias("business_id"),
            "surrogate_key"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_dimension_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean customer rows in warehouse layout; their personal columns go to the vault."""
    wh = Warehouse(spark, sf_dir)
    valid = wh.valid_master(K.CUSTOMERS)
    vault = new_run_dir(spark, "customer_dimension_prepare") + "/vault/dim_customer_pii"
    P.vault_history(valid, K.CUSTOMERS).write.mode("overwrite").parquet(vault)
    out = P.strip_pii(valid, K.CUSTOMERS)
    return out.select("batch_date", "customer_id", F.col("segment_id").cast("bigint"), "gender",
                      C.parse_date_or_timestamp("signup_date").cast("date").alias("signup_date"))


def pii_masking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer contacts, partly masked, from each customer's latest copy."""
    df = Landing(spark, sf_dir).table(K.CUSTOMERS.table)
    latest = df.groupBy("customer_id").agg(
        F.max_by(F.struct("email", "phone"),
                 F.struct("batch_date", (-F.col("line_no")).alias("neg_line"))).alias("r"))
    return P.masked_contacts(latest.select("customer_id", "r.email", "r.phone"), "customer_id",
                             "email", "phone")


# ---------------------------------------------------------------- expected-result SQL

DIM_DATE_SQL = f"""
with bounds as (
  select min(cast({S.ts('order_created_at')} as date)) as lo,
         max(cast({S.ts('order_created_at')} as date)) as hi from order_feed),
days as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as d from bounds)
select cast(strftime(d, '%Y%m%d') as integer) as date_id, d as full_date,
  strftime(d, '%A') as day_of_week, cast(month(d) as integer) as month,
  strftime(d, '%B') as month_name, cast(quarter(d) as integer) as quarter,
  cast(year(d) as integer) as year, dayofweek(d) in (0, 6) as is_weekend
from days
"""

PII_MASKING_SQL = """
with latest as (
  select customer_id, email, phone from customer_snapshot
  qualify row_number() over (partition by customer_id order by batch_date desc, line_no) = 1)
select customer_id,
  case when email is null then null when strpos(email, '@') = 0 then '***'
       else left(split_part(email, '@', 1), 1) || '***' || substr(email, strpos(email, '@')) end
    as masked_email,
  case when phone is null then null
       else repeat('*', greatest(length(phone) - 2, 0)) || right(phone, 2) end as masked_phone
from latest
"""

CURRENT_DIMENSION_KEYS_SQL = "with " + S.DIMENSION_KEYS + """
select 'customer' as dimension, customer_id as business_id, customer_sk as surrogate_key
from customer_keys
union all select 'driver', driver_id, driver_sk from driver_keys
union all select 'agent', agent_id, agent_sk from agent_keys
"""

PII_VAULT_SQL = "with " + S.VALID_CUSTOMERS + """
select customer_id, full_name, email, phone, min(batch_date) as first_seen
from valid_customers group by 1, 2, 3, 4
"""

DROP_LOADED_KEYS_SQL = "with " + S.VALID_RESTAURANTS + f"""
select restaurant_id, restaurant_name, category_id, price_tier,
  {S.dec('rating_avg', 3, 2)} as rating_avg,
  cast(prep_time_avg_min as decimal(5,2)) as prep_time_avg_min, is_active,
  batch_date as inserted_on
from valid_restaurants
qualify row_number() over (partition by restaurant_id order by batch_date, source_file, line_no) = 1
"""

SCD2_HISTORY_SQL = "with " + S.DIMENSION_KEYS + f"""
, opened as (
  select c.driver_id, c.batch_date as start_date from driver_changes c
  where c.prev is null or c.prev <> c.tracked),
versions as (
  select driver_id, start_date,
    lead(start_date) over (partition by driver_id order by start_date) - 1 as end_date
  from opened)
select v.driver_id, v.start_date, v.end_date, v.end_date is null as is_current, d.shift,
  d.vehicle_type, {S.dec('d.rating_avg', 3, 2)} as rating_avg,
  {S.dec('d.on_time_rate', 5, 4)} as on_time_rate,
  {S.dec('d.cancel_rate', 5, 4)} as cancel_rate, d.is_active
from versions v join valid_drivers d on d.driver_id = v.driver_id and d.batch_date = v.start_date
"""

SURROGATE_KEYS_SQL = "with " + S.DIMENSION_KEYS + """
select agent_id, batch_date as start_date,
  agent_id * 100000 + (batch_date - date '1970-01-01') as agent_sk
from agent_changes where prev is null or prev <> tracked
"""

SCD1_UPSERT_SQL = """
with daily as (
  select *, lag(struct_pack(region_name, city_id, delivery_base_fee))
      over (partition by region_id order by batch_date) as prev
  from region_snapshot
  where region_id is not null and region_name is not null and city_id is not null
    and delivery_base_fee is not null
  qualify row_number() over (partition by source_file, region_id order by line_no) = 1)
select region_id, arg_max(region_name, batch_date) as region_name,
  arg_max(city_id, batch_date) as city_id,
  cast(arg_max(delivery_base_fee, batch_date) as decimal(8,2)) as delivery_base_fee,
  max(batch_date) filter (where prev is null or prev <> struct_pack(region_name, city_id,
                                                                     delivery_base_fee))
    as last_updated
from daily group by region_id
"""

STRIP_PII_SQL = "with " + S.VALID_DRIVERS + """
select batch_date, driver_id, shift, vehicle_type, cast(hire_date as date) as hire_date,
  rating_avg, on_time_rate, cancel_rate, is_active
from valid_drivers
"""

CUSTOMER_DIMENSION_PREPARE_SQL = "with " + S.VALID_CUSTOMERS + """
select batch_date, customer_id, segment_id, gender, cast(signup_date as date) as signup_date
from valid_customers
"""

SCD2_CHANGES_SQL = "with " + S.DIMENSION_KEYS + f"""
, copies as (select batch_date, lag(batch_date) over (order by batch_date) as prev_copy
             from (select distinct batch_date from driver_snapshot)),
daily as (
  select * from valid_drivers
  qualify row_number() over (partition by driver_id, batch_date order by source_file, line_no) = 1),
pairs as (
  select d.*, lag(d.batch_date) over w as prev_date,
    lag({S.text('d.shift')}) over w as p_shift, lag({S.text('d.vehicle_type')}) over w as p_vehicle,
    lag({S.dec('d.rating_avg', 18, 2)}) over w as p_rating,
    lag({S.dec('d.on_time_rate', 18, 4)}) over w as p_on_time,
    lag({S.dec('d.cancel_rate', 18, 4)}) over w as p_cancel,
    lag({S.text('d.is_active')}) over w as p_active
  from daily d window w as (partition by d.driver_id order by d.batch_date))
select p.driver_id, p.batch_date,
  concat_ws(',', case when p_rating <> {S.dec('rating_avg', 18, 2)} then 'rating_avg' end,
            case when p_on_time <> {S.dec('on_time_rate', 18, 4)} then 'on_time_rate' end,
            case when p_cancel <> {S.dec('cancel_rate', 18, 4)} then 'cancel_rate' end,
            case when p_shift <> {S.text('shift')} then 'shift' end,
            case when p_vehicle <> {S.text('vehicle_type')} then 'vehicle_type' end,
            case when p_active <> {S.text('is_active')} then 'is_active' end) <> '' as changed,
  concat_ws(',', case when p_rating <> {S.dec('rating_avg', 18, 2)} then 'rating_avg' end,
            case when p_on_time <> {S.dec('on_time_rate', 18, 4)} then 'on_time_rate' end,
            case when p_cancel <> {S.dec('cancel_rate', 18, 4)} then 'cancel_rate' end,
            case when p_shift <> {S.text('shift')} then 'shift' end,
            case when p_vehicle <> {S.text('vehicle_type')} then 'vehicle_type' end,
            case when p_active <> {S.text('is_active')} then 'is_active' end) as changed_columns
from pairs p join copies c on p.batch_date = c.batch_date
where p.prev_date = c.prev_copy
"""

EXTEND_DIM_DATE_SQL = """
with first_day as (select min(batch_date) as d from customer_snapshot),
days as (select cast(unnest(generate_series(d, cast(d + interval 5 year as date), interval 1 day))
                         as date) as d from first_day)
select cast(strftime(d, '%Y%m%d') as integer) as date_id, d as full_date,
  strftime(d, '%A') as day_of_week, cast(month(d) as integer) as month,
  strftime(d, '%B') as month_name, cast(quarter(d) as integer) as quarter,
  cast(year(d) as integer) as year, dayofweek(d) in (0, 6) as is_weekend
from days
"""

SCD2_MERGE_SQL = "with " + S.VALID_CUSTOMERS + """
, d1 as (select * from valid_customers where batch_date = date '2026-03-02'),
d2 as (select * from valid_customers where batch_date = date '2026-03-03'),
changed as (
  select d1.customer_id from d1 join d2 using (customer_id)
  where coalesce(trim(cast(d1.segment_id as varchar)), '')
     <> coalesce(trim(cast(d2.segment_id as varchar)), ''))
select customer_id, segment_id, gender, cast(signup_date as date) as signup_date,
  date '2026-03-02' as start_date,
  case when customer_id in (select customer_id from changed) then date '2026-03-02' end as end_date,
  customer_id not in (select customer_id from changed) as is_current
from d1
union all
select customer_id, segment_id, gender, cast(signup_date as date), date '2026-03-03', null, true
from d2
where customer_id in (select customer_id from changed)
   or customer_id not in (select customer_id from d1)
"""
