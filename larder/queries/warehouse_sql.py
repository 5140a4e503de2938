"""Expected-result SQL (DuckDB dialect) for the shared building blocks of the reports.

Each report's expected-result SQL is one statement made of these common table
expressions plus its own final select.  They restate the validation and
loading rules independently of the DataFrame code, over tables registered under
their landed names (``order_feed``, ``customer_snapshot`` ...), and serve as
the tests' second opinion.
"""

from __future__ import annotations

TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
DATE_OR_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?"
EMAIL_RE = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+"
PHONE_RE = r"0(10|11|12|15)[0-9]{8}"
AGENT_PHONE_RE = r"(10|11|12|15)[0-9]{8}"
PLACEHOLDERS = "('', 'n/a', 'na', 'invalid', 'none', 'null', 'unknown', 'tbd')"


def ts(col: str) -> str:
    return (f"(case when regexp_full_match(trim({col}), '{TS_RE}') "
            f"then try_cast(replace(trim({col}), 'T', ' ') as timestamp) end)")


def date_ok(col: str) -> str:
    """A master-data date: not a placeholder, and an ISO date or date-time."""
    return (f"(lower(trim({col})) not in {PLACEHOLDERS} and regexp_full_match(trim({col}), "
            f"'{DATE_OR_TS_RE}') and try_cast(replace(trim({col}), 'T', ' ') as timestamp) "
            f"is not null)")


def arrival(col: str = "source_file") -> str:
    return (f"cast(regexp_extract({col}, 'stream/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) as date) "
            f"as arrival_date, cast(regexp_extract({col}, "
            f"'stream/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/([0-9]{{2}})/', 1) as integer) as arrival_hour")


def not_null(cols: list[str]) -> str:
    return " and ".join(f"{c} is not null" for c in cols)


ORDER_COLS = ["order_id", "customer_id", "restaurant_id", "driver_id", "region_id", "order_amount",
              "delivery_fee", "discount_amount", "total_amount", "order_status", "payment_method",
              "order_created_at", "delivered_at"]
TICKET_COLS = ["ticket_id", "order_id", "customer_id", "driver_id", "restaurant_id", "agent_id",
               "reason_id", "priority_id", "channel_id", "status", "refund_amount", "created_at",
               "first_response_at", "resolved_at", "sla_first_due_at", "sla_resolve_due_at"]
CUSTOMER_COLS = ["customer_id", "full_name", "email", "phone", "region_id", "segment_id",
                 "signup_date", "gender", "created_at", "updated_at"]
DRIVER_COLS = ["driver_id", "driver_name", "driver_phone", "national_id", "region_id", "shift",
               "vehicle_type", "hire_date", "rating_avg", "on_time_rate", "cancel_rate", "is_active",
               "created_at", "updated_at"]
AGENT_COLS = ["agent_id", "agent_name", "agent_email", "agent_phone", "team_id", "skill_level",
              "hire_date", "avg_handle_time_min", "resolution_rate", "csat_score", "is_active",
              "created_at", "updated_at"]
RESTAURANT_COLS = ["restaurant_id", "restaurant_name", "region_id", "category_id", "price_tier",
                   "rating_avg", "prep_time_avg_min", "is_active", "created_at", "updated_at"]


def first_line(table: str, key: str) -> str:
    return (f"(select *, row_number() over (partition by source_file, {key} order by line_no) "
            f"as copy_no from {table})")


VALID_ORDERS = f"""
orders_feed as (
  select *, {arrival()}, {ts('order_created_at')} as created_ts, {ts('delivered_at')} as delivered_ts,
    row_number() over (partition by source_file, order_id) as copy_no
  from order_feed),
valid_orders as (
  select * exclude (rn),
    cast(created_ts as date) as order_date,
    cast(total_amount as decimal(12,2)) as billed,
    date_sub('minute', created_ts, delivered_ts) as minutes
  from (select *, row_number() over (partition by order_id
                                     order by arrival_date, arrival_hour, source_file) as rn
        from orders_feed
        where copy_no = 1 and {not_null(ORDER_COLS)}
          and created_ts is not null and delivered_ts is not null
          and order_amount >= 0 and delivery_fee >= 0 and discount_amount >= 0
          and total_amount >= 0)
  where rn = 1)"""

VALID_CUSTOMERS = f"""
valid_customers as (
  select * from {first_line('customer_snapshot', 'customer_id')}
  where copy_no = 1 and {not_null(CUSTOMER_COLS)}
    and regexp_full_match(email, '{EMAIL_RE}') and regexp_full_match(phone, '{PHONE_RE}')
    and {date_ok('signup_date')} and {date_ok('created_at')})"""

VALID_DRIVERS = f"""
valid_drivers as (
  select * from {first_line('driver_snapshot', 'driver_id')}
  where copy_no = 1 and {not_null(DRIVER_COLS)}
    and regexp_full_match(driver_phone, '{PHONE_RE}')
    and rating_avg between 0 and 5 and on_time_rate between 0 and 1 and cancel_rate between 0 and 1
    and {date_ok('hire_date')} and {date_ok('created_at')})"""

VALID_AGENTS = f"""
valid_agents as (
  select * from {first_line('agent_snapshot', 'agent_id')}
  where copy_no = 1 and {not_null(AGENT_COLS)}
    and regexp_full_match(agent_email, '{EMAIL_RE}')
    and regexp_full_match(agent_phone, '{AGENT_PHONE_RE}')
    and resolution_rate between 0 and 1
    and {date_ok('hire_date')} and {date_ok('created_at')})"""

VALID_RESTAURANTS = f"""
valid_restaurants as (
  select * from {first_line('restaurant_snapshot', 'restaurant_id')}
  where copy_no = 1 and {not_null(RESTAURANT_COLS)}
    and rating_avg between 0 and 5 and {date_ok('created_at')})"""


def current_keys(valid: str, key: str, tracked_expr: str, name: str) -> str:
    """Current version start per key: the latest date whose tracked tuple differs
    from the previous valid date's (or the key's first date)."""
    return f"""
{name}_daily as (
  select {key}, batch_date, {tracked_expr} as tracked
  from (select *, row_number() over (partition by {key}, batch_date order by source_file, line_no)
                  as day_rn from {valid}) where day_rn = 1),
{name}_changes as (
  select *, lag(tracked) over (partition by {key} order by batch_date) as prev from {name}_daily),
{name}_keys as (
  select {key}, {key} * 100000 + (start_date - date '1970-01-01') as {name}_sk, start_date
  from (select {key}, max(batch_date) filter (where prev is null or prev <> tracked) as start_date
        from {name}_changes group by {key}))"""


def dec(col: str, precision: int, scale: int) -> str:
    """Half-up rounding of a double from its shortest decimal text, as 4.265 -> 4.27."""
    return f"cast(cast({col} as varchar) as decimal({precision},{scale}))"


def text(col: str) -> str:
    return f"coalesce(trim(cast({col} as varchar)), '')"


CUSTOMER_TRACKED = text("segment_id")
DRIVER_TRACKED = (f"concat_ws('|', {text('shift')}, {text('vehicle_type')}, "
                  f"cast({dec('rating_avg', 18, 2)} as varchar), "
                  f"cast({dec('on_time_rate', 18, 4)} as varchar), "
                  f"cast({dec('cancel_rate', 18, 4)} as varchar), {text('is_active')})")
AGENT_TRACKED = (f"concat_ws('|', {text('team_id')}, {text('skill_level')}, "
                 f"cast({dec('avg_handle_time_min', 18, 2)} as varchar), "
                 f"cast({dec('resolution_rate', 18, 4)} as varchar), "
                 f"cast({dec('csat_score', 18, 2)} as varchar), {text('is_active')})")

DIMENSION_KEYS = ",".join([
    VALID_CUSTOMERS, VALID_DRIVERS, VALID_AGENTS, VALID_RESTAURANTS,
    current_keys("valid_customers", "customer_id", CUSTOMER_TRACKED, "customer"),
    current_keys("valid_drivers", "driver_id", DRIVER_TRACKED, "driver"),
    current_keys("valid_agents", "agent_id", AGENT_TRACKED, "agent"),
    "\nrestaurant_keys as (select distinct restaurant_id from valid_restaurants)",
])

RESOLVED_ORDERS = f"""
resolved_orders as (
  select o.*, c.customer_sk, d.driver_sk, r.restaurant_id is not null as restaurant_known
  from valid_orders o
  left join customer_keys c on o.customer_id = c.customer_id
  left join driver_keys d on o.driver_id = d.driver_id
  left join restaurant_keys r on o.restaurant_id = r.restaurant_id),
loaded_orders as (
  select * from resolved_orders
  where customer_sk is not null and driver_sk is not null and restaurant_known)"""

VALID_TICKETS = f"""
tickets_feed as (
  select *, {arrival()}, {ts('created_at')} as created_ts, {ts('first_response_at')} as response_ts,
    {ts('resolved_at')} as resolved_ts, {ts('sla_first_due_at')} as first_due_ts,
    {ts('sla_resolve_due_at')} as resolve_due_ts,
    row_number() over (partition by source_file, ticket_id) as copy_no
  from ticket_feed),
valid_tickets as (
  select * exclude (rn), cast(created_ts as date) as created_date,
    cast(refund_amount as decimal(12,2)) as refund,
    greatest(0, date_sub('minute', resolve_due_ts, resolved_ts)) as delay,
    date_sub('minute', created_ts, resolved_ts) as resolve_min
  from (select *, row_number() over (partition by ticket_id
                                     order by arrival_date, arrival_hour, source_file) as rn
        from tickets_feed
        where copy_no = 1 and {not_null(TICKET_COLS)}
          and created_ts is not null and response_ts is not null and resolved_ts is not null
          and first_due_ts is not null and resolve_due_ts is not null and refund_amount >= 0)
  where rn = 1)"""

LOADED_TICKETS = f"""
resolved_tickets as (
  select t.*, o.order_id is not null as order_found, o.region_id as order_region_id,
    a.agent_sk, c.customer_sk, d.driver_sk
  from valid_tickets t
  left join (select order_id, region_id from loaded_orders) o on t.order_id = o.order_id
  left join agent_keys a on t.agent_id = a.agent_id
  left join customer_keys c on t.customer_id = c.customer_id
  left join driver_keys d on t.driver_id = d.driver_id),
loaded_tickets as (select * from resolved_tickets where order_found and agent_sk is not null)"""


def latest(table: str, key: str) -> str:
    """The latest daily row per key of a clean lookup table."""
    return (f"(select * exclude (lrn) from (select *, row_number() over (partition by {key} "
            f"order by batch_date desc, line_no) as lrn from {table}) where lrn = 1)")


LOADED_ORDER_CTES = "with " + ",".join([VALID_ORDERS, DIMENSION_KEYS, RESOLVED_ORDERS])
LOADED_TICKET_CTES = LOADED_ORDER_CTES + "," + VALID_TICKETS + "," + LOADED_TICKETS
