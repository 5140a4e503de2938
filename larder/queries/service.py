"""Service-level reports: delivery punctuality, ticket deadlines, agents, drivers, refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder import contracts as K
from larder.functions import columns as C
from larder.plans.model import Warehouse
from larder.queries import warehouse_sql as S
from larder.sources.tables import ARRIVAL_ORDER, Landing
from larder.operators import facts as X
from larder.operators.backlog import open_tickets

MONEY = DecimalType(18, 2)
LATE_SHARE_THRESHOLD = 0.30


def delivery_sla_by_region(spark: SparkSession, sf_dir: str,
                           threshold: float = LATE_SHARE_THRESHOLD) -> DataFrame:
    """On-time delivery per region and day; groups whose late share exceeds the
    threshold are flagged as breached."""
    wh = Warehouse(spark, sf_dir)
    agg = wh.loaded_orders.groupBy("order_date", "region_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("is_on_time")).alias("late_orders"),
        F.avg("delivery_duration_min").alias("_avg"))
    late_rate = C.ratio("late_orders", "orders")
    return agg.select(
        "order_date", "region_id", "orders", "late_orders", late_rate.alias("late_rate"),
        F.col("_avg").cast(DecimalType(8, 2)).alias("avg_duration_min"),
        (late_rate > F.lit(threshold)).alias("breached"))


def ticket_sla_by_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First-response and resolution breach rates of loaded tickets per priority and day."""
    wh = Warehouse(spark, sf_dir)
    priorities = wh.latest(K.PRIORITIES).select("priority_id", "priority_code")
    t = wh.loaded_tickets
    agg = t.groupBy(F.col("created_date"), "priority_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("first_response_at_ts") > F.col("sla_first_due_at_ts"))
        .alias("first_response_breaches"),
        F.count_if(F.col("resolved_at_ts") > F.col("sla_resolve_due_at_ts"))
        .alias("resolution_breaches"),
        F.avg("delay_of_resolving").alias("_delay"))
    return agg.join(priorities, "priority_id", "left").select(
        "created_date", "priority_id", "priority_code", "tickets", "first_response_breaches",
        C.ratio("first_response_breaches", "tickets").alias("first_response_breach_rate"),
        "resolution_breaches",
        C.ratio("resolution_breaches", "tickets").alias("resolution_breach_rate"),
        F.col("_delay").cast(DecimalType(10, 2)).alias("avg_delay_min"))


def agent_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per agent: tickets, resolution breach rate, mean resolution minutes, refunds."""
    wh = Warehouse(spark, sf_dir)
    current = wh.versions(K.AGENTS).where("is_current").select("agent_id", "skill_level", "team_id")
    agg = wh.loaded_tickets.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("resolved_at_ts") > F.col("sla_resolve_due_at_ts")).alias("_breaches"),
        F.avg("resolve_from_creating_min").alias("_resolve"),
        F.sum("refund").cast(MONEY).alias("refunds"))
    return agg.join(current, "agent_id", "left").select(
        "agent_id", "skill_level", F.col("team_id").cast("bigint").alias("team_id"), "tickets",
        C.ratio("_breaches", "tickets").alias("resolution_breach_rate"),
        F.col("_resolve").cast(DecimalType(10, 2)).alias("avg_resolve_min"), "refunds")


def driver_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per driver and day: delivered orders, on-time share, mean minutes, reported rate."""
    wh = Warehouse(spark, sf_dir)
    reported = wh.valid_master(K.DRIVERS).select(
        "driver_id", F.col("batch_date").alias("order_date"),
        F.col("on_time_rate").cast("double").alias("reported_on_time_rate"))
    agg = wh.loaded_orders.groupBy("driver_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_on_time").alias("_on_time"),
        F.avg("delivery_duration_min").alias("_avg"))
    return agg.join(reported, ["driver_id", "order_date"], "left").select(
        "driver_id", "order_date", "orders", C.ratio("_on_time", "orders").alias("on_time_share"),
        F.col("_avg").cast(DecimalType(8, 2)).alias("avg_duration_min"), "reported_on_time_rate")


def ticket_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ticket, its status history rebuilt from events.

    One aggregate per ticket (conditional minima and a max_by), no per-ticket
    sort, so a ticket with many events never needs its events in one buffer.
    """
    land = Landing(spark, sf_dir)
    ev = land.feed(K.TICKET_EVENTS.table).withColumn("ts", C.parse_timestamp("event_ts"))
    ev = ev.where(F.col("event_id").isNotNull() & F.col("ticket_id").isNotNull()
                  & F.col("new_status").isNotNull() & F.col("ts").isNotNull())
    ev = X.first_per_key(ev, "event_id", ARRIVAL_ORDER)
    status = F.col("new_status")
    agg = ev.groupBy("ticket_id").agg(
        F.min(F.when(status == "Open", F.col("ts"))).alias("opened_at"),
        F.min(F.when(status == "InProgress", F.col("ts"))).alias("_responded"),
        F.min(F.when(status.isin("Resolved", "Closed"), F.col("ts"))).alias("_resolved"),
        F.count_if(status == "Reopened").alias("reopen_count"),
        F.max_by(status, F.struct("ts", "event_id")).alias("final_status"),
        F.count(F.lit(1)).alias("events"))
    return agg.select(
        "ticket_id", F.col("opened_at").cast("timestamp_ntz").alias("opened_at"),
        C.minutes_between("opened_at", "_responded").cast("int").alias("first_response_min"),
        C.minutes_between("opened_at", "_resolved").cast("int").alias("first_resolution_min"),
        F.col("reopen_count").cast("int").alias("reopen_count"), "final_status",
        F.col("events").cast("int").alias("events"))


def refunds_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickets and refunds per complaint reason beside the reason's typical refund share."""
    wh = Warehouse(spark, sf_dir)
    reasons = wh.latest(K.REASONS).select("reason_id", "reason_name", "reason_category_id",
                                          "typical_refund_pct")
    agg = wh.valid_tickets.groupBy("reason_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("refund") > 0).alias("tickets_refunded"),
        F.sum("refund").cast(MONEY).alias("refunds"))
    return agg.join(reasons, "reason_id", "left").select(
        "reason_id", "reason_name", "reason_category_id", "tickets", "tickets_refunded", "refunds",
        F.col("typical_refund_pct").cast("double").alias("typical_refund_pct"))


def open_ticket_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open tickets at the end of each hour per support team, and the age of the oldest."""
    wh = Warehouse(spark, sf_dir)
    teams = wh.versions(K.AGENTS).where("is_current").select("agent_id", "team_id")
    events = wh.valid_events.join(teams, "agent_id", "left").select(
        "ticket_id", "event_id", "new_status", "team_id", C.parse_timestamp("event_ts").alias("event_time"))
    hours = wh.event_feed.select(F.timestamp_add("HOUR", F.lit(1), "arrival_ts").alias("hour_end")).distinct()
    names = wh.latest(K.TEAMS, valid=False).select("team_id", "team_name")
    return open_tickets(events, hours).join(names, "team_id", "left").select(
        "hour_end", F.col("team_id").cast("bigint").alias("team_id"), "team_name", "open_tickets",
        "reopened_tickets", C.minutes_between("oldest", "hour_end").cast("bigint").alias("oldest_open_min"))


# ---------------------------------------------------------------- expected-result SQL

DELIVERY_SLA_BY_REGION_SQL = S.LOADED_ORDER_CTES + """
select order_date, region_id, count(*) as orders,
  count(*) filter (where minutes > 45) as late_orders,
  cast(cast(count(*) filter (where minutes > 45) / count(*) as varchar) as decimal(5,4)) as late_rate,
  cast(cast(avg(minutes) as varchar) as decimal(8,2)) as avg_duration_min,
  cast(cast(count(*) filter (where minutes > 45) / count(*) as varchar) as decimal(5,4)) > 0.30 as breached
from loaded_orders group by order_date, region_id
"""

TICKET_SLA_BY_PRIORITY_SQL = S.LOADED_TICKET_CTES + f"""
select t.created_date, t.priority_id, p.priority_code, count(*) as tickets,
  count(*) filter (where t.response_ts > t.first_due_ts) as first_response_breaches,
  cast(cast(count(*) filter (where t.response_ts > t.first_due_ts) / count(*) as varchar) as decimal(5,4))
    as first_response_breach_rate,
  count(*) filter (where t.resolved_ts > t.resolve_due_ts) as resolution_breaches,
  cast(cast(count(*) filter (where t.resolved_ts > t.resolve_due_ts) / count(*) as varchar) as decimal(5,4))
    as resolution_breach_rate,
  cast(cast(avg(t.delay) as varchar) as decimal(10,2)) as avg_delay_min
from loaded_tickets t left join {S.latest('priority_snapshot', 'priority_id')} p
  on t.priority_id = p.priority_id
group by 1, 2, 3
"""

AGENT_SCORECARD_SQL = S.LOADED_TICKET_CTES + """
, current_agent as (
  select k.agent_id, v.skill_level, v.team_id
  from agent_keys k join (select * from valid_agents) v
    on v.agent_id = k.agent_id and v.batch_date = k.start_date)
select t.agent_id, a.skill_level, a.team_id, count(*) as tickets,
  cast(cast(count(*) filter (where t.resolved_ts > t.resolve_due_ts) / count(*) as varchar) as decimal(5,4))
    as resolution_breach_rate,
  cast(cast(avg(t.resolve_min) as varchar) as decimal(10,2)) as avg_resolve_min,
  cast(sum(t.refund) as decimal(18,2)) as refunds
from loaded_tickets t left join current_agent a on t.agent_id = a.agent_id
group by 1, 2, 3
"""

DRIVER_PERFORMANCE_SQL = S.LOADED_ORDER_CTES + """
select o.driver_id, o.order_date, count(*) as orders,
  cast(cast(count(*) filter (where o.minutes <= 45) / count(*) as varchar) as decimal(5,4)) as on_time_share,
  cast(cast(avg(o.minutes) as varchar) as decimal(8,2)) as avg_duration_min,
  any_value(d.on_time_rate) as reported_on_time_rate
from loaded_orders o left join valid_drivers d
  on d.driver_id = o.driver_id and d.batch_date = o.order_date
group by 1, 2
"""

REFUNDS_BY_REASON_SQL = "with " + S.VALID_TICKETS + f"""
select t.reason_id, r.reason_name, r.reason_category_id, count(*) as tickets,
  count(*) filter (where t.refund > 0) as tickets_refunded,
  cast(sum(t.refund) as decimal(18,2)) as refunds, r.typical_refund_pct
from valid_tickets t left join {S.latest('reason_snapshot', 'reason_id')} r
  on t.reason_id = r.reason_id
group by 1, 2, 3, 7
"""

TICKET_LIFECYCLE_SQL = f"""
with ev as (
  select * from (
    select *, {S.ts('event_ts')} as ts, {S.arrival()}
    from ticket_event_feed
    where event_id is not null and ticket_id is not null and new_status is not null)
  where ts is not null
  qualify row_number() over (partition by event_id order by arrival_date, arrival_hour, source_file) = 1),
agg as (
  select ticket_id, min(ts) filter (where new_status = 'Open') as opened_at,
    min(ts) filter (where new_status = 'InProgress') as responded,
    min(ts) filter (where new_status in ('Resolved', 'Closed')) as resolved,
    count(*) filter (where new_status = 'Reopened') as reopen_count,
    arg_max(new_status, (ts, event_id)) as final_status, count(*) as events
  from ev group by 1)
select ticket_id, opened_at, cast(date_sub('minute', opened_at, responded) as integer) as first_response_min,
  cast(date_sub('minute', opened_at, resolved) as integer) as first_resolution_min,
  cast(reopen_count as integer) as reopen_count, final_status, cast(events as integer) as events
from agg
"""

OPEN_TICKET_BACKLOG_SQL = "with " + S.DIMENSION_KEYS + f""",
events as (
  select ticket_id, event_id, agent_id, new_status, {S.ts('event_ts')} as event_time
  from (select *, row_number() over (partition by source_file, event_id) as copy_no from ticket_event_feed)
  where copy_no = 1 and {S.not_null(["event_id", "ticket_id", "agent_id", "event_ts", "new_status", "notes"])}
    and {S.ts('event_ts')} is not null
  qualify row_number() over (partition by event_id order by source_file) = 1),
hours as (
  select distinct arrival_date + (arrival_hour + 1) * interval 1 hour as hour_end
  from (select {S.arrival()} from ticket_event_feed)),
states as (
  select h.hour_end, e.ticket_id, arg_max(e, (e.event_time, e.event_id)) as last, min(e.event_time) as first,
    bool_or(e.new_status = 'Reopened') as reopened
  from hours h join events e on e.event_time <= h.hour_end group by all),
teams as (
  select k.agent_id, v.team_id from agent_keys k
  join (select agent_id, arg_max(team_id, batch_date) as team_id from valid_agents group by 1) v using (agent_id))
select s.hour_end, t.team_id, n.team_name, count(*) as open_tickets,
  count(*) filter (where reopened) as reopened_tickets,
  date_sub('minute', min(first), hour_end) as oldest_open_min
from states s left join teams t on t.agent_id = s.last.agent_id
left join {S.latest('team_snapshot', 'team_id')} n on n.team_id = t.team_id
where s.last.new_status not in ('Resolved', 'Closed')
group by s.hour_end, t.team_id, n.team_name
"""
