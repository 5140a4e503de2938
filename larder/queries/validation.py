"""Validation reports: each check on its own, the schema and business splits, metrics.

Every report is the validation operators applied to a landed table; the per
column reports stack (row, column) pairs with ``inline`` over an array of
candidate failures, so one pass over the table yields all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import contracts as K
from larder.functions import columns as C
from larder.operators import dimensions as D
from larder.operators import facts as X
from larder.operators import quality as Q
from larder.queries import warehouse_sql as S
from larder.sources.tables import Landing


def failing_pairs(df: DataFrame, keep: list[Column], candidates: list[tuple[str, Column, str]]
                  ) -> DataFrame:
    """One row per failing (row, column): ``keep`` columns plus column and reason.

    ``candidates`` are (column name, failure predicate, reason text).
    """
    arr = F.filter(F.array(*[
        F.when(fails, F.struct(F.lit(name).alias("column"), F.lit(reason).alias("reason")))
        for name, fails, reason in candidates
    ]), lambda x: x.isNotNull())
    return df.select(*keep, F.inline(arr))


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order feed rows with at least one null required column and the null list."""
    df = Landing(spark, sf_dir).table(K.ORDERS.table)
    reason = F.trim(Q.null_reason(K.ORDERS))
    return df.select("source_file", "order_id", reason.alias("reason")).where("reason != ''")


def check_duplicate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer rows after the first with the same key in the same file."""
    df = Landing(spark, sf_dir).table(K.CUSTOMERS.table)
    w = Window.partitionBy("source_file", "customer_id").orderBy("line_no")
    return (df.select("source_file", "line_no", "customer_id",
                      F.first("line_no").over(w).alias("first_line_no"),
                      F.row_number().over(w).alias("_n"))
            .where("_n > 1").drop("_n"))


def check_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order time values that are not a real ISO instant."""
    df = Landing(spark, sf_dir).table(K.ORDERS.table)
    cands = [(c, F.col(c).isNotNull() & C.parse_timestamp(c).isNull(),
              f"dtype_fail:{c}(datetime64[ns]);") for c in ("order_created_at", "delivered_at")]
    return failing_pairs(df, [F.col("source_file"), F.col("order_id")], cands)


def schema_validate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schema checks on the order feed: each row clean or rejected with its reason."""
    df = Q.schema_check(Landing(spark, sf_dir).table(K.ORDERS.table), K.ORDERS)
    return df.select("source_file", "order_id", F.col("schema_reason").isNull().alias("is_clean"),
                     F.col("schema_reason").alias("reason"))


MASTER_TABLES = {"customers": K.CUSTOMERS, "drivers": K.DRIVERS, "agents": K.AGENTS,
                 "restaurants": K.RESTAURANTS}


def rule_failures(spark: SparkSession, sf_dir: str, tables: dict[str, str], check: str,
                  by_column: bool = False) -> DataFrame:
    """Rows of master tables failing one business rule, for the named columns."""
    land = Landing(spark, sf_dir)
    parts = []
    for table, column in tables.items():
        contract = MASTER_TABLES[table]
        df = land.table(contract.table)
        r = next(r for r in Q.RULES if r.check == check and column in r.columns)
        c = F.col(column)
        out = df.where(c.isNotNull() & r.fails(c)).select(
            F.lit(table).alias("table_name"), "source_file", "line_no",
            *([F.lit(column).alias("column")] if by_column else []),
            F.lit(f"{check}:{column}{r.detail}").alias("reason"))
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def check_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rule_failures(spark, sf_dir, {"customers": "email", "agents": "agent_email"},
                         "email_invalid")


def check_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rule_failures(spark, sf_dir, {"customers": "phone", "drivers": "driver_phone"},
                         "phone_invalid")


def check_agent_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = Landing(spark, sf_dir).table(K.AGENTS.table)
    rule = next(r for r in Q.RULES if "agent_phone" in r.columns)
    c = F.col("agent_phone")
    return df.where(c.isNotNull() & rule.fails(c)).select(
        "source_file", "line_no", "agent_id", F.lit("phone_invalid:agent_phone").alias("reason"))


def check_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rule_failures(spark, sf_dir, {"drivers": "rating_avg", "restaurants": "rating_avg"},
                         "rating_out_of_range")


def check_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    land = Landing(spark, sf_dir)
    rule = next(r for r in Q.RULES if r.check == "rate_out_of_range")
    parts = []
    for table, cols in (("drivers", ["on_time_rate", "cancel_rate"]), ("agents", ["resolution_rate"])):
        df = land.table(MASTER_TABLES[table].table)
        cands = [(c, F.col(c).isNotNull() & rule.fails(F.col(c)), f"rate_out_of_range:{c}{rule.detail}")
                 for c in cols]
        parts.append(failing_pairs(df, [F.lit(table).alias("table_name"), F.col("source_file"),
                                        F.col("line_no")], cands))
    return parts[0].unionByName(parts[1])


def check_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    land = Landing(spark, sf_dir)
    rule = next(r for r in Q.RULES if r.check == "negative_amount")
    parts = []
    for contract, id_col in ((K.ORDERS, "order_id"), (K.TICKETS, "ticket_id")):
        df = land.table(contract.table)
        cols = [c for c in contract.column_names if c in rule.columns]
        cands = [(c, F.col(c).isNotNull() & rule.fails(F.col(c)), f"negative_amount:{c}") for c in cols]
        parts.append(failing_pairs(df, [F.lit(contract.name).alias("table_name"),
                                        F.col("source_file"), F.col(id_col).alias("record_id")], cands))
    return parts[0].unionByName(parts[1])


def check_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = Landing(spark, sf_dir).table(K.TICKETS.table)
    cands = [(c, F.col(c).isNotNull() & Q.date_fails(F.col(c), "ts"), f"invalid_date:{c}")
             for c in X.TICKET_TIMES]
    return failing_pairs(df, [F.col("source_file"), F.col("ticket_id")], cands)


def business_validate_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business rules on schema-clean driver rows, every failure in one reason."""
    df = Landing(spark, sf_dir).table(K.DRIVERS.table)
    flagged = df.withColumn("_dup", Q.duplicate_flag(df, K.DRIVERS))
    schema_clean = flagged.where((Q.null_reason(K.DRIVERS) == "") & ~F.col("_dup")).drop("_dup")
    checked = Q.business_check(schema_clean, contract=K.DRIVERS)
    return checked.select("source_file", "line_no",
                          F.col("business_reason").isNull().alias("is_clean"),
                          F.col("business_reason").alias("reason"))


def union_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schema and business rejects of the order feed as one bag of rows."""
    v = Q.validate(Landing(spark, sf_dir).table(K.ORDERS.table), K.ORDERS)
    schema = v.where("stage = 'schema'").select("source_file", "order_id", F.lit("schema").alias("stage"))
    business = v.where("stage = 'business'").select("source_file", "order_id",
                                                     F.lit("business").alias("stage"))
    return Q.union_rejects(schema, business)


def schema_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    v = Q.schema_check(Landing(spark, sf_dir).table(K.ORDERS.table), K.ORDERS)
    return Q.schema_metrics(v, K.ORDERS)


def business_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business rule failures per table, batch date, check and column."""
    land = Landing(spark, sf_dir)
    parts = []
    for name, contract in MASTER_TABLES.items():
        v = Q.schema_check(land.table(contract.table), contract)
        v = Q.business_check(v.where(F.col("schema_reason").isNull()), contract=contract)
        parts.append(Q.business_metrics(v.withColumn("table_name", F.lit(name)),
                                        ["table_name", "batch_date"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "batch_date", "check", "column", "failures")


def batch_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read, clean and quarantined per master table and batch date."""
    land = Landing(spark, sf_dir)
    parts = []
    for name, contract in MASTER_TABLES.items():
        v = Q.validate(land.table(contract.table), contract)
        parts.append(v.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if("is_clean").alias("rows_clean"))
            .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "batch_date", "rows_read", "rows_clean",
                      (F.col("rows_read") - F.col("rows_clean")).alias("rows_quarantined"),
                      (F.col("rows_clean") > 0).alias("success"),
                      F.lit(None).cast("string").alias("error"))


def conform_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast order rows to warehouse types; a value that does not fit rejects the row."""
    df = Landing(spark, sf_dir).table(K.ORDERS.table)
    full = df.where(" and ".join(f"{c} is not null" for c in K.ORDERS.required))
    typed = {
        **{c: X.as_long(c) for c in ("customer_id", "restaurant_id", "driver_id", "region_id")},
        **{c: X.money(c) for c in ("order_amount", "delivery_fee", "discount_amount", "total_amount")},
        **{c: C.parse_timestamp(c) for c in ("order_created_at", "delivered_at")},
    }
    ok = F.lit(True)
    for expr in typed.values():
        ok = ok & expr.isNotNull()
    return full.select(
        "source_file", "order_id", ok.alias("ok"),
        F.when(ok, typed["order_amount"]).alias("order_amount"),
        F.when(ok, typed["total_amount"]).alias("total_amount"),
        F.when(ok, typed["order_created_at"]).alias("order_created_at"),
        F.when(ok, typed["delivered_at"]).alias("delivered_at"),
    )


def dimension_fk_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer segments and restaurant categories that refer to no known lookup row."""
    land = Landing(spark, sf_dir)
    return D.segment_violations(land.table(K.CUSTOMERS.table), land.table(K.SEGMENTS.table)) \
        .unionByName(D.category_violations(land.table(K.RESTAURANTS.table)))



# ---------------------------------------------------------------- expected-result SQL

ORDER_NULLS = " || ".join(f"case when {c} is null then 'Null: {c}; ' else '' end"
                          for c in S.ORDER_COLS)

CHECK_NOT_NULL_SQL = f"""
select source_file, order_id, trim({ORDER_NULLS}) as reason
from order_feed where {' or '.join(f'{c} is null' for c in S.ORDER_COLS)}
"""

CHECK_TIMESTAMP_SQL = " union all ".join(f"""
select source_file, order_id, '{c}' as "column", 'dtype_fail:{c}(datetime64[ns]);' as reason
from order_feed where {c} is not null and {S.ts(c)} is null""" for c in
                                         ("order_created_at", "delivered_at"))

SCHEMA_VALIDATE_ORDERS_SQL = f"""
with flagged as (
  select source_file, order_id, {ORDER_NULLS} as nulls,
    row_number() over (partition by source_file, order_id) > 1 as dup,
    (case when order_created_at is not null and {S.ts('order_created_at')} is null
          then 'dtype_fail:order_created_at(datetime64[ns]);' else '' end ||
     case when delivered_at is not null and {S.ts('delivered_at')} is null
          then 'dtype_fail:delivered_at(datetime64[ns]);' else '' end) as dtype
  from order_feed),
reasons as (
  select source_file, order_id,
    trim(nulls || case when dup then 'duplicate:order_id' else '' end ||
         case when nulls = '' and not dup then dtype else '' end) as r
  from flagged)
select source_file, order_id, r = '' as is_clean, nullif(r, '') as reason from reasons
"""


def _rule_sql(table: str, name: str, column: str, failing: str, reason: str) -> str:
    return (f"select '{name}' as table_name, source_file, line_no, '{reason}' as reason "
            f"from {table} where {column} is not null and {failing}")


CHECK_EMAIL_SQL = " union all ".join([
    _rule_sql("customer_snapshot", "customers", "email",
              f"not regexp_full_match(email, '{S.EMAIL_RE}')", "email_invalid:email"),
    _rule_sql("agent_snapshot", "agents", "agent_email",
              f"not regexp_full_match(agent_email, '{S.EMAIL_RE}')", "email_invalid:agent_email")])

CHECK_PHONE_SQL = " union all ".join([
    _rule_sql("customer_snapshot", "customers", "phone",
              f"not regexp_full_match(phone, '{S.PHONE_RE}')", "phone_invalid:phone"),
    _rule_sql("driver_snapshot", "drivers", "driver_phone",
              f"not regexp_full_match(driver_phone, '{S.PHONE_RE}')", "phone_invalid:driver_phone")])

CHECK_AGENT_PHONE_SQL = f"""
select source_file, line_no, agent_id, 'phone_invalid:agent_phone' as reason from agent_snapshot
where agent_phone is not null and not regexp_full_match(agent_phone, '{S.AGENT_PHONE_RE}')
"""

CHECK_RATING_SQL = " union all ".join([
    _rule_sql(t, n, "rating_avg", "(rating_avg < 0 or rating_avg > 5)",
              "rating_out_of_range:rating_avg(0.0-5.0)")
    for t, n in (("driver_snapshot", "drivers"), ("restaurant_snapshot", "restaurants"))])

CHECK_RATE_SQL = " union all ".join(
    f"select '{n}' as table_name, source_file, line_no, '{c}' as \"column\", "
    f"'rate_out_of_range:{c}(0.0-1.0)' as reason from {t} "
    f"where {c} is not null and ({c} < 0 or {c} > 1)"
    for t, n, c in (("driver_snapshot", "drivers", "on_time_rate"),
                    ("driver_snapshot", "drivers", "cancel_rate"),
                    ("agent_snapshot", "agents", "resolution_rate")))

CHECK_AMOUNT_SQL = " union all ".join(
    f"select '{n}' as table_name, source_file, {k} as record_id, '{c}' as \"column\", "
    f"'negative_amount:{c}' as reason from {t} where {c} < 0"
    for t, n, k, cols in (("order_feed", "orders", "order_id",
                           ("order_amount", "delivery_fee", "discount_amount", "total_amount")),
                          ("ticket_feed", "tickets", "ticket_id", ("refund_amount",)))
    for c in cols)

CHECK_DATE_SQL = " union all ".join(
    f"select source_file, ticket_id, '{c}' as \"column\", 'invalid_date:{c}' as reason "
    f"from ticket_feed where {c} is not null and (lower(trim({c})) in {S.PLACEHOLDERS} "
    f"or {S.ts(c)} is null)"
    for c in ("created_at", "first_response_at", "resolved_at", "sla_first_due_at",
              "sla_resolve_due_at"))

CHECK_DUPLICATE_KEY_SQL = """
select source_file, line_no, customer_id,
  first_value(line_no) over (partition by source_file, customer_id order by line_no) as first_line_no
from customer_snapshot
qualify row_number() over (partition by source_file, customer_id order by line_no) > 1
"""

DIMENSION_FK_CHECK_SQL = """
select 'customers' as table_name, c.source_file, c.line_no, 'segment_id' as "column",
  c.segment_id as value
from customer_snapshot c
where not exists (select 1 from segment_snapshot s
                  where s.batch_date = c.batch_date and s.segment_id = c.segment_id)
union all
select 'restaurants', source_file, line_no, 'category_id', category_id from restaurant_snapshot
where category_id is null or category_id not between 1 and 10
"""

UNION_REJECTS_SQL = "with " + S.VALID_ORDERS.split("valid_orders as (")[0].rstrip().rstrip(",") + f"""
, staged as (
  select source_file, order_id,
    not ({S.not_null(S.ORDER_COLS)}) or copy_no > 1 or created_ts is null or delivered_ts is null
      as schema_reject,
    order_amount < 0 or delivery_fee < 0 or discount_amount < 0 or total_amount < 0
      as business_reject
  from orders_feed)
select source_file, order_id, case when schema_reject then 'schema' else 'business' end as stage
from staged where schema_reject or business_reject
"""

BUSINESS_VALIDATE_DRIVERS_SQL = f"""
with schema_clean as (
  select * from {S.first_line('driver_snapshot', 'driver_id')}
  where copy_no = 1 and {S.not_null(S.DRIVER_COLS)}),
reasons as (
  select source_file, line_no, concat_ws('; ',
    case when not regexp_full_match(driver_phone, '{S.PHONE_RE}') then 'phone_invalid:driver_phone' end,
    case when rating_avg < 0 or rating_avg > 5 then 'rating_out_of_range:rating_avg(0.0-5.0)' end,
    case when on_time_rate < 0 or on_time_rate > 1 then 'rate_out_of_range:on_time_rate(0.0-1.0)' end,
    case when cancel_rate < 0 or cancel_rate > 1 then 'rate_out_of_range:cancel_rate(0.0-1.0)' end,
    case when not {S.date_ok('hire_date')} then 'invalid_date:hire_date' end,
    case when not {S.date_ok('created_at')} then 'invalid_date:created_at' end) as r
  from schema_clean)
select source_file, line_no, r = '' as is_clean, nullif(r, '') as reason from reasons
"""

BATCH_QUALITY_SQL = "with " + ",".join([S.VALID_CUSTOMERS, S.VALID_DRIVERS, S.VALID_AGENTS,
                                        S.VALID_RESTAURANTS]) + " " + " union all ".join(f"""
select '{name}' as table_name, t.batch_date, count(*) as rows_read,
  (select count(*) from {valid} v where v.batch_date = t.batch_date) as rows_clean,
  count(*) - (select count(*) from {valid} v where v.batch_date = t.batch_date) as rows_quarantined,
  (select count(*) from {valid} v where v.batch_date = t.batch_date) > 0 as success,
  cast(null as varchar) as error
from {table} t group by t.batch_date""" for name, table, valid in (
    ("customers", "customer_snapshot", "valid_customers"),
    ("drivers", "driver_snapshot", "valid_drivers"),
    ("agents", "agent_snapshot", "valid_agents"),
    ("restaurants", "restaurant_snapshot", "valid_restaurants")))

CONFORM_TYPES_SQL = f"""
with typed as (
  select source_file, order_id,
    {S.ts('order_created_at')} as created, {S.ts('delivered_at')} as delivered,
    cast(order_amount as decimal(12,2)) as amount, cast(total_amount as decimal(12,2)) as total,
    abs(order_amount) < 1e10 and abs(delivery_fee) < 1e10 and abs(discount_amount) < 1e10
      and abs(total_amount) < 1e10 as fits
  from order_feed where {S.not_null(S.ORDER_COLS)})
select source_file, order_id, fits and created is not null and delivered is not null as ok,
  case when fits and created is not null and delivered is not null then amount end as order_amount,
  case when fits and created is not null and delivered is not null then total end as total_amount,
  case when fits and created is not null and delivered is not null then created end
    as order_created_at,
  case when fits and created is not null and delivered is not null then delivered end
    as delivered_at
from typed
"""

SCHEMA_METRICS_SQL = f"""
with flagged as (
  select source_file, {", ".join(S.ORDER_COLS)},
    row_number() over (partition by source_file, order_id) > 1 as dup,
    not ({S.not_null(S.ORDER_COLS)}) as has_null
  from order_feed),
checked as (
  select *,
    not has_null and not dup and {S.ts('order_created_at')} is null as bad_created,
    not has_null and not dup and {S.ts('delivered_at')} is null as bad_delivered
  from flagged),
per_file as (
  select source_file, count(*) as rows_in,
    count(*) filter (where has_null or dup or bad_created or bad_delivered) as rows_rejected,
    {", ".join(f"count(*) filter (where {c} is null) as n_{c}" for c in S.ORDER_COLS)},
    count(*) filter (where dup) as dups,
    count(*) filter (where bad_created) as dt_created,
    count(*) filter (where bad_delivered) as dt_delivered
  from checked group by 1),
stacked as (
  select source_file, 'rows_in' as metric, null as "column", rows_in as value from per_file
  union all select source_file, 'rows_rejected', null, rows_rejected from per_file
  {"".join(f" union all select source_file, 'nulls', '{c}', n_{c} from per_file" for c in S.ORDER_COLS)}
  union all select source_file, 'duplicates', 'order_id', dups from per_file
  union all select source_file, 'dtype_fail', 'order_created_at', dt_created from per_file
  union all select source_file, 'dtype_fail', 'delivered_at', dt_delivered from per_file)
select * from stacked where metric in ('rows_in', 'rows_rejected') or value > 0
"""


def _failures(table: str, name: str, key: str, cols: list[str], checks: list[tuple[str, str, str]]
              ) -> tuple[str, str]:
    """Failures per check and column over schema-clean rows of one master table."""
    parts = [f"select '{name}' as table_name, batch_date, '{check}' as \"check\", '{col}' as "
             f"\"column\", count(*) filter (where {col} is not null and {fails}) as failures "
             f"from clean_{name} group by batch_date" for check, col, fails in checks]
    clean = (f"clean_{name} as (select * from {S.first_line(table, key)} where copy_no = 1 and "
             f"{S.not_null(cols)})")
    return clean, " union all ".join(parts)


def _date_fail(col: str) -> str:
    return f"not {S.date_ok(col)}"


_BUSINESS = [
    _failures("customer_snapshot", "customers", "customer_id", S.CUSTOMER_COLS, [
        ("email_invalid", "email", f"not regexp_full_match(email, '{S.EMAIL_RE}')"),
        ("phone_invalid", "phone", f"not regexp_full_match(phone, '{S.PHONE_RE}')"),
        ("invalid_date", "signup_date", _date_fail("signup_date")),
        ("invalid_date", "created_at", _date_fail("created_at"))]),
    _failures("driver_snapshot", "drivers", "driver_id", S.DRIVER_COLS, [
        ("phone_invalid", "driver_phone", f"not regexp_full_match(driver_phone, '{S.PHONE_RE}')"),
        ("rating_out_of_range", "rating_avg", "(rating_avg < 0 or rating_avg > 5)"),
        ("rate_out_of_range", "on_time_rate", "(on_time_rate < 0 or on_time_rate > 1)"),
        ("rate_out_of_range", "cancel_rate", "(cancel_rate < 0 or cancel_rate > 1)"),
        ("invalid_date", "hire_date", _date_fail("hire_date")),
        ("invalid_date", "created_at", _date_fail("created_at"))]),
    _failures("agent_snapshot", "agents", "agent_id", S.AGENT_COLS, [
        ("email_invalid", "agent_email", f"not regexp_full_match(agent_email, '{S.EMAIL_RE}')"),
        ("phone_invalid", "agent_phone",
         f"not regexp_full_match(agent_phone, '{S.AGENT_PHONE_RE}')"),
        ("rate_out_of_range", "resolution_rate", "(resolution_rate < 0 or resolution_rate > 1)"),
        ("invalid_date", "hire_date", _date_fail("hire_date")),
        ("invalid_date", "created_at", _date_fail("created_at"))]),
    _failures("restaurant_snapshot", "restaurants", "restaurant_id", S.RESTAURANT_COLS, [
        ("rating_out_of_range", "rating_avg", "(rating_avg < 0 or rating_avg > 5)"),
        ("invalid_date", "created_at", _date_fail("created_at"))]),
]

BUSINESS_METRICS_SQL = ("with " + ", ".join(c for c, _ in _BUSINESS) + ", counts as ("
                        + " union all ".join(q for _, q in _BUSINESS)
                        + ") select * from counts where failures > 0")
