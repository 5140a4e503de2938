"""Hand-worked cases for shaping, measures, validation reasons, dimensions and orphans.

All rows here are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from larder import contracts as K
from larder.functions import columns as C
from larder.operators import dimensions as D
from larder.operators import facts as X
from larder.operators import quality as Q

ORDER_COLS = K.ORDERS.column_names


def order(spark, rows):
    schema = ", ".join(f"{c} string" for c in ORDER_COLS + ["source_file"])
    return spark.createDataFrame(rows, schema)


def order_row(oid, created, delivered, total="25.50", customer="1", source="stream/2026-03-31/10/orders-a.json"):
    return (oid, customer, "1", "1", "1", "20.00", "5.50", "0", total, "Delivered", "card",
            created, delivered, source)


def test_order_shaping_and_delivery_minutes(spark):
    df = order(spark, [
        order_row("a", "2026-03-31 10:00:00", "2026-03-31 10:30:00"),
        order_row("b", "2026-03-31 11:00:00", "2026-03-31 12:15:00", total="42.00"),
        order_row("c", "2026-03-31 11:00:00", "2026-03-31 11:45:59"),
        order_row("d", "2026-03-31 11:00:00", "2026-03-31 11:46:00"),
    ])
    got = {r["order_id"]: r for r in X.with_order_measures(df).collect()}
    assert got["a"]["order_date_id"] == 20260331
    assert got["a"]["order_amount_billed"] == Decimal("25.50")
    assert (got["a"]["delivery_duration_min"], got["a"]["is_on_time"]) == (30, True)
    assert (got["b"]["delivery_duration_min"], got["b"]["is_on_time"]) == (75, False)
    assert (got["c"]["delivery_duration_min"], got["c"]["is_on_time"]) == (45, True)
    assert (got["d"]["delivery_duration_min"], got["d"]["is_on_time"]) == (46, False)


def ticket(spark, rows):
    schema = ", ".join(f"{c} string" for c in K.TICKETS.column_names + ["source_file"])
    return spark.createDataFrame(rows, schema)


def ticket_row(tid, created, response, resolved, due_first, due_resolve, order_id="a", agent="1"):
    return (tid, order_id, "1", "1", "1", agent, "1", "1", "1", "Resolved", "0", created, response,
            resolved, due_first, due_resolve, "stream/2026-02-20/15/tickets-a.csv")


def test_ticket_sla_measures(spark):
    df = ticket(spark, [
        ticket_row("t1", "2026-02-20 15:32:05", "2026-02-20 15:32:55", "2026-02-20 16:06:05",
                   "2026-02-20 15:33:05", "2026-02-20 15:47:05"),
        ticket_row("t2", "2026-02-20 15:00:00", "2026-02-20 15:00:30", "2026-02-20 15:15:00",
                   "2026-02-20 15:01:00", "2026-02-20 15:15:00"),
        ticket_row("t3", "2026-02-20 15:00:00", "2026-02-20 15:00:30", "2026-02-20 15:15:30",
                   "2026-02-20 15:01:00", "2026-02-20 15:15:00"),
    ])
    got = {r["ticket_id"]: r for r in X.with_ticket_measures(df).collect()}
    t1 = got["t1"]
    assert t1["created_date_id"] == 20260220
    assert (t1["resolve_from_creating_min"], t1["resolve_from_response_min"],
            t1["delay_of_resolving"], t1["resolved_on_time"]) == (34, 33, 19, False)
    assert (got["t2"]["delay_of_resolving"], got["t2"]["resolved_on_time"]) == (0, True)
    assert (got["t3"]["delay_of_resolving"], got["t3"]["resolved_on_time"]) == (0, False)


def customer_rows(spark, rows):
    cols = K.CUSTOMERS.column_names + ["batch_date", "source_file", "line_no"]
    schema = ", ".join(f"{c} string" for c in cols[:-3]) + ", batch_date date, source_file string, line_no int"
    return spark.createDataFrame(rows, schema)


def customer(cid, email, phone, line, segment="1", day=date(2026, 2, 20), gender="F"):
    return (cid, "Made Up Person", email, phone, "1", segment, "2020-01-01", gender,
            "2025-01-01 00:00:00", "2026-02-20 00:00:00", day,
            f"batch/{day.isoformat()}/customers.csv", line)


def test_null_and_duplicate_reasons(spark):
    df = customer_rows(spark, [
        customer("7", None, "01012345678", 1),
        customer("7", "a.b@example.com", "01012345678", 2),
        customer("7", "a.b@example.com", None, 3),
    ])
    got = {r["line_no"]: r["reason"] for r in Q.validate(df, K.CUSTOMERS).collect()}
    assert got == {1: "Null: email;", 2: "duplicate:customer_id",
                   3: "Null: phone; duplicate:customer_id"}


def test_type_failure_reason_text(spark):
    row = list(order_row("x1", "2026-03-31 10:00:00", "N/A"))
    row[1] = "x"
    got = Q.validate(order(spark, [tuple(row)]), K.ORDERS).collect()[0]["reason"]
    assert got == "dtype_fail:customer_id(int64);dtype_fail:delivered_at(datetime64[ns]);"


def driver_rows(spark, rows):
    schema = ("driver_id bigint, driver_name string, driver_phone string, national_id string, "
              "region_id bigint, shift string, vehicle_type string, hire_date string, "
              "rating_avg double, on_time_rate double, cancel_rate double, is_active boolean, "
              "created_at string, updated_at string, batch_date date, source_file string, line_no int")
    return spark.createDataFrame(rows, schema)


def driver(did, phone="01012345678", rating=4.5, on_time=0.9, day=date(2026, 2, 20), line=1,
           shift="Morning"):
    return (did, "Made Up Driver", phone, "1234", 1, shift, "Motorcycle", "2020-01-01", rating,
            on_time, 0.01, True, "2025-01-01 00:00:00", "2026-02-20 00:00:00", day,
            f"batch/{day.isoformat()}/drivers.csv", line)


def test_business_reasons_and_bounds(spark):
    df = driver_rows(spark, [driver(1, phone="N/A", on_time=1.5), driver(2, rating=0.0, line=2),
                             driver(3, rating=5.0, on_time=1.0, line=3)])
    got = {r["driver_id"]: r["reason"] for r in Q.validate(df, K.DRIVERS).collect()}
    assert got[1] == "phone_invalid:driver_phone; rate_out_of_range:on_time_rate(0.0-1.0)"
    assert got[2] is None and got[3] is None


def test_zero_amount_passes(spark):
    row = list(order_row("z", "2026-03-31 10:00:00", "2026-03-31 10:20:00", total="0"))
    row[7] = "0"
    assert Q.validate(order(spark, [tuple(row)]), K.ORDERS).collect()[0]["is_clean"]


def test_rounded_change_detection(spark):
    rows = [driver(1, rating=4.12, day=date(2026, 2, 20)), driver(1, rating=4.124, day=date(2026, 2, 21)),
            driver(1, rating=4.125, day=date(2026, 2, 22))]
    flags = D.change_flags(D.daily_rows(driver_rows(spark, rows), K.DRIVERS), K.DRIVERS)
    got = {r["batch_date"]: r["changed"] for r in flags.collect()}
    assert got == {date(2026, 2, 20): None, date(2026, 2, 21): False, date(2026, 2, 22): True}


def test_type2_merge_closes_and_opens(spark):
    first = customer_rows(spark, [customer("1", "a@b.co", "01012345678", 1, segment="1"),
                                  customer("2", "c@d.co", "01012345679", 2, segment="1")])
    second_day = date(2026, 2, 22)
    second = customer_rows(spark, [customer("1", "a@b.co", "01012345678", 1, segment="2", day=second_day),
                                   customer("3", "e@f.co", "01012345670", 2, segment="1", day=second_day)])
    dim = D.scd2_versions(D.valid_rows(first, K.CUSTOMERS), K.CUSTOMERS, keep=["gender"])
    merged = D.scd2_merge(dim, D.valid_rows(second, K.CUSTOMERS), K.CUSTOMERS, "2026-02-22",
                          keep=["gender"])
    got = {(r["customer_id"], r["start_date"]): (r["end_date"], r["is_current"])
           for r in merged.collect()}
    assert got == {
        ("1", date(2026, 2, 20)): (date(2026, 2, 21), False),
        ("1", date(2026, 2, 22)): (None, True),
        ("2", date(2026, 2, 20)): (None, True),
        ("3", date(2026, 2, 22)): (None, True),
    }


def test_untracked_change_opens_no_version(spark):
    rows = [customer("1", "a@b.co", "01012345678", 1, gender="F"),
            customer("1", "a@b.co", "01012345678", 1, gender="M", day=date(2026, 2, 22))]
    versions = D.scd2_versions(D.valid_rows(customer_rows(spark, rows), K.CUSTOMERS), K.CUSTOMERS)
    assert versions.count() == 1


def test_calendar_row(spark):
    row = D.dim_date(spark, "2026-02-21", "2026-02-21").collect()[0]
    assert (row["date_id"], row["day_of_week"], row["month"], row["month_name"], row["quarter"],
            row["year"], row["is_weekend"]) == (20260221, "Saturday", 2, "February", 1, 2026, True)


def test_calendar_extension(spark):
    dates = spark.createDataFrame([(date(2026, 2, 20),), (date(2026, 2, 25),)], "batch_date date")
    cal = D.extend_dim_date(None, dates)
    assert cal.count() == 1827
    assert cal.agg(F.max("full_date")).first()[0] == date(2031, 2, 20)
    leap = spark.createDataFrame([(date(2028, 2, 29),)], "batch_date date")
    assert D.extend_dim_date(None, leap).agg(F.max("full_date")).first()[0] == date(2033, 2, 28)


def test_order_orphan_reason(spark):
    orders = spark.createDataFrame([("o1", 9, 1, 9)],
                                   "order_id string, customer_id bigint, restaurant_id bigint, driver_id bigint")
    customers = spark.createDataFrame([(1, 100)], "customer_id bigint, customer_sk bigint")
    drivers = spark.createDataFrame([(1, 200)], "driver_id bigint, driver_sk bigint")
    restaurants = spark.createDataFrame([(1,)], "restaurant_id bigint")
    r = X.resolve_orders(orders, customers, drivers, restaurants).collect()[0]
    assert (r["rejection_reason"], r["unmatched_fk_count"], r["resolved"]) == ("Cust, Driv", 2, False)


def test_ticket_orphan_reason_and_null_customer(spark):
    tickets = spark.createDataFrame(
        [("t1", "missing", 9, 1, 1), ("t2", "o1", 1, 9, 1)],
        "ticket_id string, order_id string, agent_id bigint, customer_id bigint, driver_id bigint")
    orders = spark.createDataFrame([("o1", 5)], "order_id string, region_id bigint")
    agents = spark.createDataFrame([(1, 10)], "agent_id bigint, agent_sk bigint")
    customers = spark.createDataFrame([(1, 100)], "customer_id bigint, customer_sk bigint")
    drivers = spark.createDataFrame([(1, 200)], "driver_id bigint, driver_sk bigint")
    got = {r["ticket_id"]: r for r in
           X.resolve_tickets(tickets, orders, agents, customers, drivers).collect()}
    assert (got["t1"]["rejection_reason"], got["t1"]["unmatched_fk_count"]) == ("Missing Order", 2)
    assert got["t2"]["resolved"] and got["t2"]["customer_sk"] is None and got["t2"]["region_id"] == 5


def test_masks(spark):
    df = spark.createDataFrame([("john@x.com", "01234567890"), ("nobody", "12"), (None, None)],
                               "email string, phone string")
    got = df.select(C.mask_email("email").alias("e"), C.mask_phone("phone").alias("p")).collect()
    assert [tuple(r) for r in got] == [("j***@x.com", "*********90"), ("***", "12"), (None, None)]


def test_timestamp_parsing_is_strict(spark):
    values = ["2026-03-02 10:00:00", " 2026-03-02T10:00:00.5 ", "2026-02-30 10:00:00",
              "03/04/2026 12:10", "2026-3-2 10:00:00", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.parse_timestamp("v")).collect()]
    assert got[0] == datetime(2026, 3, 2, 10, 0) and got[1] == datetime(2026, 3, 2, 10, 0, 0, 500000)
    assert got[2:] == [None] * 5


def test_distributed_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from larder.functions.ranking import rank_by

    # Made-up values with ties, spread over more ranges than distinct values.
    values = [(i, float(v)) for i, v in enumerate([5, 3, 5, 1, 9, 3, 3, 0, 9, 2, 7, 7, 4])]
    df = spark.createDataFrame(values, "id int, v double")
    got = {r["id"]: r["rank"] for r in rank_by(df, "v", ranges=4).collect()}
    expected = {r["id"]: r["r"] for r in df.select(
        "id", F.rank().over(Window.orderBy(F.desc("v"))).alias("r")).collect()}
    assert got == expected


def test_ranks_of_many_groups_over_several_ranges(spark):
    from larder.functions.ranking import rank_by

    df = spark.range(300_000).selectExpr("id", "cast(pmod(xxhash64(id), 90000) as decimal(12,2)) as v")
    ranked = rank_by(df, "v", ranges=8).checkpoint()
    assert ranked.count() == 300_000
    ranked.createOrReplaceTempView("ranked_groups")
    wrong = spark.sql("""
        with n as (select v, count(*) as n, min(rank) as low, max(rank) as high from ranked_groups group by v),
             s as (select *, 1 + coalesce(sum(n) over (order by v desc rows between unbounded preceding
                                                       and 1 preceding), 0) as right_rank from n)
        select count(*) from s where low != right_rank or high != right_rank""").first()[0]
    assert wrong == 0


def test_patterns_reject_a_trailing_line_break(spark):
    from larder.operators import quality as Q

    rows = [("a@b.com\n", "01012345678\n"), ("a@b.com", "01012345678")]
    df = spark.createDataFrame(rows, "email string, phone string")
    got = df.selectExpr(f"email rlike r'{Q.EMAIL_PATTERN}'", f"phone rlike r'{Q.PHONE_PATTERN}'").collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True)]


def test_money_that_overflows_on_rounding_is_null(spark):
    from larder.operators.facts import money

    df = spark.createDataFrame([("9999999999.996",), ("1.005",)], "v string")
    assert [r[0] for r in df.select(money("v")).collect()][0] is None


def test_merging_an_older_date_fails(spark):
    import pytest

    from larder import contracts as K
    from larder.operators.dimensions import scd2_merge

    stored = spark.sql("""select 1L as customer_id, date'2026-03-05' as start_date, cast(null as date) as end_date,
                          true as is_current, 7L as surrogate_key, 2L as segment_id""")
    copy = spark.sql("select 1L as customer_id, 3L as segment_id")
    with pytest.raises(Exception, match="isn't after all stored versions"):
        scd2_merge(stored, copy, K.CUSTOMERS, "2026-03-04").collect()
    assert scd2_merge(stored, copy, K.CUSTOMERS, "2026-03-06").count() == 2
