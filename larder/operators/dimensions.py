"""Dimension maintenance: type 1 lookups, type 2 history, surrogate keys, the calendar.

Type 2 history can be built two ways that give the same versions:

* ``scd2_versions`` rebuilds all history from every valid daily row at once: a
  version opens on a key's first valid date and on every date a tracked value
  differs from the previous valid row.  Comparing with the previous row is the
  same as comparing with the current version, because equality of the rounded
  tracked values is an equivalence: a row that opened no version equals the
  version it follows.  One shuffle on the business key.
* ``scd2_merge`` merges one daily copy into a stored dimension (full outer join
  of incoming rows with current versions), for the daily job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder.contracts import Contract, KNOWN_CATEGORY_IDS
from larder.functions import columns as C
from larder.operators import quality as Q



def valid_rows(df: DataFrame, contract: Contract, rules: tuple[Q.Rule, ...] = Q.RULES) -> DataFrame:
    """Rows of a daily copy that pass schema checks and business rules."""
    return Q.clean_rows(Q.validate(df, contract, rules))


def compare_value(column: str, scale: int | None) -> Column:
    """Value a tracked column is compared by: half-up at a scale, or trimmed text with
    null equal to ''."""
    if scale is None:
        return F.coalesce(C.strip(F.col(column)), F.lit(""))
    return F.col(column).cast(DecimalType(18, scale))


def stored_value(column: str, scale: int | None, contract: Contract) -> Column:
    """Value a version stores for a tracked column."""
    if scale is None:
        return F.col(column)
    precision = {"rating_avg": 3, "on_time_rate": 5, "cancel_rate": 5, "resolution_rate": 5,
                 "csat_score": 3, "avg_handle_time_min": 8}.get(column, 18)
    return F.col(column).try_cast(DecimalType(precision, scale))


def daily_rows(valid: DataFrame, contract: Contract, date_col: str = "batch_date") -> DataFrame:
    """One valid row per key and date (the first file and line if a date has several)."""
    order = [F.col(date_col)] + [F.col(c) for c in ("source_file", "line_no") if c in valid.columns]
    w = Window.partitionBy(contract.key, date_col).orderBy(*order)
    return valid.select("*", F.row_number().over(w).alias("_rn")).where("_rn = 1").drop("_rn")


def change_columns(contract: Contract, date_col: str = "batch_date") -> list[Column]:
    """``prev_date``, ``changed`` and ``changed_columns`` against the previous valid
    date of the same key, as expressions over one window."""
    w = Window.partitionBy(contract.key).orderBy(date_col)
    prev_date = F.lag(date_col).over(w)
    diffs = []
    for column, scale in contract.tracked:
        cur = compare_value(column, scale)
        diffs.append((~cur.eqNullSafe(F.lag(cur).over(w)), column))
    changed = F.lit(False)
    for d, _ in diffs:
        changed = changed | d
    has_prev = prev_date.isNotNull()
    return [prev_date.alias("prev_date"), F.when(has_prev, changed).alias("changed"),
            F.when(has_prev, C.joined_names(diffs, ",")).alias("changed_columns")]


def change_flags(daily: DataFrame, contract: Contract, date_col: str = "batch_date") -> DataFrame:
    """Per key and date: ``changed`` against the previous valid date and ``changed_columns``
    in tracked order; the first date of a key has ``prev_date`` null."""
    return daily.select("*", *change_columns(contract, date_col))


def scd2_versions(valid: DataFrame, contract: Contract, date_col: str = "batch_date",
                  keep: list[str] | None = None) -> DataFrame:
    """All type 2 versions from valid daily rows.

    Returns the key, ``start_date``, ``end_date`` (null when open), ``is_current``,
    ``surrogate_key``, the stored tracked values and any ``keep`` columns of the
    row that opened the version.
    """
    flagged = change_flags(daily_rows(valid, contract, date_col), contract, date_col)
    opened = flagged.where(F.col("prev_date").isNull() | F.col("changed"))
    w = Window.partitionBy(contract.key).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    tracked = [stored_value(c, s, contract).alias(c) for c, s in contract.tracked]
    extra = [F.col(c) for c in (keep or []) if c not in dict(contract.tracked)]
    return opened.select(
        F.col(contract.key),
        F.col(date_col).alias("start_date"),
        F.date_sub(nxt, 1).alias("end_date"),
        nxt.isNull().alias("is_current"),
        C.surrogate_key(contract.key, date_col).alias("surrogate_key"),
        *tracked,
        *extra,
    )


def current_keys(versions: DataFrame, contract: Contract, sk_name: str) -> DataFrame:
    """Business key with the surrogate key of its current version."""
    return versions.where("is_current").select(contract.key, F.col("surrogate_key").alias(sk_name))


def scd2_merge(dimension: DataFrame, incoming: DataFrame, contract: Contract, batch_date: str,
               keep: list[str] | None = None) -> DataFrame:
    """Merge one daily copy of valid rows into a stored type 2 dimension.

    New key: open a version from the batch date.  Changed tracked value: close the
    current version the day before and open a new one.  Unchanged, or absent from
    the copy: nothing.  The batch date must be later than every stored version
    start; merging an older date fails.  A full outer join on the business key; one shuffle.
    """
    key = contract.key
    bd = F.to_date(F.lit(batch_date))
    tracked_names = [c for c, _ in contract.tracked]
    extra_names = [c for c in (keep or []) if c not in tracked_names]
    value_cols = tracked_names + extra_names
    inc = incoming.select(
        F.col(key), *[stored_value(c, s, contract).alias(c) for c, s in contract.tracked],
        *[F.col(c) for c in extra_names],
    ).withColumn("_in_copy", F.lit(True))
    current = dimension.where("is_current").withColumn("_in_dim", F.lit(True))
    history = dimension.where(~F.col("is_current"))

    m = current.alias("c").join(inc.alias("i"), key, "full_outer")
    in_dim = F.coalesce(F.col("c._in_dim"), F.lit(False))
    in_copy = F.coalesce(F.col("i._in_copy"), F.lit(False))
    differs = F.lit(False)
    for column, scale in contract.tracked:
        differs = differs | ~compare_value(f"c.{column}", scale).eqNullSafe(
            compare_value(f"i.{column}", scale))
    closes = in_dim & in_copy & differs
    old_version = F.struct(
        F.when(F.coalesce((F.col("c.start_date") > bd) | (closes & (F.col("c.start_date") == bd)),
                          F.lit(False)),
               F.raise_error(F.lit(f"{contract.name}: {batch_date} isn't after all stored versions"))
               .cast("date")).otherwise(F.col("c.start_date")).alias("start_date"),
        F.when(closes, F.date_sub(bd, 1)).otherwise(F.col("c.end_date")).alias("end_date"),
        (~closes).alias("is_current"),
        F.col("c.surrogate_key").alias("surrogate_key"),
        *[F.col(f"c.{c}").alias(c) for c in value_cols],
    )
    new_version = F.struct(
        bd.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
        C.surrogate_key(F.col(key), bd).alias("surrogate_key"),
        *[F.col(f"i.{c}").alias(c) for c in value_cols],
    )
    rows = F.array_compact(F.array(
        F.when(in_dim, old_version),
        F.when(in_copy & (~in_dim | differs), new_version),
    ))
    ordered = [key, "start_date", "end_date", "is_current", "surrogate_key"] + value_cols
    merged = m.select(F.col(key), F.inline(rows)).select(*ordered)
    return history.select(*ordered).unionByName(merged)


def insert_only(valid: DataFrame, contract: Contract, date_col: str = "batch_date") -> DataFrame:
    """Type 1 insert-only load: each key keeps the values of its first valid date."""
    cols = [c for c in valid.columns if c != contract.key]
    first = valid.groupBy(contract.key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(date_col, *[
            c for c in ("source_file", "line_no") if c in valid.columns])).alias("r"))
    return first.select(contract.key, "r.*").withColumnRenamed(date_col, "inserted_on")


def scd1_upsert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite every other column of existing keys."""
    return target.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def scd1_latest(valid: DataFrame, contract: Contract, value_cols: list[str],
                date_col: str = "batch_date") -> DataFrame:
    """Replay daily copies in order as upserts: latest values per key and
    ``last_updated``, the latest date whose row differed from the stored one."""
    daily = daily_rows(valid, contract, date_col)
    w = Window.partitionBy(contract.key).orderBy(date_col)
    now = F.struct(*[F.col(c) for c in value_cols])
    flagged = daily.withColumn("_differs", ~now.eqNullSafe(F.lag(now).over(w)))
    return flagged.groupBy(contract.key).agg(
        F.max_by(now, F.col(date_col)).alias("r"),
        F.max(F.when(F.col("_differs"), F.col(date_col))).alias("last_updated"),
    ).select(contract.key, "r.*", "last_updated")


# ---------------------------------------------------------------- calendar


def calendar_columns(day: Column) -> list[Column]:
    return [
        C.date_key(day).alias("date_id"),
        day.alias("full_date"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    ]


def calendar_from_ranges(ranges: DataFrame) -> DataFrame:
    """Calendar rows for (start, end) date ranges, inclusive; duplicate days dropped."""
    days = ranges.select(F.explode(F.sequence("start", "end")).alias("d"))
    return days.select(*calendar_columns(F.col("d"))).dropDuplicates(["date_id"])


def dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    rng = spark.range(1).select(F.to_date(F.lit(start)).alias("start"),
                                F.to_date(F.lit(end)).alias("end"))
    return calendar_from_ranges(rng)


def extension_ranges(batch_dates: DataFrame, date_col: str = "batch_date", years: int = 5,
                     calendar: DataFrame | None = None) -> DataFrame:
    """Day ranges the calendar gains when batch dates are processed in order.

    A date extends the calendar only when the calendar is empty or ends before
    it; it then reaches the date plus ``years`` (29 February maps to 28
    February).  Dates are folded in order with ``aggregate`` over the sorted
    distinct dates, which are few (one per daily load); the stored calendar's
    last day comes from the same aggregate.
    """
    months = 12 * years
    marks = batch_dates.select(F.col(date_col).alias("_d"), F.lit(None).cast("date").alias("_last"))
    if calendar is not None:
        marks = marks.unionByName(calendar.select(F.lit(None).cast("date").alias("_d"),
                                                  F.col("full_date").alias("_last")))
    dates = marks.agg(F.sort_array(F.collect_set("_d")).alias("dates"),
                      F.max("_last").alias("last"))
    folded = dates.select(
        F.aggregate(
            "dates",
            F.struct(F.col("last").alias("last"),
                     F.array().cast("array<struct<start:date,end:date>>").alias("ranges")),
            lambda acc, d: F.when(
                acc["last"].isNull() | (acc["last"] < d),
                F.struct(
                    F.add_months(d, months).alias("last"),
                    F.array_append(acc["ranges"], F.struct(
                        F.greatest(d, F.date_add(acc["last"], 1)).alias("start"),
                        F.add_months(d, months).alias("end"))).alias("ranges"),
                ),
            ).otherwise(acc),
        ).alias("acc")
    )
    return folded.select(F.inline("acc.ranges"))


def extend_dim_date(calendar: DataFrame | None, batch_dates: DataFrame,
                    date_col: str = "batch_date") -> DataFrame:
    """Add the missing days so the calendar reaches five years past each batch date."""
    if calendar is None:
        return calendar_from_ranges(extension_ranges(batch_dates, date_col))
    added = calendar_from_ranges(extension_ranges(batch_dates, date_col, calendar=calendar))
    return calendar.unionByName(added.join(calendar.select("date_id"), "date_id", "left_anti"))


# ---------------------------------------------------------------- references


def segment_violations(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customer rows whose segment is not in that date's segment copy (null counts)."""
    known = segments.select("batch_date", F.col("segment_id").alias("_seg")).distinct()
    j = customers.join(known, (customers["batch_date"] == known["batch_date"]) &
                       (customers["segment_id"] == known["_seg"]), "left_anti")
    return j.select(F.lit("customers").alias("table_name"), "source_file", "line_no",
                    F.lit("segment_id").alias("column"), F.col("segment_id").cast("bigint").alias("value"))


def category_violations(restaurants: DataFrame, known_ids=KNOWN_CATEGORY_IDS) -> DataFrame:
    bad = restaurants.where(F.col("category_id").isNull() | ~F.col("category_id").isin(*known_ids))
    return bad.select(F.lit("restaurants").alias("table_name"), "source_file", "line_no",
                      F.lit("category_id").alias("column"),
                      F.col("category_id").cast("bigint").alias("value"))
