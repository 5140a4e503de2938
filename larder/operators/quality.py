"""Row validation: schema checks, business rules, the split into clean and rejected rows.

Schema checks run first:

* every required column is present (checked per file, see ``missing_columns``);
* ``Null: <col>; `` for each null required column;
* ``duplicate:<key>`` for every row after the first with the same key in the
  same file (master files are ordered by ``line_no``; copies of a key inside a
  feed file are identical, so any of them may count as the first);
* only rows with neither flag get type checks: integer columns must hold a
  number, boolean columns an accepted spelling, timestamp columns a real ISO
  instant, flagged ``dtype_fail:<col>(<dtype>);``.

Business rules see only schema-clean rows.  They attach to columns by name in
any table and skip nulls; failures are collected and joined by ``'; '``.

Everything is a column expression plus one window per table, so validation is
a single pass with one shuffle on (file, key).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.contracts import Contract
from larder.functions import columns as C

# Default patterns of the business rules.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"
PHONE_PATTERN = r"^0(10|11|12|15)[0-9]{8}\z"
AGENT_PHONE_PATTERN = r"^(10|11|12|15)[0-9]{8}\z"
RATING_RANGE = (0.0, 5.0)
RATE_RANGE = (0.0, 1.0)
AMOUNT_MIN = 0.0

# Columns the date rule checks, wherever they appear.
DATE_COLUMNS = ("order_created_at", "delivered_at", "created_at", "first_response_at", "resolved_at",
                "sla_first_due_at", "sla_resolve_due_at", "event_ts", "signup_date", "hire_date")

DTYPE_NAMES = {"int": "int64", "bool": "bool", "ts": "datetime64[ns]"}


@dataclass(frozen=True)
class Rule:
    """A business rule: check name, the columns it covers, and when a value fails."""

    check: str
    columns: tuple[str, ...]
    fails: Callable[[Column], Column]
    detail: str = ""


def _outside(lo: float, hi: float) -> Callable[[Column], Column]:
    def fails(c: Column) -> Column:
        n = C.as_number(c)
        return n.isNotNull() & ((n < lo) | (n > hi))

    return fails


def default_rules(
    email: str = EMAIL_PATTERN,
    phone: str = PHONE_PATTERN,
    agent_phone: str = AGENT_PHONE_PATTERN,
    rating: tuple[float, float] = RATING_RANGE,
    rate: tuple[float, float] = RATE_RANGE,
    amount_min: float = AMOUNT_MIN,
) -> tuple[Rule, ...]:
    """The rule set, in the order failures are reported.  All bounds are settings."""

    def fmt(lo: float, hi: float) -> str:
        return f"({float(lo)}-{float(hi)})"

    return (
        Rule("email_invalid", ("email", "agent_email"), lambda c: ~c.cast("string").rlike(email)),
        Rule("phone_invalid", ("phone", "driver_phone"), lambda c: ~c.cast("string").rlike(phone)),
        Rule("phone_invalid", ("agent_phone",), lambda c: ~c.cast("string").rlike(agent_phone)),
        Rule("rating_out_of_range", ("rating_avg",), _outside(*rating), fmt(*rating)),
        Rule("rate_out_of_range", ("on_time_rate", "cancel_rate", "resolution_rate"), _outside(*rate),
             fmt(*rate)),
        Rule("negative_amount",
             ("order_amount", "total_amount", "delivery_fee", "refund_amount", "discount_amount"),
             lambda c: C.as_number(c).isNotNull() & (C.as_number(c) < amount_min)),
        Rule("invalid_date", DATE_COLUMNS, lambda c: date_fails(c, "str")),
    )


RULES = default_rules()


# ---------------------------------------------------------------- schema checks


def missing_columns(observed: list[str], contract: Contract) -> list[str]:
    """Required columns absent from a file, in contract order."""
    seen = set(observed)
    return [c for c in contract.required if c not in seen]


@C.expression_cache
def null_reason(contract: Contract) -> Column:
    """'Null: <col>; ' for every null required column, in contract order."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"Null: {c}; ")).otherwise(F.lit(""))
             for c in contract.required]
    return F.concat(*parts) if parts else F.lit("")


@C.expression_cache
def dtype_reason(contract: Contract) -> Column:
    parts = []
    for name, kind in contract.columns:
        label = f"dtype_fail:{name}({DTYPE_NAMES.get(kind, kind)});"
        if kind == "int":
            bad = F.col(name).isNotNull() & ~C.is_number_text(name)
        elif kind == "bool":
            bad = F.col(name).isNotNull() & ~C.is_boolean_text(name)
        elif kind == "ts":
            bad = F.col(name).isNotNull() & C.parse_timestamp(name).isNull()
        else:
            continue
        parts.append(F.when(bad, F.lit(label)).otherwise(F.lit("")))
    return F.concat(*parts) if parts else F.lit("")


def type_failures(df: DataFrame, contract: Contract, kinds: list[str], keep: list[str]
                  ) -> DataFrame:
    """One row per (row, column) whose text does not fit its declared kind, with
    ``keep`` columns, the column and ``dtype_fail:<col>(<dtype>);``.  Nulls pass."""
    checks = {"int": C.is_number_text, "bool": C.is_boolean_text,
              "ts": lambda c: C.parse_timestamp(c).isNotNull()}
    items = []
    for name, kind in contract.columns:
        if kind in kinds and name in df.columns:
            bad = F.col(name).isNotNull() & ~checks[kind](name)
            items.append(F.when(bad, F.struct(
                F.lit(name).alias("column"),
                F.lit(f"dtype_fail:{name}({DTYPE_NAMES[kind]});").alias("reason"))))
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(*keep, F.inline(arr))


def row_order(df: DataFrame, contract: Contract) -> list[Column]:
    """Order of rows inside one file: line number for master copies; feed copies are
    identical, so any total order over the payload will do."""
    if "line_no" in df.columns:
        return [F.col("line_no").asc_nulls_last()]
    return [F.col(c).asc_nulls_first() for c in contract.column_names if c in df.columns]


def duplicate_of_previous(key: str, file_col: str, order: list[Column]) -> Column:
    """True for every row after the first with the same key in the same file.

    The window is partitioned by the key alone and ordered by file, then by row
    order, so a row repeats its key in its file exactly when the previous row of
    the key comes from the same file.  Partitioning by the key alone lets the
    later per-key steps (earliest file wins, type 2 change detection) reuse the
    same shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(file_col), *order)
    return F.coalesce(F.lag(file_col).over(w) == F.col(file_col), F.lit(False))


def duplicate_flag(df: DataFrame, contract: Contract, file_col: str = "source_file") -> Column:
    """True for every row after the first with the same key in the same file."""
    return duplicate_of_previous(contract.key, file_col, row_order(df, contract))


def schema_reason(df: DataFrame, contract: Contract, file_col: str = "source_file") -> Column:
    """The schema checks' reason as one expression (null when the row passes)."""
    return schema_reason_for(tuple(df.columns), contract, file_col)


@C.expression_cache
def schema_reason_for(columns: tuple[str, ...], contract: Contract, file_col: str) -> Column:
    nulls = null_reason(contract)
    order = ([F.col("line_no").asc_nulls_last()] if "line_no" in columns else
             [F.col(c).asc_nulls_first() for c in contract.column_names if c in columns])
    dup = duplicate_of_previous(contract.key, file_col, order)
    flagged = (nulls != "") | dup
    reason = F.trim(F.concat(
        nulls,
        F.when(dup, F.lit(f"duplicate:{contract.key}")).otherwise(F.lit("")),
        F.when(flagged, F.lit("")).otherwise(dtype_reason(contract)),
    ))
    return F.when(reason != "", reason)


def schema_check(df: DataFrame, contract: Contract, file_col: str = "source_file") -> DataFrame:
    """Add ``schema_reason`` (null when the row passes the schema checks)."""
    return df.select("*", schema_reason(df, contract, file_col).alias("schema_reason"))


# ---------------------------------------------------------------- business rules


def date_fails(c: Column, kind: str) -> Column:
    """The date rule: a placeholder, or text that does not parse.  Timestamp
    columns need date and time; master-data dates may be plain dates."""
    parsed = C.parse_timestamp(c) if kind == "ts" else C.parse_date_or_timestamp(c)
    return C.is_placeholder(c) | parsed.isNull()


def violations(df: DataFrame, rules: tuple[Rule, ...] = RULES,
               contract: Contract | None = None) -> Column:
    """Array of (check, column, reason) for every failing rule; columns in table order."""
    return violations_for(tuple(df.columns), rules, contract)


@C.expression_cache
def violations_for(columns: tuple[str, ...], rules: tuple[Rule, ...],
                   contract: Contract | None) -> Column:
    kinds = dict(contract.columns) if contract is not None else {}
    items = []
    for rule in rules:
        for name in columns:
            if name in rule.columns:
                c = F.col(name)
                reason = f"{rule.check}:{name}{rule.detail}"
                fails = (date_fails(c, kinds.get(name, "str")) if rule.check == "invalid_date"
                         else rule.fails(c))
                items.append(
                    F.when(c.isNotNull() & fails,
                           F.struct(F.lit(rule.check).alias("check"), F.lit(name).alias("column"),
                                    F.lit(reason).alias("reason")))
                )
    if not items:
        return F.array().cast("array<struct<check:string,column:string,reason:string>>")
    return F.filter(F.array(*items), lambda v: v.isNotNull())


def business_check(df: DataFrame, rules: tuple[Rule, ...] = RULES,
                   only_where: Column | None = None, contract: Contract | None = None) -> DataFrame:
    """Add ``violations`` and ``business_reason`` (null when the row passes)."""
    v = violations(df, rules, contract)
    if only_where is not None:
        v = F.when(only_where, v)
    return df.select("*", v.alias("violations")).select("*", business_reason().alias("business_reason"))


def business_reason() -> Column:
    joined = F.array_join(F.transform(F.col("violations"), lambda x: x["reason"]), "; ")
    return F.when(F.size("violations") > 0, joined)


# ---------------------------------------------------------------- the split


def validate(df: DataFrame, contract: Contract, rules: tuple[Rule, ...] = RULES,
             file_col: str = "source_file") -> DataFrame:
    """Run schema checks then business rules.

    Adds ``schema_reason``, ``violations``, ``business_reason``, ``stage``
    ('schema', 'business' or null), ``reason`` and ``is_clean``, in three
    projections over one window.
    """
    checked = df.select("*", schema_reason(df, contract, file_col).alias("schema_reason"))
    v = F.when(F.col("schema_reason").isNull(), violations(checked, rules, contract))
    checked = checked.select("*", v.alias("violations"))
    b = business_reason()
    stage = (F.when(F.col("schema_reason").isNotNull(), F.lit("schema"))
             .when(b.isNotNull(), F.lit("business")))
    return checked.select("*", b.alias("business_reason"), stage.alias("stage"),
                          F.coalesce(F.col("schema_reason"), b).alias("reason"),
                          stage.isNull().alias("is_clean"))


def clean_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("is_clean"))


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("is_clean"))


def union_rejects(schema_rejects: DataFrame, business_rejects: DataFrame) -> DataFrame:
    """Bag union of the two reject sets, aligned by column name."""
    return schema_rejects.unionByName(business_rejects, allowMissingColumns=True)


# ---------------------------------------------------------------- metrics


def schema_metrics(validated: DataFrame, contract: Contract, file_col: str = "source_file") -> DataFrame:
    """Per file: rows in and rejected, nulls per column, duplicates, type failures per column.

    One aggregate pass; the wide row is turned into (metric, column, value) rows
    and zero counts other than rows_in / rows_rejected are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("schema_reason").isNotNull()).alias("rows_rejected")]
    specs = [("rows_in", None), ("rows_rejected", None)]
    for c in contract.required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
        specs.append(("nulls", c))
    aggs.append(F.count_if(F.col("schema_reason").contains(f"duplicate:{contract.key}"))
                .alias("duplicates"))
    specs.append(("duplicates", contract.key))
    for name, kind in contract.columns:
        if kind in DTYPE_NAMES:
            label = f"dtype_fail:{name}({DTYPE_NAMES[kind]});"
            aggs.append(F.count_if(F.coalesce(F.col("schema_reason"), F.lit("")).contains(label))
                        .alias(f"dtype__{name}"))
            specs.append(("dtype_fail", name))
    wide = validated.groupBy(file_col).agg(*aggs)
    names = [a for a in wide.columns if a != file_col]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column"),
                 F.col(n).cast("bigint").alias("value"))
        for n, (m, c) in zip(names, specs)
    ])).alias("m")
    return (
        wide.select(F.col(file_col), stacked)
        .select(file_col, "m.metric", "m.column", "m.value")
        .where(F.col("metric").isin("rows_in", "rows_rejected") | (F.col("value") > 0))
    )


def business_metrics(validated: DataFrame, group_cols: list[str]) -> DataFrame:
    """Failures per check and column (non-zero only), over the rows the rules saw."""
    return (
        validated.where(F.col("violations").isNotNull())
        .select(*group_cols, F.explode("violations").alias("v"))
        .groupBy(*group_cols, F.col("v.check").alias("check"), F.col("v.column").alias("column"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )
