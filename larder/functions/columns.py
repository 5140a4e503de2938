"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def expression_cache(fn):
    """Build an expression once per running SparkContext and set of plain arguments.

    Every Column constructor is a call into the JVM; validation alone builds
    thousands of them, so rebuilding identical expressions for each query costs
    more than running the query on small inputs.  Expressions are unresolved and
    immutable, so one can serve any number of DataFrames.  Calls with a Column
    argument are not cached.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        if any(isinstance(a, Column) for a in args):
            return fn(*args)
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc is not None else None,) + args
        try:
            hit = cache.get(key)
        except TypeError:
            return fn(*args)
        if hit is None:
            hit = cache[key] = fn(*args)
        return hit

    return wrapper

# Text accepted as a timestamp: ISO date and time, space or 'T' between them,
# optional fraction of seconds.  Spark's own cast accepts much more
# (single-digit months, missing seconds), so the shape is checked first.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
# The same, where a plain ISO date is also a valid value (master-data dates).
ISO_DATE_OR_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"
)

# Placeholder texts that mark a date as missing (compared lower-cased and trimmed).
DATE_PLACEHOLDERS = ["", "n/a", "na", "invalid", "none", "null", "unknown", "tbd"]

# Spellings accepted for a boolean (compared lower-cased and trimmed).
BOOLEAN_SPELLINGS = ["true", "false", "1", "0", "yes", "no"]

# Text that a CSV reader turns into null; 'N/A' is deliberately not among them.
CSV_NULL_TOKENS = ["", "NULL", "null", "None", "NaN", "nan"]

WHITESPACE = " \t\r\n\f\v"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@expression_cache
def strip(c: str | Column) -> Column:
    """Remove surrounding whitespace, as Python's str.strip does."""
    return F.btrim(col_(c).cast("string"), F.lit(WHITESPACE))


@expression_cache
def parse_timestamp(c: str | Column) -> Column:
    """Trimmed ISO date-time text to timestamp_ntz; null when it is not a real instant."""
    t = strip(c)
    return F.when(t.rlike(ISO_TIMESTAMP), t.try_cast("timestamp_ntz"))


@expression_cache
def parse_date_or_timestamp(c: str | Column) -> Column:
    """Like parse_timestamp, but a plain ISO date is accepted too (midnight)."""
    t = strip(c)
    return F.when(t.rlike(ISO_DATE_OR_TIMESTAMP), t.try_cast("timestamp_ntz"))


def whole_seconds(c: str | Column) -> Column:
    """Cut a timestamp to whole seconds."""
    return F.date_trunc("second", col_(c)).cast("timestamp_ntz")


@expression_cache
def is_placeholder(c: str | Column) -> Column:
    return F.lower(strip(c)).isin(DATE_PLACEHOLDERS)


@expression_cache
def is_number_text(c: str | Column) -> Column:
    """True when the value's text parses as a decimal number ('12.5' and '12.0' pass)."""
    return strip(c).try_cast(DecimalType(38, 9)).isNotNull()


@expression_cache
def is_boolean_text(c: str | Column) -> Column:
    return F.lower(strip(c)).isin(BOOLEAN_SPELLINGS)


@expression_cache
def as_number(c: str | Column) -> Column:
    """Numeric value of a column that may hold text; null when it is not a number."""
    return strip(c).try_cast("double")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero (45:59 gives 45)."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


@expression_cache
def date_key(c: str | Column) -> Column:
    """yyyymmdd integer key of a date or timestamp."""
    return F.date_format(col_(c), "yyyyMMdd").cast("int")


def half_up(c: str | Column, precision: int, scale: int) -> Column:
    """Round half-up to a decimal; the decimal cast never uses banker's rounding."""
    return col_(c).cast(DecimalType(precision, scale))


def ratio(num: str | Column, den: str | Column, precision: int = 5, scale: int = 4) -> Column:
    """num / den rounded half-up; null when den is zero."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double")).cast(
        DecimalType(precision, scale)
    )


def surrogate_key(business_id: str | Column, start_date: str | Column) -> Column:
    """Version key: business id * 100000 + days since 1970-01-01 of the version start.

    It needs no global ordering or shuffle, is the same on every rerun and is
    unique for integer business ids with one version per key and day.
    """
    return col_(business_id).cast("bigint") * F.lit(100000) + F.unix_date(col_(start_date)).cast(
        "bigint"
    )


def joined_names(flags_and_names: list[tuple[Column, str]], sep: str = ", ") -> Column:
    """Join the names whose flag is true, in the order given."""
    return F.concat_ws(sep, *[F.when(flag, F.lit(name)) for flag, name in flags_and_names])


def count_true(flags: list[Column]) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total


@expression_cache
def arrival_date(path: str | Column) -> Column:
    """Arrival date from a feed path 'stream/YYYY-MM-DD/HH/<name>-<token>.<ext>'."""
    return F.to_date(
        F.regexp_extract(col_(path), r"stream/([0-9]{4}-[0-9]{2}-[0-9]{2})/[0-9]{2}/", 1), "yyyy-MM-dd"
    )


@expression_cache
def arrival_hour(path: str | Column) -> Column:
    return F.regexp_extract(col_(path), r"stream/[0-9]{4}-[0-9]{2}-[0-9]{2}/([0-9]{2})/", 1).try_cast(
        "int"
    )


@expression_cache
def arrival_time(path: str | Column) -> Column:
    """Arrival folder as a timestamp (date plus hour)."""
    return F.timestamp_add("HOUR", arrival_hour(path), arrival_date(path).cast("timestamp_ntz"))


@expression_cache
def feed_name(path: str | Column) -> Column:
    """Feed named by a file: 'orders' for '.../orders-1a2b.json'."""
    return F.regexp_extract(col_(path), r"/([A-Za-z_]+)-[^/]*$", 1)


def mask_email(c: str | Column) -> Column:
    """First character of the user part, '***', then the rest from '@'; no '@' gives '***'."""
    e = col_(c)
    at = F.instr(e, "@")
    return F.when(e.isNull(), None).when(at == 0, F.lit("***")).otherwise(
        F.concat(F.substring(F.substring_index(e, "@", 1), 1, 1), F.lit("***"), F.substr(e, at))
    )


def mask_phone(c: str | Column) -> Column:
    """Every character but the last two replaced by '*', length kept."""
    p = col_(c)
    n = F.char_length(p)
    return F.when(p.isNull(), None).otherwise(
        F.concat(F.repeat(F.lit("*"), F.greatest(n - 2, F.lit(0))), F.substring(p, -2, 2))
    )
