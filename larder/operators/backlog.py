"""Open work at points in time, from states that last for intervals.

Pairing every ticket with every hour it was open would grow with both.  An interval of hours is
instead cut into blocks whose lengths are powers of two, at most two of each length.  Blocks are
aggregated once, and an hour adds up the few blocks that contain it.  That also works for
minimums, which a running sum of openings and closings can't give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Block lengths up to 2 ** 20 hours, more than a century.
LEVELS = 20

CLOSED = ("Resolved", "Closed")


def blocks(start: Column, end: Column) -> Column:
    """All (level, block) of the hours from ``start`` up to, not including, ``end``: block b of
    level k holds the hours b * 2 ** k to (b + 1) * 2 ** k - 1."""
    def at(level: int) -> list[Column]:
        first = F.shiftright(start + (2 ** level - 1), level)
        last = F.shiftright(end, level)

        def node(block: Column, real: Column) -> Column:
            return F.when((first < last) & real, F.struct(F.lit(level).alias("level"), block.alias("block")))

        return [node(first, first % 2 == 1), node(last - 1, last % 2 == 1)]

    return F.array_compact(F.array(*[node for level in range(LEVELS + 1) for node in at(level)]))


def hour_number(time: Column) -> Column:
    """Hours from 1970 to a time, a begun hour counted in full."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.ceil(F.timestamp_diff("MICROSECOND", epoch, time) / 3_600_000_000)


def open_tickets(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Open tickets at every ``hour_end`` in ``hours``, one row per ``team_id`` that has any.

    ``events`` has ticket_id, event_id, event_time, new_status and team_id, in any order; when
    an event arrived doesn't matter.  A ticket's state lasts from its event to the next one; of
    events at one time that with the greatest id counts.  Adds ``open_tickets``,
    ``reopened_tickets`` (open ones that had a Reopened event by then) and ``oldest``, the
    earliest event of any open ticket."""
    order = Window.partitionBy("ticket_id").orderBy("event_time", "event_id")
    ticket = Window.partitionBy("ticket_id")
    states = events.select(
        "team_id", "new_status", hour_number(F.col("event_time")).alias("start"),
        hour_number(F.lead("event_time").over(order)).alias("end"),
        F.max((F.col("new_status") == "Reopened").cast("int")).over(order).alias("reopened"),
        F.min("event_time").over(ticket).alias("first")).where(~F.col("new_status").isin(*CLOSED))
    # A state without a next event lasts beyond every hour.
    found = states.select("team_id", "reopened", "first", F.inline(blocks(
        F.col("start"), F.coalesce("end", F.lit(2 ** LEVELS)))))
    totals = found.groupBy("team_id", "level", "block").agg(
        F.count("*").alias("open"), F.sum("reopened").alias("reopened"), F.min("first").alias("first"))
    number = hour_number(F.col("hour_end"))
    inside = hours.select("hour_end", F.inline(F.array(*[
        F.struct(F.lit(k).alias("level"), F.shiftright(number, k).alias("block")) for k in range(LEVELS + 1)])))
    return inside.join(totals, ["level", "block"]).groupBy("hour_end", "team_id").agg(
        F.sum("open").alias("open_tickets"), F.sum("reopened").alias("reopened_tickets"),
        F.min("first").alias("oldest"))
