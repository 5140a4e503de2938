"""Ranking over a whole table without gathering it into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task.  Here the
rows are range-partitioned by the ranked value (equal values always land in the
same range), each range ranks its own rows, and a range's offset is the number
of rows in the ranges before it: one small count per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, value: str, name: str = "rank", ranges: int | None = None,
            descending: bool = True) -> DataFrame:
    """Add ``name``: 1 + the number of rows whose ``value`` ranks strictly before
    (ties share the lowest rank, the next rank skips), as SQL's RANK()."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    # Range boundaries are sampled, so the ranges are written once and read by both sides
    # of the join below.
    ranged = df.repartitionByRange(n, order).select(
        "*", F.spark_partition_id().alias("_range")).checkpoint()
    counts = ranged.groupBy("_range", value).agg(F.count(F.lit(1)).alias("_n"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    # One row per range: the offsets are computed over at most `n` rows.
    sizes = counts.groupBy("_range").agg(F.sum("_n").alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = counts.join(F.broadcast(offsets.select("_range", "_offset")), "_range").select(
        F.col("_range").alias("_r"), F.col(value).alias("_v"),
        (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name))
    cond = (F.col("_range") == F.col("_r")) & F.col(value).eqNullSafe(F.col("_v"))
    return ranged.join(ranks, cond, "inner").select(*df.columns, name)
