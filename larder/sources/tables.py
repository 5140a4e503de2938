"""Landed tables: the raw rows of delivered files, one Parquet table per contract.

Each row is one record of one delivered file; ``source_file`` names the file.
Hourly feeds get their arrival date, hour and ordering key from the path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from larder.functions import columns as C


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; floating NaN is treated as a missing value."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*nan_as_null(df.schema.json()))


@C.expression_cache
def nan_as_null(schema_json: str) -> list:
    out = []
    for f in StructType.fromJson(json.loads(schema_json)).fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def with_arrival(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Tag feed rows with their arrival folder: date, hour and hour as a timestamp."""
    return df.select("*", C.arrival_date(path_col).alias("arrival_date"),
                     C.arrival_hour(path_col).alias("arrival_hour"),
                     C.arrival_time(path_col).alias("arrival_ts"))


ARRIVAL_ORDER = ["arrival_date", "arrival_hour", "source_file"]


class Landing:
    """Lazy access to the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    def feed(self, name: str) -> DataFrame:
        return with_arrival(self.table(name))
