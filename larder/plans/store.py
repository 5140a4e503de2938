"""Warehouse storage on plain Parquet folders.

There is no MERGE on Parquet, so the store uses three idioms:

* fact-like tables (facts, quarantine, ticket history, metrics) are written per
  load id with dynamic partition overwrite: rerunning a load replaces exactly
  its own partitions, and a crashed load leaves nothing a rerun does not
  overwrite;
* state tables that are rewritten whole (orphan stores, dimensions) are written
  as a new snapshot folder per version; a snapshot becomes current only when
  its version is appended to ``_snapshots`` after the write succeeded;
* small append-only ledgers (load progress, batch ledger) record what finished.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame | None:
        """The table, or an empty frame of ``schema`` (None without one) when absent."""
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            if schema is None:
                return None
            return self.empty(schema)

    def empty(self, schema: StructType | str) -> DataFrame:
        """No rows, and known as such while planning: joins with them are left out, so the
        first load doesn't send its rows around to compare them with nothing."""
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def write_load(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Replace the partitions this output touches (one load id) and nothing else."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(*partition_by).parquet(self.path(table)))

    def stage(self, df: DataFrame, name: str, load_id: int) -> DataFrame:
        """Write an intermediate result of a load and read it back.

        This cuts the lineage: the load's later writes may replace files the
        intermediate was computed from, and a lost executor never forces a
        recomputation from them.  A rerun of the load overwrites its staging.
        """
        path = f"{self.root}/_staging/{name}/load_id={load_id}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    # ------------------------------------------------------------ load ids

    LOADS = "_loads"
    LOADS_SCHEMA = "load_id bigint, kind string, label string"

    STARTED = "_started"

    def next_load_id(self) -> int:
        """Begin a load: one counter for all loads, and no id is given out twice, so what
        a load that stopped has left behind never becomes part of another one."""
        ids = self.read(self.STARTED, "load_id bigint").unionByName(
            self.read(self.LOADS, self.LOADS_SCHEMA).select("load_id"))
        load_id = int(ids.agg(F.max("load_id")).first()[0] or 0) + 1
        self.append(self.spark.createDataFrame([(load_id,)], "load_id bigint"), self.STARTED)
        return load_id

    def visible(self, table: str, schema: StructType | str, load_id: int) -> DataFrame:
        """Rows that a running load sees: those of committed loads and its own."""
        done = self.read(self.LOADS, self.LOADS_SCHEMA).select("load_id").unionByName(
            self.spark.createDataFrame([(load_id,)], "load_id bigint"))
        return self.read(table, schema).join(done, "load_id", "left_semi")

    def committed(self, table: str, schema: StructType | str | None = None) -> DataFrame | None:
        """Rows of a per-load table written by committed loads only."""
        df = self.read(table, schema)
        if df is None:
            return None
        done = self.read(self.LOADS, self.LOADS_SCHEMA).select("load_id")
        return df.join(done, "load_id", "left_semi")

    def commit_load(self, load_id: int, kind: str, label: str) -> None:
        """The commit point of a load: its writes become visible to readers."""
        row = self.spark.createDataFrame([(load_id, kind, label)], self.LOADS_SCHEMA)
        self.append(row, self.LOADS)

    # ------------------------------------------------------------ snapshots

    def write_snapshot(self, df: DataFrame, table: str, version: int, mark: bool = True) -> None:
        """Write one version of a table; ``mark`` false leaves the marking to
        ``mark_snapshots`` so a load marks all its snapshots in one write."""
        df.write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.path(table)}/version={version}")
        if mark:
            self.mark_snapshots([table], version)

    def mark_snapshots(self, tables: list[str], version: int) -> None:
        rows = [(t, version) for t in tables]
        marker = self.spark.createDataFrame(rows, "table string, version bigint").withColumn(
            "written_at", F.current_timestamp())
        self.append(marker, "_snapshots")

    def _marks(self, own: int | None = None) -> DataFrame | None:
        """Marks of snapshots that committed loads, or the load ``own``, have written."""
        marks = self.read("_snapshots")
        if marks is None:
            return None
        done = self.read(self.LOADS, self.LOADS_SCHEMA).select(F.col("load_id").alias("version"))
        if own is not None:
            done = done.unionByName(self.spark.createDataFrame([(own,)], "version bigint"))
        return marks.join(done, "version", "left_semi")

    def versions(self, before: int, own: int | None = None) -> dict[str, int]:
        """Latest version of every table below ``before``: one small read per load."""
        marks = self._marks(own)
        if marks is None:
            return {}
        rows = marks.where(F.col("version") < before).groupBy("table").agg(
            F.max("version").alias("v")).collect()
        return {r["table"]: int(r["v"]) for r in rows}

    def current_version(self, table: str, before: int | None = None) -> int | None:
        """Latest version written by a committed load, if asked for below ``before``."""
        marks = self._marks()
        if marks is None:
            return None
        marks = marks.where(F.col("table") == table)
        if before is not None:
            marks = marks.where(F.col("version") < before)
        return marks.agg(F.max("version")).first()[0]

    def read_snapshot(self, table: str, schema: StructType | str,
                      before: int | None = None) -> DataFrame:
        """The current snapshot; with ``before``, the one a rerun of that version
        started from, so reruns see the same input as the first attempt."""
        version = self.current_version(table, before)
        if version is None:
            return self.empty(schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/version={version}")
