"""Session settings and the shared working folder.

Jobs that write (facts, orphan stores, quarantine, ledgers, stream checkpoints)
put their tables under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins at run time
# (broadcasting a side only when its measured size is below the threshold) and
# splits skewed shuffle partitions; time zone pinned so timestamps never shift.
# Stored facts are partitioned by date, and the anti-joins carry the date, so
# dynamic partition pruning (on by default) reads only the batch's dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A batch of feed rows joined to all stored ids: a runtime bloom filter from the
    # batch side prunes the stored side before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("larder")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs refuse to run without one."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/larder/{name}/{uuid.uuid4().hex}"
