"""Session helpers: building a session, durable intermediates, output folders.

Intermediate results that several jobs must see identically (a ranked table,
fitted features) are cut from their lineage with ``DataFrame.checkpoint`` in
the shared folder the cluster names in ``spark.checkpoint.dir``.  When no such
folder is configured they are persisted instead; a lost cached block is then
recomputed from the same physical plan, which gives the same rows.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.patronage.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "patronage",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, if the cluster names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later jobs read the same rows.

    Uses a reliable checkpoint when a checkpoint folder is configured, else a
    memory-and-disk persist of the same physical plan.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first so the checkpoint write does not compute the plan twice.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it arrives in fewer partitions.

    Large inputs already have many partitions and pass through unchanged; a
    small input read from one file would otherwise run as a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.patronage.output.dir`` if set, else a folder beside the checkpoints,
    else the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return os.path.join(os.path.dirname(ckpt.rstrip("/")), "patronage-tables")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(warehouse, "patronage")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name``; never reused."""
    return os.path.join(output_root(spark), name, f"run-{uuid.uuid4().hex}")


def state_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job that reads ``source`` keeps its progress from run to run."""
    return os.path.join(output_root(spark), name, f"source-{hashlib.sha256(source.encode()).hexdigest()[:16]}")
