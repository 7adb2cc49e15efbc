"""Session helpers: checkpoint location, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "panelcast.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all machines share: spark.checkpoint.dir, else the warehouse folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (conf or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, under the shared work or checkpoint folder."""
    root = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/panelcast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a result is reused by many jobs.

    The result is written to the shared folder as a Parquet table (computed once, columnar, and
    safe from lost executors) and read back.
    """
    path = f"{checkpoint_root(df.sparkSession)}/panelcast/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_small(df: DataFrame) -> DataFrame:
    """Persist a small, short-lineage intermediate that several jobs reuse (rebuilt from lineage if lost)."""
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The count is one cheap pass over a dimension-sized input. Beyond the bound the frame is
    returned as is and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
