"""Session helpers: table loading with normalised types and shared scratch folders.

Timestamps in the landed parquet tables are naive; Spark reads them as
``timestamp_ntz``. The library works in ``timestamp`` with the session time
zone pinned to UTC, so loading casts every ``timestamp_ntz`` column once, at
the scan, where the cast is free.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast naive timestamp columns to session-zone timestamps."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with normalised column types."""
    return normalize_types(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor can reach it, so tables written there survive the loss of
    any executor, unlike a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tickloom/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder below the checkpoint root for tables about ``root`` that later runs read again."""
    return f"{checkpoint_root(spark)}/tickloom/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared checkpoint root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder: the plan restarts from here."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
