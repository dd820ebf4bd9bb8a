"""Working folders and intermediate tables below the session's ``spark.checkpoint.dir``.

That folder is shared by the whole cluster, so whatever is written there outlives any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If it is unset, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
    return sc.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Return ``label`` with a unique random suffix."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{shared_root(spark)}/{make_unique_name(label)}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch directory and read them back, truncating lineage and preventing recomputation."""
    path = make_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return ``row_count`` and the given aggregates, observed in the same pass."""
    observation = Observation()
    metric_exprs = {"row_count": F.count(F.lit(1)), **measures}
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        ),
        label,
    )
    return materialized, observation.get
