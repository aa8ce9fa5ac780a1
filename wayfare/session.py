"""Locations a job takes from its SparkSession.

Jobs never invent machine-local paths: the warehouse folder and the
checkpoint folder both come from the session's configuration, so on a
cluster they point at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.wayfare.warehouse"


def warehouse_dir(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder that holds the warehouse tables, one sub-folder per table.

    An explicit argument wins; then the ``spark.wayfare.warehouse`` setting;
    then a ``wayfare`` folder inside ``spark.sql.warehouse.dir``.
    """
    if warehouse:
        return warehouse.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wayfare"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def run_id() -> str:
    """A fresh id for folders a single run creates (and may remove)."""
    return uuid.uuid4().hex[:12]
