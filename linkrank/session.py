"""Where jobs keep their working data.

Jobs that cut lineage or save progress write into the shared folder the cluster
names in ``spark.checkpoint.dir``. A machine-local temporary folder would be lost
with its executor, so nothing here falls back to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the cluster-wide scratch space."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions.

    A non-numeric setting falls back to Spark's default of 200.
    """
    raw = str(spark.conf.get("spark.sql.shuffle.partitions", "200")).strip()
    return int(raw) if raw.isdigit() and int(raw) > 0 else 200


def broadcast_limit_bytes(spark: SparkSession, default: int = 64 << 20) -> int:
    """Largest table, in bytes, that operators broadcast after checking its size.

    Set ``linkrank.broadcastLimitBytes`` to change it; 0 turns broadcasting off.
    """
    return int(spark.conf.get("linkrank.broadcastLimitBytes", str(default)))
