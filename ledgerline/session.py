"""Session settings and shared scratch locations.

All parsing of clock times, day boundaries and window labels in this
library is defined in UTC, so every job pins the session time zone.

Jobs that write an intermediate result and read it back put it under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which is shared
by all executors.  Only a local-mode session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a temporary folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`scratch_root` for one run of ``name``."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
