"""Session helpers: a tuned local/cluster session and the shared work folder.

Jobs that persist results (summaries, saved frames, slice documents, streaming
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test) do we create one ourselves.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "orderlens") -> SparkSession:
    """A session with the settings every job expects: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and saved outputs, as Spark addresses it.

    Read from ``spark.checkpoint.dir``. When that is unset, a local session gets a fresh
    private folder, registered so that later calls agree; on a cluster each machine would
    see a different folder, so the setting is required there.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if not current:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
            current = sc.getCheckpointDir()
        spark.conf.set(CHECKPOINT_CONF, current)
    return current


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    path = os.path.join(shared_dir(spark), "orderlens", job, uuid.uuid4().hex)
    return path
