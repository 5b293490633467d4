"""Where jobs keep durable working data: models, stream checkpoints, written tables.

Everything durable goes below one shared root so that it survives the loss of any
executor or driver host. The root is, in order of preference:

1. the session setting ``spark.shiprisk.workDir``;
2. the cluster's checkpoint folder, ``spark.checkpoint.dir``;
3. the folder given to ``SparkContext.setCheckpointDir`` in this application;
4. in local mode only (driver and executors on one machine), a fresh temporary
   folder for this application.

On a cluster a machine-local folder is never chosen; with none of the first three
set, jobs that need durable storage raise.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.shiprisk.workDir"
_LOCAL_ROOTS: dict[str, str] = {}


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write durable data."""
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        # setCheckpointDir appends a per-application folder; keep data one level up.
        return _parent(checkpoint)
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="shiprisk-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError(
        "No shared work folder: set spark.shiprisk.workDir or spark.checkpoint.dir, "
        "or call SparkContext.setCheckpointDir, before running jobs that write durable data."
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root."""
    return "/".join([work_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the work root, for output owned by one run."""
    *head, last = parts
    return work_path(spark, *head, f"{last}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``Dataset.checkpoint`` a folder below the work root when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_path(spark, "checkpoints"))
