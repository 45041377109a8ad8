"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs write tables, quality reports and streaming checkpoints under one shared
folder.  On a cluster that folder must be visible to every executor, so it is
taken from the session: ``spark.lakeshore.workspace`` if set, else the
cluster's ``spark.checkpoint.dir``.  Only a local session with neither
setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore import __version__

WORKSPACE_CONF = "spark.lakeshore.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    A cluster without a configured checkpoint folder is an error: a folder on
    the driver's local disk would not be reachable from the executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return _strip_slash(configured)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-context folder; keep the stable parent.
        return _strip_slash(current).rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="lakeshore-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, *parts: str) -> str:
    """Shared folder for job outputs, optionally joined with sub-folder names."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark) + "/lakeshore"
    path = _strip_slash(root)
    for part in parts:
        path = f"{path}/{part}"
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_key(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "input"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def job_output(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Workspace folder for a job's outputs over the tables in ``data_dir``.

    Outputs are kept apart per input folder and per library version:
    resumable state (commit logs, stream checkpoints, merged history) must
    never be picked up by a run over other tables or by code that would have
    computed it differently.
    """
    return workspace(spark, "runs", input_key(data_dir), f"v{__version__}", *parts)


def run_output(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new output folder for one run of a job, so results handed out earlier stay readable."""
    return job_output(spark, data_dir, *parts, f"run-{uuid.uuid4().hex}")


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the shared workspace and read it back.

    Later steps start from files that survive lost executors, and what several of them need is computed once.
    """
    folder = workspace(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
