"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "catchment") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CATCHMENT_DRIVER_MEMORY", "16g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private
    folder; on a cluster a missing setting is an error, because executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="catchment-ckpt-")
    sc.setCheckpointDir(_LOCAL_WORK[key])
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under the shared work area."""
    base = checkpoint_dir(spark)
    return f"{base}/catchment-runs/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the saved copy.

    Used where a small intermediate result feeds several actions: the saved
    copy is read instead of recomputing the lineage, and it survives the
    loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
