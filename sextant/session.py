"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (runtime re-planning, skew
# splitting, partition coalescing and size-checked broadcast conversion), UTC
# for all timestamp arithmetic, Arrow for the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sextant", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for lineage cuts and job outputs.

    This is the checkpoint folder the session names; failing that, the
    session's warehouse folder. Both are cluster-wide locations, never a
    machine-local scratch folder; on a cluster, a warehouse on a local disk is refused.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
        if path.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"executors may not share {path}: set spark.checkpoint.dir to a folder of the cluster's storage")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``, under ``out_dir`` or the shared folder."""
    base = (out_dir or f"{shared_dir(spark)}/sextant").rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back, for tables with several readers."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with pandas steps pickle functions of this package; executors import
    it from a zip added with ``addPyFile``, as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="sextant-code-")
    archive = os.path.join(folder, "sextant.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
