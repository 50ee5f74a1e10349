"""Session helpers: a tuned local/cluster session and the shared folders jobs write to."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in this package assumes: adaptive execution (coalescing and
# skew-join splitting), UTC session time, and Arrow for the few Python steps.  The
# Python steps carry whole statements or prompts per row, so Arrow batches are kept
# small to bound worker memory when documents are large.
DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

TABLES_DIR_KEY = "creditflow.tables.dir"


def build_session(master: str | None = None, app_name: str = "creditflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` as the cluster names it.

    The setting is read from the session.  Only when it is unset does the
    package fall back to a folder inside the session's table warehouse
    (``spark.sql.warehouse.dir``), which is the other shared location every
    Spark deployment defines.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_creditflow_checkpoints"
    return value.rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write: ``creditflow.tables.dir``, else under the checkpoint folder."""
    value = spark.conf.get(TABLES_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_root(spark) + "/creditflow-tables"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the SparkContext so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers that run its pandas functions.

    Steps that run Python on executors (extraction, landing uploads, model
    calls) pickle references to functions of this package; the workers need the
    package on their path.  It is zipped in memory once per SparkContext,
    written to the shared checkpoint folder, and shipped with ``addPyFile``,
    Spark's own code-distribution mechanism.
    """
    sc = spark.sparkContext
    if getattr(sc, "_creditflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/packages/creditflow-{uuid.uuid4().hex}.zip"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(target)
    stream = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    sc._creditflow_shipped = True
