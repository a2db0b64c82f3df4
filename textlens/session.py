"""Session construction and the shared working folder.

Jobs that must write before they can read back (round trips, streaming
sinks, saved models) put their files under the folder named by
``spark.checkpoint.dir``: on a cluster this is shared storage every executor
can reach, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "textlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, since a machine-local folder would not survive a lost executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="textlens-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder, one per call."""
    return f"{checkpoint_root(spark)}/textlens/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small aggregates that several later jobs read, so the large
    input behind them is scanned once; the lineage is cut, so a lost
    executor does not force a rescan either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    The package is zipped in memory, written to the shared folder and added
    with ``addPyFile``, so executors on any machine can import the helpers
    that pandas UDFs call.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    marker = "spark.textlens.shipped"
    if sc.getLocalProperty(marker) == "1" or spark.conf.get(marker, "0") == "1":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("textlens", os.path.relpath(full, root)))
    target = f"{scratch_path(spark, 'pyfiles')}/textlens.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    spark.conf.set(marker, "1")
