"""Session settings and the shared folder jobs write to.

Jobs that cut lineage (``DataFrame.checkpoint``), save models or write result
tables put their files under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
that every executor can reach; nothing here ever falls back to a
machine-local folder there.  Only a ``local[...]`` session without that
setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT_KEY = "termsight.localStorageRoot"


def build_session(master: str = "local[*]", app_name: str = "termsight",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and partition counts from measured
    sizes, ANSI mode stays on, times are UTC, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  A local-mode session without one gets a new temporary
    folder; any other session without one is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    local_root = sc.getConf().get(_LOCAL_ROOT_KEY, None) or spark.conf.get(_LOCAL_ROOT_KEY, None)
    if local_root:
        return local_root
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; its parent is the root.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="termsight-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new output folder for one run of a job under the shared root."""
    return f"{storage_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a cached or
    locally checkpointed copy, and keeps later plans short.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The known schema saves a look into the files, and a table without rows may have none.
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition columns come back last; restore the producer's column order.
    return out.select(*df.columns)


_SHIPPED_KEY = "termsight.shippedPackage"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per context.

    Jobs that run pandas code in tasks (grouped maps, batch maps) call this, so
    they work however the application was launched.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.getLocalProperty(_SHIPPED_KEY) or spark.conf.get(_SHIPPED_KEY, None):
            return
        import shutil

        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="termsight-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "termsight"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
        try:
            sc.addPyFile(archive)
        except Exception as err:  # already shipped by another session on this context
            if "FileAlreadyExists" not in str(err):
                raise
        spark.conf.set(_SHIPPED_KEY, archive)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if a write left one there, else None; storage errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or none with files
            return None
        raise
