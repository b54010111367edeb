"""Session helpers: a tuned SparkSession and the shared work folder taken from the session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "sheetfold",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session shares its local disk with every task.
        path = tempfile.mkdtemp(prefix="sheetfold-")
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, for one run's output."""
    return f"{checkpoint_dir(spark)}/sheetfold/{name}/run-{uuid.uuid4().hex}"


ADAPTIVE_CONF = "spark.sql.adaptive.enabled"


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Let Spark size the shuffles of the plans that run within.

    A stream's own session has this switched off, because state is tied to a fixed number of partitions. What a
    micro-batch does with its rows afterwards keeps no state, and would else run every shuffle, however
    small, in that many tasks.
    """
    before = spark.conf.get(ADAPTIVE_CONF)
    spark.conf.set(ADAPTIVE_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE_CONF, before)


SHIPPED_CONF = "sheetfold.library.shipped"


def local_path(uri: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path; None for remote stores."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return None
    return uri


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per session).

    The package folder is zipped into the shared work folder and added with ``addPyFile``;
    clusters that install the package on every executor can skip this.
    """
    if spark.conf.get(SHIPPED_CONF, "false") == "true":
        return
    import os
    import zipfile
    local = local_path(fresh_path(spark, "library"))
    if local is None:
        # A remote work folder: executors are expected to have the package installed.
        return
    package = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "sheetfold.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_CONF, "true")


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder of the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` only once (an eager
    ``checkpoint()`` of an unpersisted frame runs its plan twice) and survives lost executors.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
