"""Spark session helpers.

`build_session` gives a session tuned for the library's jobs: UTC session time
zone (every table stores UTC times), adaptive query execution with skew-join
splitting (comment tables are heavily skewed towards a few videos), and the UI
switched off for batch runs.

`work_dir` resolves the shared folder that jobs use for checkpoints and
intermediate tables.  On a cluster it must be the shared `spark.checkpoint.dir`;
only a local-mode session without that setting gets a fresh private folder.

`ship_library` sends this package to the workers, for jobs whose functions run
there.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sentiflow") -> SparkSession:
    """Create (or return) a SparkSession configured for the library."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.memory", os.environ.get("SENTIFLOW_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads `spark.checkpoint.dir` (or the SparkContext checkpoint directory).
    When it is unset and the session runs in local mode, a new private folder
    is created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        # Setting it again would nest a new folder in it.
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="sentiflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run of one job."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per
    session, so that only the machine that submits a job needs it installed."""
    name, package = "sentiflow-library.zip", Path(__file__).parent
    if name in spark.sparkContext._python_includes:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="sentiflow-"), name)
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
