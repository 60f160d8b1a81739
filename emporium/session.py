"""Session settings and the shared work folder.

Jobs that store tables, checkpoints or backups write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local session gets a fresh temporary folder
when it is unset.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "emporium", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.driver.memory": "8g"}
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a new temporary folder, recorded in the session; a cluster session
    without it is an error, since a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables and checkpoints")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def kept_folder(spark: SparkSession, purpose: str, root: str) -> str:
    """The folder where runs over the same landing folder keep ledgers, logs and registries."""
    return f"{work_root(spark)}/{purpose}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
