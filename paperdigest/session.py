"""Spark session settings and the shared work folder.

Jobs that write tables (index, ledger, quarantine, posts, run statistics) put
them under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared, reliable file system, so the written tables outlive lost executors and
cut long lineages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should start from; tuned per cluster by the operator.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paperdigest", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on the SparkContext.

    Read from ``spark.checkpoint.dir`` or from the directory already set on
    the SparkContext. Only a session with a ``local`` master and no setting
    gets a fresh folder under the system temp folder (there every executor
    runs on this machine); a cluster session without the setting fails with a
    clear message rather than write to machine-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="paperdigest-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables of one run of ``job``."""
    return f"{checkpoint_root(spark)}/paperdigest/{job}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back, so that what made it (a model, say) runs once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Set ``folder`` as checkpoint folder only when none is configured yet."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
