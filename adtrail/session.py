"""Session settings and the shared storage folder.

Every table this library writes lives under the folder the cluster names in
``spark.checkpoint.dir``: that folder is shared by all executors and survives
the loss of any one of them, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Names the folder of the lasting warehouse; all executors must share it.
WAREHOUSE_SETTING = "spark.adtrail.warehouse.dir"

# Settings the library relies on: UTC session clock for timestamp arithmetic,
# ANSI casts so malformed numbers fail the job, adaptive execution to coalesce
# small shuffles and split skewed join partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Should a stream keep state, RocksDB keeps it off the JVM heap and spills to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "adtrail",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        # A single-machine session: its executors share the local disk.
        path = tempfile.mkdtemp(prefix="adtrail-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Where relations that many jobs read are kept: the folder named by the
    setting WAREHOUSE_SETTING, else one in the shared folder."""
    path = spark.conf.get(WAREHOUSE_SETTING, None) or f"{shared_dir(spark)}/adtrail/warehouse"
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/adtrail/{purpose}/{uuid.uuid4().hex}"
