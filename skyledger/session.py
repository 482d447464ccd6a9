"""Session helpers: recommended settings, the checkpoint folder and table locations."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs. AQE re-plans joins at
# run time (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

WAREHOUSE_CONF_KEY = "skyledger.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "skyledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    It comes from the SparkContext or from ``spark.checkpoint.dir``. Jobs that
    cut lineage need it, so a missing setting is an error rather than a silent
    fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no more than rereading a file.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only where none is set."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which the (spark, data_dir) jobs store their warehouses."""
    configured = spark.conf.get(WAREHOUSE_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/skyledger"


def warehouse_for(spark: SparkSession, data_dir: str, suffix: str = "") -> str:
    """A stable warehouse folder for one raw-data folder (and optional variant)."""
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1((norm + "|" + suffix).encode()).hexdigest()[:10]
    name = os.path.basename(norm) or "data"
    return f"{warehouse_root(spark)}/{name}{('-' + suffix) if suffix else ''}-{tag}"
