"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables, models or streaming checkpoints write
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # A union must not claim its children's hash partitioning: with adaptive
    # coalescing the children can be laid out differently, and a group-by
    # above the union would then miss matching keys.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sessionlens") -> SparkSession:
    """A local session with the settings the library expects (used by tests and tools)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime options the operators rely on (UTC clock, AQE, skew joins)."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


_local_dirs: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local,
    each application gets one private temporary folder; a cluster session
    without the setting is an error, since a machine-local folder would not be
    visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not conf_dir:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    if sc.applicationId not in _local_dirs:
        _local_dirs[sc.applicationId] = tempfile.mkdtemp(prefix="sessionlens-")
        sc.setCheckpointDir(os.path.join(_local_dirs[sc.applicationId], "rdd"))
    return _local_dirs[sc.applicationId]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, computed once and read back from the work folder.

    Spark then knows its real size. A join with a small table so written moves only
    that table, where an estimate would have it shuffle the other side as well.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
