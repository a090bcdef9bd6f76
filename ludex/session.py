"""Session helpers: building a session for local runs and finding the shared
folder that jobs use for checkpoints, saved models and written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.ludex.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ludex", checkpoint: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster build the session with the cluster's own settings instead;
    the jobs only read settings, they do not rely on these values.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config(CHECKPOINT_CONF, checkpoint or tempfile.mkdtemp(prefix="ludex-ckpt-"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a fresh private folder; on a cluster
    a missing setting is an error, since a machine-local folder is not shared
    by executors.
    """
    path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="ludex-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables and models a job writes for the input at ``data_dir``.

    ``spark.ludex.output.dir`` when set, else a sub-folder of the checkpoint
    folder, keyed by the input location so different inputs never mix.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "ludex-output")
    place = data_dir if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(root, key)
