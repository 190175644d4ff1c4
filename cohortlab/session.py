"""Session defaults and shared work folders.

Operators never create sessions; applications and tests do.  Jobs that write
intermediate tables (to cut lineage or to resume after a stop) place them under
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for: adaptive execution re-plans joins and
#: coalesces partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cohortlab",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, and have checkpoints go there.

    It is the configured folder itself, not the random one that each SparkContext makes below it, so a later
    session finds what an earlier one wrote. Only a local-mode session without the setting gets a fresh folder of
    its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cohortlab-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that no live DataFrame needs.

    It does so when the JVM collects their plans, which a driver with memory to spare may put off for half an hour. Long
    iterations call this after each round, so that disks hold a few rounds and not all of them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_folder(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables, below the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "cohortlab", *parts)
