"""Session settings and shared output locations.

Jobs that write tables or models put them under one shared root.  The root is
``cartwise.output.dir`` when set, else a ``cartwise`` folder inside the
cluster's ``spark.checkpoint.dir``.  On a cluster both settings must name
shared storage; only a local-mode session without a checkpoint folder gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "cartwise.output.dir"

# Settings the jobs are designed for: AQE re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed sort-merge partitions.
# Parquet expands several times when decoded, so the planner's size estimate
# of a scan is scaled up before it decides whether a side is small enough to
# broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "4.0",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set each recommended setting the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; error if none is set."""
    jsc = spark.sparkContext._jsc.sc()
    opt = jsc.getCheckpointDir()
    if opt.isDefined():
        return str(opt.get())
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return checkpoint_dir(spark)
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: a fresh scratch folder is shared by all of
        # its executors, so it is a valid checkpoint location.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwise-checkpoints-"))
        return checkpoint_dir(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder "
        "(for example on HDFS or object storage) before running this job"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables, rejects and saved models."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cartwise"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def export_name(data_dir: str) -> str:
    """Folder name for results of one export."""
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.strip("/"))


def run_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """New folder for one run over one export, so that earlier results stay readable."""
    return output_path(spark, name, export_name(data_dir), uuid.uuid4().hex)
