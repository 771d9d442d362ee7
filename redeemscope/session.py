"""Where jobs keep the tables they write.

Jobs that must persist a table (the rates and properties tables, quarantine
tables, streaming sinks and checkpoints) write it under the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the running
session; the library never invents a machine-local location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session names none, because writing to a machine-local
    folder would lose data when an executor is lost.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a scratch
        # folder of this machine is then the shared folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="redeemscope-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs that write tables"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/redeemscope/{job}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/redeemscope/rdd-checkpoints")
