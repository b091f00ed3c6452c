"""Where jobs keep checkpoints and intermediate tables.

Jobs that cut lineage or persist state write under the shared folder named by the
session setting ``spark.checkpoint.dir``. On a cluster that setting must point to shared
storage (HDFS, object store); it is read, never invented. Only a local-mode session
(tests, a laptop) without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, from ``spark.checkpoint.dir``.

    Registers it as the SparkContext checkpoint directory so that ``DataFrame.checkpoint``
    writes there. Raises on a cluster session without the setting.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; point it to a shared folder the executors can reach"
            )
        root = tempfile.mkdtemp(prefix="contactflow-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/contactflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the checkpointed frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that serves it (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]
