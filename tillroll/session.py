"""Where jobs keep state: checkpoints, stored tables and streaming progress.

The cluster names a shared folder in ``spark.checkpoint.dir``; every job that
writes state does so below it, so a lost executor or a restarted job finds its
state again. Only a local session (tests, a laptop) without that setting gets
a fresh private folder, recorded back into the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set to a fresh local folder only in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's state, distinct per job name and input location."""
    digest = hashlib.sha1("\0".join(map(str, inputs)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tillroll/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class StepTables:
    """Tables that an iterative job writes between its steps, in a new folder of its own.

    A written table cuts the lineage like a checkpoint and has one advantage in a
    loop: Spark plans the next step with its real size. A checkpoint keeps the size
    estimated for the plan behind it, and estimates that joins multiply round after
    round soon become numbers too long to compute with.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/tillroll/steps/{uuid.uuid4().hex}"
        self.written: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """``df``, written as Parquet and read again."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_buckets(self, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """``df``, written in buckets by ``key`` and read again: groups and joins by ``key`` leave it where it is."""
        name, path = f"tillroll_step_{uuid.uuid4().hex}", f"{self.folder}/{uuid.uuid4().hex}"
        df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
        self.written.append(path)
        table = self.spark.table(name)
        # Only the name goes; the files of a table with a path of its own stay.
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def keep_last(self) -> None:
        """Delete all tables written here but the last; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        for path in self.written[:-1]:
            old = jvm.org.apache.hadoop.fs.Path(path)
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self.written = self.written[-1:]
