"""Session helpers: a tuned SparkSession for local runs and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Deletes an execution's shuffle files when it ends, not when the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", app: str = "wordbond", shuffle_partitions: int | None = None,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with spark-submit instead; the library only
    needs adaptive execution (the default) and a shared ``spark.checkpoint.dir``.
    """
    parts = shuffle_partitions or (os.cpu_count() if cores == "*" else int(cores))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables, shared by every executor.

    It is the one named by ``spark.checkpoint.dir``; a session without it uses
    the folder of its managed tables (``spark.sql.warehouse.dir``), which every
    executor reaches as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wordbond-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, on whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


class WorkFolder:
    """Intermediate tables of one job, written as Parquet under the shared folder.

    Writing a step cuts its lineage, so a lost executor costs a re-read, and
    lets Spark delete the step's shuffle files at once.  ``drop`` deletes steps
    that nothing reads any more; it only ever touches folders this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.steps: set[str] = set()

    def write(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` as step ``step`` (each name once) and return the written table."""
        path = f"{self.root}/{step}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.steps.add(step)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *steps: str) -> None:
        """Delete written steps."""
        for step in steps:
            if step not in self.steps:
                raise ValueError(f"step {step!r} was not written here")
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{step}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.steps.discard(step)
