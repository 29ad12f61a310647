"""Directory utilities for Hadoop-compatible file systems, and scratch space shared by executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class FileSystem:
    """Wraps the file system of ``root`` for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def publish(self, staging_dir: str, target: str) -> None:
        """Atomically rename a staging directory so that readers never see partial output."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self.exists(target) or not self._files.rename(
            self._path(staging_dir), target_path
        ):
            raise OSError(
                f"could not publish {target}; is another job writing this table?"
            )

    def new_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = f"{parent.rstrip('/')}/pumpledger-{label}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._files.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def passing_folder(self, parent: str, label: str) -> Iterator[str]:
        """Like ``new_folder``, but delete the directory when the context exits."""
        directory = self.new_folder(parent, label)
        try:
            yield directory
        finally:
            self._files.delete(self._path(directory), True)


def escape_glob(path: str) -> str:
    """Escape wildcard characters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured for intermediate data.

    The setting is optional only in local mode, where all executors share this machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    parent = get_checkpoint_dir(spark)
    return FileSystem(spark, parent).new_folder(parent, label)


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an empty shared temporary directory that is deleted when the context exits."""
    parent = get_checkpoint_dir(spark)
    with FileSystem(spark, parent).passing_folder(parent, label) as directory:
        yield directory


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage and is resilient to executor loss. Unlike a cache or a checkpoint,
    it also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_dir))
