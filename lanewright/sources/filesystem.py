"""File operations missing from the DataFrame API, using the session's configured Hadoop file system."""

import tempfile
import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its own base directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    escaped_folder = "".join(
        f"\\{char}" if char in "*?[]{}\\" else char for char in folder
    )
    fs, glob = _resolve(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(glob) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new path and return a DataFrame backed by the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate without running a job. Useful for tuning, but not a bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    In local mode the setting is optional and defaults to the system temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


class ScratchDir:
    """A uniquely named temporary directory in shared storage.

    It is deleted when the application ends or, if used as a context manager, on leaving the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self.path = f"{get_shared_root(spark)}/lanewright-{uuid.uuid4().hex}"
        self._system, self._folder = _resolve(spark, self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory and return a DataFrame backed by the written files."""
        return write_parquet(df, f"{self.path}/{uuid.uuid4().hex}")

    def keep_partitioned(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Like :meth:`keep`, but partition by a low-cardinality column to enable partition pruning."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(partition_col).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.cancelDeleteOnExit(self._folder)
        self._system.delete(self._folder, True)


def scratch_path(spark: SparkSession) -> str:
    """Return an unused temporary path in shared storage that is deleted when the application ends."""
    return f"{ScratchDir(spark).path}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet in shared storage and reading it back.

    Unlike a cache, the table survives executor loss, and later scans read only the columns they need.
    """
    return ScratchDir(df.sparkSession).keep(df)
