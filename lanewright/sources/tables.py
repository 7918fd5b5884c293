"""Parquet tables with atomic overwrite and append.

Each write goes to its own directory and becomes visible once it has a commit marker. A job that fails mid-write
therefore leaves existing data readable, and nothing under a caller's location is ever deleted. A table consists of its
latest *version* (a full snapshot) and the appended *batches* with higher commit numbers.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewright.session import run_concurrently
from lanewright.sources.filesystem import glob_paths, touch, write_parquet

VERSION = "version"
BATCH = "batch"
_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NUMBER_DIGITS = 10


def _commit_folder_glob(commit_type: str) -> str:
    return f"{commit_type}-{'[0-9]' * _COMMIT_NUMBER_DIGITS}-*"


def _parse_commit_number(folder_name: str) -> int:
    return int(folder_name.split("-")[1])


class VersionedOutput:
    """A location that holds the committed versions and batches of one table, export or report."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def committed(self, commit_type: str) -> dict[int, str]:
        """Return the committed directories of the given type, keyed by commit number in ascending order."""
        names = (
            path.split("/")[0]
            for path in glob_paths(
                self.spark,
                self.location,
                f"{_commit_folder_glob(commit_type)}/{_COMMIT_MARKER}",
            )
        )
        return {_parse_commit_number(name): f"{self.location}/{name}" for name in names}

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.committed(VERSION)
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed at {self.location}.")
        return versions[max(versions)]

    def live_folders(self, before: float = float("inf")) -> list[str]:
        """Return the directories of the latest version and subsequent batches with commit numbers below ``before``."""
        versions = {
            number: path
            for number, path in self.committed(VERSION).items()
            if number < before
        }
        latest_version = max(versions, default=-1)
        batches = [
            path
            for number, path in self.committed(BATCH).items()
            if latest_version < number < before
        ]
        return [versions[latest_version], *batches] if versions else batches

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List superseded and orphaned directories for a retention job to delete.

        Retaining the previous version protects in-flight readers and retried batches.
        """
        versions = self.committed(VERSION)
        retained_versions = sorted(versions)[-versions_to_keep:] or [-1]
        candidates = [
            name
            for name in glob_paths(
                self.spark, self.location, _commit_folder_glob(BATCH)
            )
            if _parse_commit_number(name) < retained_versions[0]
        ]
        candidates += [
            name
            for name in glob_paths(
                self.spark, self.location, _commit_folder_glob(VERSION)
            )
            if _parse_commit_number(name) <= retained_versions[-1]
        ]
        retained_folders = {versions.get(number) for number in retained_versions}
        return [
            folder
            for name in candidates
            if (folder := f"{self.location}/{name}") not in retained_folders
        ]

    def begin(self, commit_type: str = VERSION, number: int | None = None) -> str:
        """Return a new output path, using the next commit number by default. Readers ignore it until committed."""
        if number is None:
            number = max(self.committed("*"), default=-1) + 1
        return f"{self.location}/{commit_type}-{number:0{_COMMIT_NUMBER_DIGITS}d}-{uuid.uuid4().hex[:12]}"

    def commit(self, folder: str) -> None:
        """Write the commit marker, making a fully written directory visible to readers."""
        touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with a new version and read it back."""
        return self._write(df, VERSION, number)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append a batch and read it back. The write is skipped if batch ``number`` is already committed."""
        return self._write(df, BATCH, number)

    def read(
        self, schema: StructType | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the table. If a schema is given, a table with no commits reads as an empty DataFrame."""
        folders = self.live_folders(before)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*folders)
        if not folders:
            raise FileNotFoundError(f"Nothing has been committed at {self.location}.")
        return self.spark.read.parquet(*folders)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Compact the table into one version, reusing the last commit number so later numbers stay available."""
        last_commit = max(self.committed("*"))
        return self.replace(transform(self.read(before=last_commit + 1)), last_commit)

    def _write(self, df: DataFrame, commit_type: str, number: int | None) -> DataFrame:
        if number is not None and (
            committed_folder := self.committed(commit_type).get(number)
        ):
            return self.spark.read.schema(df.schema).parquet(committed_folder)
        folder = self.begin(commit_type, number)
        written_df = write_parquet(df, folder)
        self.commit(folder)
        return written_df


class TableSet:
    """Named Parquet tables that share one directory, so that they can be committed together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}
        self._borrowed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def __contains__(self, name: str) -> bool:
        return (
            name in self._tables
            or name in self._borrowed
            or bool(glob_paths(self.spark, self.folder, name))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name in self._borrowed:
                return self._borrowed[name]
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table unless it is already materialized, and return a DataFrame backed by its files."""
        if name not in self._tables:
            self._tables[name] = write_parquet(df, self.path(name))
        return self._tables[name]

    def keep_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables as concurrent jobs."""
        run_concurrently(self.spark, lambda name: self.keep(name, tables[name]), tables)

    def borrow(self, tables: Mapping[str, DataFrame]) -> None:
        """Register externally stored tables in this set. A table written here under the same name takes precedence."""
        self._borrowed |= tables

    def keep_borrowed(self) -> None:
        """Copy the externally stored tables into this directory, which must be self-contained before commit."""
        self.keep_all(self._borrowed)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` and read it back."""
    return VersionedOutput(df.sparkSession, location).replace(df)


def read_table(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table by catalog name or, if ``source`` contains a slash, by path.

    The path may hold plain Parquet files or a table written by this library. Passing a schema avoids an inference job.
    """
    if "/" not in source:
        return spark.table(source)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(VersionedOutput(spark, source).live_folders() or [source]))
