"""Folder operations and atomic writes on any file system that Spark can write to.

Data is written to a hidden staging folder and then renamed into place, so readers never see partial writes and nothing
is ever overwritten. Like streaming checkpoints, this requires atomic renames and a single writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def require(self) -> None:
        """Raise if the folder does not exist. A glob pattern would treat a mistyped path as an empty folder."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def partition_values(self, name: str) -> list[str]:
        """Return the raw partition values of the ``name=value`` subfolders."""
        return sorted(
            child.removeprefix(f"{name}=")
            for child in self._children()
            if child.startswith(f"{name}=")
        )

    def partition_paths(self, partition_columns: Sequence[str]) -> list[str]:
        """Return the relative paths of the leaf partitions in a layout partitioned by ``partition_columns``."""
        paths = [""]
        for column in partition_columns:
            paths = [
                f"{path}{column}={value}/"
                for path in paths
                for value in (self / path).partition_values(column)
            ]
        return paths

    def move_to(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by someone else in the meantime"
            )
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield this path as a temporary folder and delete it on exit. The path must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        try:
            yield self
        finally:
            self._file_system.delete(self._location, True)

    @contextmanager
    def staged(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> Iterator["Folder"]:
        """Write ``df`` as Parquet to a new hidden staging folder. Anything not moved out is deleted on exit."""
        with (self / f"_staging/{uuid.uuid4().hex}").temporary() as staging:
            df.write.options(**options).partitionBy(*partition_by).parquet(staging.path)
            yield staging

    def write_once(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to the subfolder ``name`` unless it already exists, so that retries are idempotent."""
        if not (self / name).exists():
            with self.staged(df, partition_by) as staging:
                staging.move_to(self / name)

    def _children(self) -> list[str]:
        """List child names, fetched as one string. A Py4J call per child would slow a job as its batches accumulate."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
