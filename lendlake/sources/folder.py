"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import get_checkpoint_dir


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


@dataclass(frozen=True)
class Folder:
    """A path on the session's Hadoop file system. `made_here` marks a directory this run created and its contents."""

    spark: SparkSession
    path: str
    made_here: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Folder:
        """Return a new scratch directory under the cluster's shared checkpoint directory."""
        return cls(spark, get_checkpoint_dir(spark)).new_child(prefix)

    def __enter__(self) -> Folder:
        """Use a directory created by this run as a temporary directory, deleted on exit."""
        self._require_made_here()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def __truediv__(self, name: str) -> Folder:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.path}")
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory. It is not created until the first write."""
        return replace(self / f"{prefix}-{uuid.uuid4().hex}", made_here=True)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker subdirectory, which is listed by `names`."""
        self._fs.mkdirs((self / name)._path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.new_child("draft")
        self.replace_text(temp_file.path.rpartition("/")[2], text)
        temp_file.move_to(self / name)

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a small file in place. The write is not atomic, so readers must tolerate a truncated file."""
        stream = self._fs.create((self / name)._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def store(self, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Write a DataFrame to a new subdirectory and read it back, truncating its lineage."""
        path = self.new_child("rows").path
        df.write.parquet(path, partitionBy=partition)
        return self.spark.read.schema(df.schema).parquet(path)

    def move_to(self, target: Folder) -> None:
        """Move a file or directory created by this run to its final path."""
        self._require_made_here()
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Raise `PermissionError` if this run did not create it."""
        self._require_made_here()
        self._fs.delete(self._path, True)

    def _require_made_here(self) -> None:
        if not self.made_here:
            raise PermissionError(f"{self.path} was not made by this run")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
