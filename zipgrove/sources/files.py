"""Manage directories and small metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

# By default, the streaming file source ignores files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class Location:
    """A fully qualified path. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()
        self._made_here = False
        self._files_made_here: set[str] = set()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str, folders: bool) -> list[str]:
        """List child paths matching a Hadoop glob: directories if `folders` is true, else files."""
        glob_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{literal_glob(self._text)}/{pattern}"
        )
        statuses = self._fs.globStatus(glob_path) or []
        return sorted(
            status.getPath().toString()
            for status in statuses
            if status.isDirectory() == folders
        )

    def read_json(self) -> Any | None:
        """Parse this file as JSON. Returns None if it is missing or only partially written."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write_json(self, content: Any, overwrite: bool = True) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def ensure(self) -> Location:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def make(self) -> Location:
        """Create this directory, failing if it exists. `discard` only deletes ones created this way."""
        if self.exists():
            raise FileExistsError(self._text)
        self._made_here = True
        return self.ensure()

    def make_temporary(self) -> Location:
        """Create this as a new directory that is deleted when the application exits."""
        self.make()
        self._fs.deleteOnExit(self._path)
        return self

    def take_files(self, source: Location, relative_paths: Sequence[str]) -> None:
        """Move files here from `source`, keeping their relative paths. Skips any already moved."""
        for folder in {path.rpartition("/")[0] for path in relative_paths}:
            self._fs.mkdirs(self._path.suffix(f"/{folder}"))
        for path in relative_paths:
            source_path = source._path.suffix(f"/{path}")
            target_path = self._path.suffix(f"/{path}")
            if self._fs.exists(source_path) and not self._fs.rename(
                source_path, target_path
            ):
                raise OSError(f"Could not move {source}/{path} to {self}")
        if source._made_here:
            self._files_made_here.update(relative_paths)

    def retire_files(self, relative_paths: Sequence[str], archive: Location) -> None:
        """Delete the given files if this run created them; otherwise move them to `archive`."""
        owned_paths = self._files_made_here.intersection(relative_paths)
        archive.take_files(
            self, [path for path in relative_paths if path not in owned_paths]
        )
        for path in owned_paths:
            self._fs.delete(self._path.suffix(f"/{path}"), False)
        self._files_made_here -= owned_paths

    def discard(self) -> None:
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
