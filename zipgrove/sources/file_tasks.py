"""File operations that run inside Spark tasks via ``DataFrame.mapInArrow``.

Spark's built-in sources can't list empty files, read only the end of a file or set output file
names. All writes here are idempotent, so task retries are safe.
"""

from __future__ import annotations

import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

# Marks files that are still being written or were left behind by a failed task.
_TEMP_FILE_PREFIX = ".zipgrove-draft-"

_INITIAL_READ_BYTES = 1024
_COPY_BUFFER_BYTES = 8 << 20


def list_files(batches: Batches, base: str) -> Batches:
    """Yield path (relative to `base`) and size_bytes for the files in each (folder, recursive)."""
    filesystem, root = resolve_filesystem(base)
    for batch in batches:
        for row in batch.to_pylist():
            folder = posixpath.normpath(f"{root}/{row['folder']}")
            selector = fs.FileSelector(
                folder, allow_not_found=True, recursive=row["recursive"]
            )
            entries = filesystem.get_file_info(selector)
            files = [
                f
                for f in entries
                if f.is_file and not f.base_name.startswith(_TEMP_FILE_PREFIX)
            ]
            paths = pa.array(
                [posixpath.relpath(file.path, root) for file in files], pa.string()
            )
            sizes = pa.array([file.size for file in files], pa.int64())
            yield pa.record_batch({"path": paths, "size_bytes": sizes})


def read_tails(batches: Batches, base: str) -> Batches:
    """Add a `tail` column with the last tag of each file (path, size_bytes) that has a table_name."""
    filesystem, root = resolve_filesystem(base)
    for batch in batches:
        tails = [
            row["table_name"]
            and _read_last_tag(filesystem, f"{root}/{row['path']}", row["size_bytes"])
            for row in batch.to_pylist()
        ]
        yield batch.append_column("tail", pa.array(tails, pa.string()))


def write_files(batches: Batches, base: str) -> Batches:
    """Write each (path, content) row to a file under `base` and yield the paths."""
    filesystem, root = resolve_filesystem(base)
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with new_file(filesystem, root, path) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def join_files(batches: Batches, base: str, head: str, foot: str) -> Batches:
    """Concatenate the part files in each `parts` directory into `path` and yield the paths."""
    filesystem, root = resolve_filesystem(base)
    for batch in batches:
        for row in batch.to_pylist():
            source_fs, parts_dir = resolve_filesystem(row["parts"])
            entries = source_fs.get_file_info(fs.FileSelector(parts_dir))
            with new_file(filesystem, root, row["path"]) as file:
                file.write(head.encode())
                for part_path in sorted(
                    p.path for p in entries if p.base_name.startswith("part-")
                ):
                    with source_fs.open_input_stream(part_path) as stream:
                        shutil.copyfileobj(stream, file, _COPY_BUFFER_BYTES)
                file.write(foot.encode())
        yield batch.select(["path"])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def _read_last_tag(filesystem: fs.FileSystem, path: str, size: int) -> str:
    """Read from the file's last ``<`` onward, minus trailing whitespace. Empty if there is none."""
    start = size
    end = None
    chunk_size = _INITIAL_READ_BYTES
    with filesystem.open_input_file(path) as file:
        while start:
            chunk_size = min(chunk_size, start)
            start -= chunk_size
            chunk = file.read_at(chunk_size, start)
            if end is None and (stripped_length := len(chunk.rstrip())):
                end = start + stripped_length
            if (tag_offset := chunk.rfind(b"<")) >= 0:
                return file.read_at(
                    end - start - tag_offset, start + tag_offset
                ).decode(errors="replace")
            chunk_size = min(2 * chunk_size, _COPY_BUFFER_BYTES)
    return ""


@contextmanager
def new_file(
    filesystem: fs.FileSystem, root: str, path: str
) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `path` once it is complete."""
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"Path leads out of the dump folder: {path!r}")
    folder = posixpath.dirname(f"{root}/{path}")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, f"{root}/{path}")


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
