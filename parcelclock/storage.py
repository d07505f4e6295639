"""Single-file I/O for the few outputs that Spark's built-in writers cannot produce."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


class Storage:
    """Driver-side directory listing and small-file I/O on any Hadoop-compatible file system.

    ``root`` is the fully qualified path, with a scheme and no trailing slash.
    ``root_path`` is the same path without the scheme and authority.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        qualified = self._fs.makeQualified(self._path(root))
        self.root = qualified.toString().rstrip("/")
        self.root_path = qualified.toUri().getPath().rstrip("/")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def list_names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._path(f"{path}.pending")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")


class ManagedDirectory(Storage):
    """A uniquely named directory created by this class. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(self.root))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path(self.root), True)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Open a fully qualified ``path`` for writing from a Spark task.

    The file is renamed into place only once complete, so retried and speculative tasks are safe.
    """
    filesystem, target = _resolve_filesystem(path)
    directory = posixpath.dirname(target)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(directory)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target)


def open_in_task(path: str) -> pa.NativeFile:
    """Open a fully qualified ``path`` for reading from a Spark task."""
    filesystem, source = _resolve_filesystem(path)
    return filesystem.open_input_file(source)


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and a path within it.

    Hadoop paths are not URL-encoded, so only the scheme and authority go to Arrow's URI parser.
    """
    scheme, authority, file_path = _QUALIFIED_PATH.fullmatch(path).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), file_path
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, base_path = arrow_fs.FileSystem.from_uri(
        f"{scheme}://{authority or ''}/"
    )
    return filesystem, base_path.rstrip("/") + file_path
