"""File operations on any file system that Spark is configured for, such as HDFS or S3A."""

import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Listing and renaming are I/O-bound, so many requests can run concurrently.
_CONCURRENT_REQUESTS = 32
_LAST_PATH_SEGMENT = re.compile(r"(?<!/)/[^/]+\Z")

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    operation: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a file operation to all items using a thread pool."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(operation, items))


class Folder:
    """File operations on a directory. All methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop_store = HadoopStore(spark, str(root))
        self.root = hadoop_store.qualified_root
        self._store = MountedStore() if self.root.startswith("file:") else hadoop_store
        self._scratch: set[str] = set()

    @property
    def writer_options(self) -> dict[str, str]:
        """Spark writer options for files that this class will later move."""
        return self._store.writer_options

    def uri(self, path: str = "") -> str:
        """Return the fully qualified URI for use with Spark readers and writers."""
        root = self.root
        while path.startswith("../"):
            # Parent references stop at the file system root.
            root = _LAST_PATH_SEGMENT.sub("", root)
            path = path.removeprefix("../")
        return f"{root}/{path}"

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._store.exists(self.uri(path))

    def is_file(self, path: str = "") -> bool:
        """Return whether the path exists and is a file."""
        return self._store.is_file(self.uri(path))

    def names(self, path: str = "") -> list[str]:
        """List sorted entry names, except those Spark hides. Empty if the directory is missing."""
        names = self._store.names(self.uri(path)) if self.exists(path) else []
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self, path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._store.make(self.uri(path))

    def touch(self, path: str) -> None:
        """Write an empty file to an existing directory."""
        self.overwrite(path, "")

    def overwrite(self, path: str, content: str) -> None:
        """Write a small file to an existing directory. A crash may leave it truncated."""
        self._store.write(self.uri(path), content.encode())

    def read_text(self, path: str) -> str | None:
        """Return the content of a small file, or None if it does not exist."""
        try:
            return self._store.read(self.uri(path)).decode()
        except (OSError, Py4JJavaError):
            if self.exists(path):
                return self._store.read(self.uri(path)).decode()
            return None

    def write_once(self, path: str, content: str) -> None:
        """Write a small file atomically. An existing file is left unchanged."""
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
        self.make(parent)
        self._store.write(self.uri(temp_path), content.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename without overwriting. An existing target is treated as a completed move."""
        if self.exists(target):
            return
        self.make(posixpath.dirname(target))
        try:
            self._store.rename(self.uri(source), self.uri(target))
        except (OSError, Py4JJavaError):
            if not self.exists(target):
                raise

    def new_scratch(self, parent: str) -> str:
        """Create a uniquely named scratch directory that ``discard_scratch`` can later delete."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self.make(path)
        self._scratch.add(path)
        return path

    def discard_scratch(self, path: str) -> None:
        """Delete a directory from this instance's ``new_scratch``. Nothing else is ever deleted."""
        self._scratch.remove(path)
        self._store.remove_tree(self.uri(path))


class HadoopStore:
    """Storage backend using Hadoop's ``FileSystem`` with the session's config and credentials."""

    writer_options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(root)
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.qualified_root: str = (
            self._fs.makeQualified(root_path).toString().rstrip("/")
        )

    def exists(self, uri: str) -> bool:
        return self._fs.exists(self._path(uri))

    def is_file(self, uri: str) -> bool:
        return self._fs.isFile(self._path(uri))

    def names(self, uri: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(uri))
        ]

    def make(self, uri: str) -> None:
        self._fs.mkdirs(self._path(uri))

    def read(self, uri: str) -> bytes:
        with closing(self._fs.open(self._path(uri))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, uri: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(uri))) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def remove_tree(self, uri: str) -> None:
        self._fs.delete(self._path(uri), True)


class MountedStore:
    """Storage backend for ``file:`` URIs on a local disk or network mount.

    Without its native library, Hadoop spawns a ``chmod`` process for each file and directory it
    creates and writes sidecar checksum files. Direct file access is about 50 times faster.
    """

    writer_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }

    def exists(self, uri: str) -> bool:
        return _to_local_path(uri).exists()

    def is_file(self, uri: str) -> bool:
        return _to_local_path(uri).is_file()

    def names(self, uri: str) -> list[str]:
        return os.listdir(_to_local_path(uri))

    def make(self, uri: str) -> None:
        _to_local_path(uri).mkdir(parents=True, exist_ok=True)

    def read(self, uri: str) -> bytes:
        return _to_local_path(uri).read_bytes()

    def write(self, uri: str, content: bytes) -> None:
        _to_local_path(uri).write_bytes(content)

    def rename(self, source: str, target: str) -> None:
        _to_local_path(source).rename(_to_local_path(target))

    def remove_tree(self, uri: str) -> None:
        shutil.rmtree(_to_local_path(uri), ignore_errors=True)


def _to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
