"""Byte-level access to a folder on local disk, HDFS or an object store, usable inside tasks."""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<rest>/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Temporary files orphaned by ``Folder.write`` when an executor is lost.
_PENDING_FILE_PATTERN = re.compile(r"\.pending-[0-9a-f]{32}")


def get_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses to access a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return an absolute URI, resolving plain paths against the session's default file system."""
    if _URI.fullmatch(location):
        return location
    hadoop_fs, path = get_hadoop_path(spark, location)
    return hadoop_fs.makeQualified(path).toString()


class StorageError(Exception):
    """A storage I/O error. Unlike a parse error, it must fail the task so that Spark retries it."""


@dataclass(frozen=True)
class Folder:
    """A flat folder. Instances are picklable, so task closures can capture them."""

    filesystem: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve a path or Hadoop-style URI to a folder the same way Spark does."""
        scheme, remainder = _URI.fullmatch(qualify_path(spark, location)).groups()
        if scheme == "file":
            return cls(fs.LocalFileSystem(), "/" + remainder.strip("/"))
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(remainder.rstrip('/'), safe='/:@')}"
        return cls(*fs.FileSystem.from_uri(uri))

    def create(self) -> Folder:
        self.filesystem.create_dir(self.path, recursive=True)
        return self

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound

    def sizes(self) -> dict[str, int]:
        """Map the name of each top-level file to its size in bytes."""
        return dict(self.entries())

    def entries(self) -> Iterator[tuple[str, int]]:
        """Iterate over each file's name and size. Local and mounted folders are listed lazily."""
        return (
            entry
            for entry in self._files()
            if not _PENDING_FILE_PATTERN.fullmatch(entry[0])
        )

    def _files(self) -> Iterator[tuple[str, int]]:
        if not isinstance(self.filesystem, fs.LocalFileSystem):
            listing = self.filesystem.get_file_info(fs.FileSelector(self.path))
            yield from (
                (entry.base_name, entry.size) for entry in listing if entry.is_file
            )
            return
        with os.scandir(self.path) as listing:
            for entry in listing:
                # A file may be renamed while the folder is being listed.
                with suppress(FileNotFoundError):
                    if entry.is_file():
                        yield entry.name, entry.stat().st_size

    def open(self, name: str) -> io.BufferedReader:
        """Open a file as a seekable stream. Open and read failures raise ``StorageError``."""
        with _wrap_storage_errors(name):
            return io.BufferedReader(
                _StorageStream(name, self.filesystem.open_input_file(self._at(name)))
            )

    def read(self, name: str, start: int = 0, end: int | None = None) -> bytes:
        with self.open(name) as stream:
            stream.seek(start)
            return stream.read(-1 if end is None else end - start)

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, so that task retries are safe."""
        target_path = self._at(name)
        temp_path = self._at(f".pending-{uuid.uuid4().hex}")
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.filesystem.move(temp_path, target_path)

    def _at(self, name: str) -> str:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of a file in a flat folder")
        return f"{self.path}/{name}"


@contextmanager
def _wrap_storage_errors(name: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"cannot read {name!r}: {error}") from error


class _StorageStream(io.RawIOBase):
    """Wraps read failures in ``StorageError``, since parsers also raise ``OSError`` on bad data."""

    def __init__(self, name: str, handle) -> None:
        self._name, self._handle = name, handle

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._handle.seek(offset, whence)

    def readinto(self, buffer) -> int:
        with _wrap_storage_errors(self._name):
            return self._handle.readinto(buffer)

    def readall(self) -> bytes:
        with _wrap_storage_errors(self._name):
            return self._handle.read()

    def close(self) -> None:
        self._handle.close()
        super().close()
