"""File access by exact name on any file system that Arrow supports (mounted, HDFS, S3, GCS, Azure)."""

from __future__ import annotations

import io
import os
import re
import shutil
import uuid
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark import SparkContext, TaskContext
from pyspark.sql import SparkSession

from wakelens.scratch import is_local_master

PARTIAL_PREFIX = ".wakelens-partial-"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs", "abfs")


class Folder:
    """A directory whose entries are accessed by literal name, without globbing, escaping or hidden-file filtering.

    A location without a scheme resolves against Spark's default file system, as it does for Spark's own readers.
    """

    def __init__(self, location: str | os.PathLike):
        location = os.fspath(location)
        self.location = (
            location
            if _URI_PATTERN.fullmatch(location)
            else _qualify_location(location)
        ).rstrip("/")

    def __reduce__(self):
        return Folder, (self.location,)

    def uri(self, name: str) -> str:
        """Return an entry's URI in the form that Spark's readers and writers accept."""
        return f"{self.location}/{name}"

    def child(self, name: str) -> Folder:
        return Folder(self.uri(name))

    def exists(self) -> bool:
        filesystem, path = self._resolved
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def create(self) -> None:
        filesystem, path = self._resolved
        filesystem.create_dir(path, recursive=True)

    @property
    def mounted_path(self) -> str | None:
        """The local path of a ``file:`` location, or ``None`` for any other scheme."""
        scheme, _, path = _URI_PATTERN.fullmatch(self.location).groups("")
        return (path or "/") if scheme == "file" else None

    def describe(self, name: str) -> fs.FileInfo:
        filesystem, _ = self._resolved
        return filesystem.get_file_info(self._entry(name))

    def subfolder_names(self) -> list[str]:
        filesystem, path = self._resolved
        return [
            info.base_name
            for info in filesystem.get_file_info(fs.FileSelector(path))
            if not info.is_file
        ]

    def read(self, name: str, n_bytes: int | None = None) -> bytes:
        filesystem, _ = self._resolved
        with filesystem.open_input_file(self._entry(name)) as stream:
            return stream.read(n_bytes)

    def open(self, name: str, decompress: bool = False) -> pa.NativeFile:
        """Open a buffered input stream. If ``decompress`` is set, the codec is inferred from the file extension."""
        filesystem, _ = self._resolved
        return filesystem.open_input_stream(
            self._entry(name), "detect" if decompress else None, buffer_size=2**16
        )

    def write(
        self, name: str, content: bytes | BinaryIO, compress: bool = False
    ) -> None:
        """Atomically create or replace a file, so a failed or retried task never leaves it partially written.

        If ``compress`` is set, the content is compressed with the codec inferred from the file extension.
        """
        filesystem, path = self._resolved
        target_path = write_path = self._entry(name)
        # Object store uploads are already atomic; other file systems need a temporary file and a rename.
        if filesystem.type_name not in _OBJECT_STORES:
            write_path = f"{path}/{PARTIAL_PREFIX}{uuid.uuid4().hex}{name[-4:]}"
        with filesystem.open_output_stream(
            write_path, "detect" if compress else None
        ) as stream:
            shutil.copyfileobj(
                io.BytesIO(content) if isinstance(content, bytes) else content,
                stream,
                2**20,
            )
        if write_path != target_path:
            filesystem.move(write_path, target_path)

    def _entry(self, name: str) -> str:
        if not is_valid_file_name(name):
            raise ValueError(f"{name!r} is not the name of a file in a folder")
        return f"{self._resolved[1]}/{name}"

    @cached_property
    def _resolved(self) -> tuple[fs.FileSystem, str]:
        if self.mounted_path:
            return fs.LocalFileSystem(), self.mounted_path
        scheme, host, path = _URI_PATTERN.fullmatch(self.location).groups("")
        return fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        )


def is_valid_file_name(name: str | None) -> bool:
    """Check that ``name`` is a single valid path component. Names come from data, so this prevents path traversal."""
    return (
        name not in (None, "", ".", "..")
        and "/" not in name
        and "\0" not in name
        and len(name.encode()) <= 255
    )


def resolve_hadoop_path(
    sc: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, as Spark's readers would resolve it."""
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _qualify_location(location: str) -> str:
    """Convert a path without a scheme to a fully qualified URI.

    A task only receives such a path from a file listing, and resolves it against the executor's local mounts.
    """
    if TaskContext.get():
        return f"file:{os.path.abspath(location)}"
    sc = SparkSession.active().sparkContext
    filesystem, path = resolve_hadoop_path(sc, location)
    uri = filesystem.makeQualified(path).toString()
    if uri.startswith("file:") and not is_local_master(sc.master):
        raise ValueError(
            f"{location} would lie on each machine's own disk; write {uri} if all of them mount it"
        )
    return uri
