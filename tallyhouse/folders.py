"""Small-file access on any file system supported by Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_GLOB_CHARACTERS = frozenset("*?[]{}")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class FileInfo(NamedTuple):
    """A file's path relative to a folder, size in bytes and modification time."""

    name: str
    size: int
    changed_at: int


class File:
    """A user-editable file. Local files have no checksum file, since a manual edit would invalidate it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self.location = Folder(spark, location).location
        fs, self._path = resolve_hadoop_path(spark, self.location)
        if self._path.getName().startswith((".", "_")):
            raise ValueError(
                f"Spark would pass over a file with this hidden name: {location}"
            )
        if fs.isDirectory(self._path):
            raise IsADirectoryError(self.location)
        self._files = fs.getRawFileSystem() if self.location.startswith("file:") else fs

    def digest(self) -> str:
        """Return the SHA-256 hex digest of the file's contents."""
        if not self._files.exists(self._path):
            raise FileNotFoundError(self.location)
        with closing(self._files.open(self._path)) as stream:
            return self._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(
                stream
            )

    def fill_from(self, folder: Folder, name: str) -> None:
        """Copy the file ``name`` from ``folder`` to this file, overwriting any existing contents."""
        with folder.open(name) as source, closing(
            self._files.create(self._path, True)
        ) as target:
            source.transferTo(target)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if _GLOB_CHARACTERS.intersection(str(location)):
            raise ValueError(
                f"Spark would take this location for a pattern and miss its files: {location}"
            )
        self._path = getattr(spark._jvm, _PATH_CLASS)
        self._files, root = resolve_hadoop_path(spark, str(location))
        self.location: str = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self.path(name)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(self.path(pattern))) or []
        return sorted(
            match.getPath().toString()[len(self.location) + 1 :] for match in matches
        )

    def files(
        self, should_skip: Callable[[str], bool], prefix: str = ""
    ) -> Iterator[FileInfo]:
        """List files recursively, excluding files and folders whose base name satisfies ``should_skip``."""
        for entry in self._files.listStatus(self._path(self.path(prefix))):
            name = entry.getPath().getName()
            if should_skip(name):
                continue
            if entry.isDirectory():
                yield from self.files(should_skip, f"{prefix}{name}/")
            else:
                yield FileInfo(
                    prefix + name, entry.getLen(), entry.getModificationTime()
                )

    def rename(self, name: str, new_name: str, editable: bool = False) -> None:
        """Rename a file or folder without overwriting an existing destination.

        A local ``editable`` file is moved without its checksum, which would make it unreadable after an edit.
        """
        fs = (
            self._files.getRawFileSystem()
            if editable and self.location.startswith("file:")
            else self._files
        )
        if self.has(new_name) or not fs.rename(
            self._path(self.path(name)), self._path(self.path(new_name))
        ):
            raise FileExistsError(self.path(new_name))

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name to write to and then rename. Staged data is deleted on failure."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        except BaseException:
            self._files.delete(self._path(self.path(name)), True)
            raise

    def open(self, name: str) -> AbstractContextManager[JavaObject]:
        """Open a file as a Java input stream."""
        return closing(self._files.open(self._path(self.path(name))))

    def read_text(self, name: str) -> str:
        with self.open(name) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        with self.draft() as staging_name:
            stream = self._files.create(self._path(self.path(staging_name)), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.rename(staging_name, name)
