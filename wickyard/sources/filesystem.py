"""File system metadata operations, using Hadoop on the driver and Arrow on the executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI produced by `FileSystem.uri`."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_visible_entries(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List the direct children of `folder`, sorted by name, excluding those Spark treats as hidden."""
    entries = filesystem.get_file_info(fs.FileSelector(folder))
    return sorted(
        (entry for entry in entries if entry.base_name[0] not in "._"),
        key=lambda entry: entry.path,
    )


def move_folder(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Move a folder of files, unless `source` is missing or `target` exists. A retry resumes an interrupted move.

    Object stores have no directories, so files are moved individually. A marker file in `source`
    records that this move owns `target`.
    """
    source_info, target_info, marker = filesystem.get_file_info(
        [source, target, f"{source}/_moving"]
    )
    if source_info.type == fs.FileType.NotFound or (
        target_info.type != fs.FileType.NotFound and not marker.is_file
    ):
        return
    if filesystem.type_name in ("local", "hdfs"):
        filesystem.move(source, target)
    else:
        filesystem.open_output_stream(marker.path).close()
        filesystem.create_dir(target)
        for entry in list_visible_entries(filesystem, source):
            filesystem.move(entry.path, f"{target}/{entry.base_name}")


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of `path`."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )

    def create_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, path: str, content: bytes) -> None:
        """Write a file, failing if it exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_new(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if `target` exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder path under `parent` and delete the folder when the context exits."""
        folder = make_unique_path(parent, "scratch")
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the application exits."""
        folder = make_unique_path(parent, "scratch")
        self.create_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder
