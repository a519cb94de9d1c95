"""File and folder operations on any file system that Spark can read. This module does not process rows."""

import re
import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

# Matches any glob metacharacter. The pattern works both as a glob and as a regular expression.
GLOB_CHARACTER = r"[\\\*\?\[\]\{\}]"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat every path as a pattern."""
    return re.sub(GLOB_CHARACTER, r"\\\g<0>", path)


def get_parent_path(path: str) -> str:
    """Return the parent folder of ``path``, which may be a URI."""
    return path.rstrip("/").rpartition("/")[0]


def name_of(path: str) -> str:
    """Return the basename of ``path``."""
    return path.rstrip("/").rpartition("/")[2]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._java_class = partial(getattr, spark._jvm)
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise if ``path`` does not exist, so that a mistyped path is never treated as an empty folder."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def encoded(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI, as in ``_metadata.file_path``."""
        return self._path(self.qualified(path)).toUri().toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths of the files and folders matching ``pattern`` under ``folder``."""
        return self._paths(self._matches(folder, pattern))

    def has_match(self, folder: str, pattern: str) -> bool:
        """Return whether any path under ``folder`` matches ``pattern``."""
        return len(self._matches(folder, pattern)) > 0

    def empty_files(self, folder: str, pattern: str) -> list[str]:
        """List the matching zero-byte files, which Spark's readers silently skip."""
        empty_statuses = (
            status
            for status in self._matches(folder, pattern)
            if status.isFile() and not status.getLen()
        )
        return sorted(status.getPath().toString() for status in empty_statuses)

    def modified_at(self, path: str) -> datetime:
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def set_modified_at(self, path: str, mtime: datetime) -> None:
        self._system.setTimes(self._path(path), int(mtime.timestamp() * 1000), -1)

    def children(self, folder: str, skip: tuple[str, ...] = ("_", ".")) -> list[str]:
        """Return the sorted entry names in ``folder``, by default excluding hidden ones as Spark's readers do."""
        if not self.exists(folder):
            return []
        names = map(name_of, self._paths(self._system.listStatus(self._path(folder))))
        return [name for name in names if not name.startswith(skip)]

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def copy_in(self, source: str, target: str) -> None:
        """Copy one file, from this file system or another, to ``target``, which must not exist."""
        source_path = self._path(source)
        file_util = self._java_class("org.apache.hadoop.fs.FileUtil")
        source_fs = source_path.getFileSystem(self._settings)
        file_util.copy(
            source_fs,
            source_path,
            self._system,
            self._path(target),
            False,
            False,
            self._settings,
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not exist."""
        temp_path = f"{get_parent_path(path)}/.draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file non-atomically. The path must not exist and should not be visible to readers yet."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def _matches(self, folder: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or ()
        )

    def _paths(self, statuses) -> list[str]:
        """Return the sorted paths of ``statuses``. They are joined in the JVM to avoid a Py4J call per entry."""
        if not len(statuses):
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._java_class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
