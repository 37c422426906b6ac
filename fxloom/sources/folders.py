"""Filesystem operations that jobs perform outside Spark's readers and writers."""

import re
import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded path."""
    return unquote(uri).replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any filesystem accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._files = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that a path without a scheme resolves to the same location outside Hadoop."""
        return self._files.makeQualified(self._child("")).toUri().toASCIIString()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subfolder, or an empty list if it does not exist."""
        folder = self._child(name)
        statuses = self._files.listStatus(folder) if self._files.exists(folder) else ()
        return [
            entry
            for entry in self._relative(statuses, folder)
            if not entry.startswith(("_", "."))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``a/*/b*``, including hidden ones."""
        statuses = self._files.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return self._relative(statuses, self._child(""))

    def _relative(self, statuses, folder) -> list[str]:
        if not statuses:
            return []
        # Format the paths as a single {a,b} string in the JVM to avoid one Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            entry[:-1]
            for entry in listing.split(f"{self._files.makeQualified(folder)}/")[1:]
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a staging file and renaming it."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(staging_name, name)

    def publish_next(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging folder, then rename the folder to the next sequence number."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        self.rename(staging_name, f"{max(map(int, self.names()), default=0) + 1:010d}")

    def publish_over(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging folder, then replace ``name`` with that folder.

        Any existing entry is archived under ``_replaced``. If ``write`` fails, the entry is left untouched.
        """
        write_id = uuid.uuid4().hex
        write(f"{self.path}/_draft-{write_id}")
        if self._files.exists(self._child(name)):
            self.create("_replaced")
            self.rename(name, f"_replaced/{name}-{write_id}")
        self.rename(f"_draft-{write_id}", name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination already exists."""
        if self._files.exists(self._child(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")
