"""Small control files stored alongside the data, on any Hadoop file system the session can access."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from starload.jvm import file_system, hadoop_path, qualified_uri

_PLAIN_NAME = re.compile(r"[^\W_][\w .$-]*")

# Folders written by this process. No others are ever deleted.
_own_folders: set[str] = set()


def validate_folder_name(name: str) -> str:
    """Reject folder names that would be hidden from Spark or allow path traversal."""
    if not isinstance(name, str) or not _PLAIN_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a usable name: start with a letter or digit, "
            "then use letters, digits, spaces and . _ $ -"
        )
    return name


def resolve_arrow_uri(spark: SparkSession, uri: str) -> str:
    """Convert a Spark ``uri`` to one that tasks can open with Arrow's file systems.

    Arrow is unaware of the session's default file system and mounts, so both are resolved here.
    """
    path = hadoop_path(spark, qualified_uri(spark, uri))
    suffix = ""
    fs = file_system(spark, path)
    while not (path.isRoot() or fs.exists(path)):
        path, suffix = path.getParent(), f"/{quote(path.getName())}{suffix}"
    resolved_uri = fs.resolvePath(path).toUri().toASCIIString()
    return re.sub("^s3a:", "s3:", resolved_uri).rstrip("/") + suffix


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._fs = file_system(spark, hadoop_path(spark, self.uri))

    def entries(self, subfolder: str = "") -> list[str]:
        """List the non-hidden names in this folder or in ``subfolder``, in sorted order."""
        path = self._path(subfolder)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._path(name))

    @contextmanager
    def making(self, name: str) -> Iterator[None]:
        """Wrap a block that creates or overwrites folder ``name``. On failure, delete it if this process owns it."""
        if not self.has(name):
            _own_folders.add(f"{self.uri}/{name}")
        try:
            yield
        except BaseException:
            self.remove_if_own(name)
            raise
        _own_folders.add(f"{self.uri}/{name}")

    def remove_if_own(self, name: str) -> None:
        """Delete a folder if this process wrote it. Folders from other runs or tools are left in place."""
        if f"{self.uri}/{name}" in _own_folders:
            self._fs.delete(self._path(name), True)
            _own_folders.discard(f"{self.uri}/{name}")

    def read_json(self, name: str) -> Any | None:
        """Return the last fully written JSON value for this name, or None."""
        content = self._read(name)
        if content == b"":
            content = self._read(_backup_name(name))
        return json.loads(content) if content else None

    def write_json(self, name: str, value: Any) -> None:
        """Write a value as JSON. Overwriting truncates the file first, so a backup guards against a crash mid-write."""
        content = json.dumps(value).encode()
        if self._read(name):
            self._write(_backup_name(name), content)
        self._write(name, content)

    def _read(self, name: str) -> bytes | None:
        path = self._path(name)
        if not self._fs.exists(path):
            return None
        with closing(self._fs.open(path)) as stream:
            return stream.readAllBytes()

    def _write(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(name), True)) as stream:
            stream.write(content)

    def _path(self, name: str):
        return hadoop_path(self.spark, f"{self.uri}/{name}")


def _backup_name(name: str) -> str:
    return f"_{name}.spare"
