"""Versioned output directories with atomic commits that never overwrite existing data."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tabwright.sources.files import list_directory, write_text

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)(?:-.+)?")
_COMMIT_MARKER_PATTERN = re.compile(r"_(v(\d+)(?:-(.+))?)\.complete")


class Version(NamedTuple):
    path: str
    tag: str | None
    number: int


class VersionedFolder:
    """A directory in which each write creates a numbered subdirectory, committed by a sibling marker file.

    A failed write leaves the previous version current, and readers of older versions are unaffected.
    Old versions are never deleted automatically. Concurrent writers are not supported. With ``sole_writer``
    (e.g. for a streaming query), the directory is listed once and the cached listing is updated on each write.
    """

    def __init__(self, spark: SparkSession, path: str, sole_writer: bool = False):
        self.spark, self.path = spark, path
        self._remembered = list_directory(spark, path) if sole_writer else None

    def _names(self) -> list[str]:
        return (
            list_directory(self.spark, self.path)
            if self._remembered is None
            else self._remembered
        )

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._names()))
        return [
            Version(f"{self.path}/{marker[1]}", marker[3], int(marker[2]))
            for marker in markers
        ]

    def latest(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1].path

    def publish(self, write_fn: Callable[[str], None], tag: str | None = None) -> str:
        """Call ``write_fn`` with the path of a new version, commit the version, and return its path."""
        names = self._names()
        number = 1 + max(
            (
                int(match[1])
                for match in filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
            ),
            default=0,
        )
        name = f"v{number:08d}" + (f"-{tag}" if tag else "")
        names.append(name)
        write_fn(f"{self.path}/{name}")
        write_text(self.spark, f"{self.path}/_{name}.complete")
        names.append(f"_{name}.complete")
        return f"{self.path}/{name}"
