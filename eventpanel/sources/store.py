"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists. An interrupted
job therefore leaves the previous output readable, and a rerun supersedes output without deleting anything.
Concurrent writers to the same directory are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventpanel.sources import files

COMMIT_MARKER = "_FINISHED"
VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d{8})-[0-9a-f]{8}(?:-(?P<tag>.+))?")


@dataclass(frozen=True)
class Version:
    """A set of tables written in one commit. ``tag`` holds provenance metadata supplied by the writer."""

    folder: str
    number: int
    tag: str

    @property
    def name(self) -> str:
        """The version's unique directory name."""
        return self.folder.rpartition("/")[2]

    def path(self, table: str) -> str:
        """Return the path of ``table`` in this version."""
        return f"{self.folder}/{table}"


class VersionedStore:
    """Manages the versions in one output directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in sorted(files.list_dir(self.spark, self.folder), reverse=True):
            match = VERSION_NAME_PATTERN.fullmatch(name)
            if match and files.exists(
                self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}"
            ):
                yield Version(
                    f"{self.folder}/{name}", int(match["number"]), match["tag"] or ""
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output in {self.folder}")
        return version

    @contextmanager
    def writing(self, tag: str = "") -> Iterator[Version]:
        """Yield a new version to write tables into, and commit it if the block exits without an exception."""
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        name = "-".join(filter(None, [f"v{number:08d}", uuid.uuid4().hex[:8], tag]))
        version = Version(f"{self.folder}/{name}", number, tag)
        yield version
        files.touch(self.spark, version.path(COMMIT_MARKER))
