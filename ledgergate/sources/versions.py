"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and becomes visible once its commit file exists::

    relation_entries/
        v00000001/  part-..., _COMMIT     superseded
        v00000002/  part-...              uncommitted, ignored
        v00000003/  part-..., _COMMIT     current

A job can therefore be interrupted at any point without exposing partial output to readers. Nothing
is ever deleted; cleanup of old versions is left to the storage retention policy. Each directory
supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

COMMIT_FILE = "_COMMIT"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})")


@dataclass(frozen=True)
class Version:
    """The version number, path and commit metadata (``notes``) of a single write."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A versioned directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._highest_seen = 0

    def version_path(self, number: int) -> str:
        """Return the directory path of the given version."""
        return f"{self.path}/v{number:08}"

    def matching(self, numbers: Iterable[int], pattern: str) -> list[str]:
        """Return the full glob path for each given version in which ``pattern`` has a match."""
        paths = [f"{self.version_path(number)}/{pattern}" for number in numbers]
        return [
            path for path in paths if self._files.globStatus(self._hadoop_path(path))
        ]

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for number in range(self._highest(), 0, -1):
            commit_path = self._hadoop_path(self.version_path(number), COMMIT_FILE)
            if self._files.exists(commit_path):
                with closing(self._files.open(commit_path)) as stream:
                    metadata = json.loads(bytes(stream.readAllBytes()))
                return Version(number, self.version_path(number), metadata)
        return None

    def finished_by(self, run_id: str | None) -> bool:
        """Return whether ``run_id`` committed the current version, so a restart can skip it."""
        current = self.current() if run_id is not None else None
        return current is not None and current.notes.get("run_id") == run_id

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = self._highest() + 1
        version = Version(number, self.version_path(number), metadata)
        yield version
        temp_path = self._hadoop_path(version.path, f"{COMMIT_FILE}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(version.notes).encode())
        if not self._files.rename(
            temp_path, self._hadoop_path(version.path, COMMIT_FILE)
        ):
            raise OSError(f"could not commit {version.path}")

    def _highest(self) -> int:
        """Return the highest version number in use, listing once and then probing sequentially."""
        root_path = self._hadoop_path(self.path)
        if not self._highest_seen and self._files.exists(root_path):
            names = (
                status.getPath().getName()
                for status in self._files.listStatus(root_path)
            )
            numbers = (
                int(match[1])
                for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
                if match
            )
            self._highest_seen = max(numbers, default=0)
        while self._files.exists(
            self._hadoop_path(self.version_path(self._highest_seen + 1))
        ):
            self._highest_seen += 1
        return self._highest_seen
