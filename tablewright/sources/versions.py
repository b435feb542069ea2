"""Versioned output that supersedes earlier writes without overwriting them.

Each write goes to a new numbered directory and becomes visible only once its commit marker exists. Readers therefore
see either the old or the new data, and a failed write has no effect. Committing needs no rename or delete, which makes
it safe on object stores. Only one writer at a time is supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import HadoopPath

# Version kinds: a full snapshot, a delta since the previous version, or a tombstone for a dropped table.
FULL = "full"
CHANGES = "changes"
DROPPED = "dropped"

_COMMIT_MARKER = "_COMPLETE"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-([a-z]+)-[0-9a-f]+")


class ConcurrentWrite(RuntimeError):
    """Raised when a write is not committed because another writer committed first."""


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    path: str


class Versions:
    """The numbered version directories under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            v
            for v in self._attempts()
            if HadoopPath(self.spark, f"{v.path}/{_COMMIT_MARKER}").exists()
        )

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def live(self) -> list[Version]:
        """Return the latest full snapshot, if any, followed by all later versions."""
        live_versions = []
        for version in self.newest_first():
            live_versions.insert(0, version)
            if version.kind == FULL:
                break
        return live_versions

    def superseded(self) -> list[str]:
        """Return the paths that no new reader will open, including failed writes. Cleanup is left to their owner."""
        base = next((v for v in self.newest_first() if v.kind != CHANGES), None)
        return [
            v.path
            for v in self._attempts()
            if base and v != base and v.number <= base.number
        ]

    @contextmanager
    def writing(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block exits without an error."""
        previous = self.newest()
        if number is None:
            number = previous.number + 1 if previous else 0
        path = f"{self.path}/v{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield path
        if self.newest() != previous:
            raise ConcurrentWrite(self.path)
        HadoopPath(self.spark, f"{path}/{_COMMIT_MARKER}").write_text("")

    def publish(
        self, df: DataFrame | None, kind: str = FULL, number: int | None = None
    ) -> None:
        """Commit the next version, writing ``df`` to it if given."""
        with self.writing(kind, number) as path:
            if df is not None:
                df.write.parquet(path)

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                HadoopPath(self.spark, self.path).children(),
            ),
        )
        return sorted(
            (
                Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
                for match in matches
            ),
            reverse=True,
        )
