"""Versioned storage for a set of tables, with exactly one current version."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gradecast.sources import folders
from gradecast.sources.outputs import OutputFolder


class VersionStore:
    """A folder of immutable versions, all retained to allow rollback.

    A version is committed once its commit marker exists. The current version is recorded in the
    names of empty log files, which cannot be partially written. Switching is therefore atomic:
    after any interruption, readers see either the old or the new version in full. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, version: int) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/version-{version}")

    def _numbers(self, suffix: str) -> list[int]:
        paths = folders.glob_paths(self.spark, f"{self.path}/version-*{suffix}")
        return sorted(int(re.findall(r"version-(\d+)", path)[-1]) for path in paths)

    def committed(self) -> list[int]:
        return self._numbers("/_COMMITTED")

    def history(self) -> list[int]:
        """Return versions in the order they were made current."""
        paths = folders.glob_paths(self.spark, f"{self.path}/current/*")
        entries = sorted(
            tuple(map(int, re.findall(r"\d+", path)[-2:])) for path in paths
        )
        return [version for _, version in entries]

    def current(self) -> OutputFolder | None:
        history = self.history()
        return self.folder(history[-1]) if history else None

    def make_current(self, version: int) -> None:
        if version not in self.committed():
            raise ValueError(f"{self.path} has no complete version {version}.")
        marker_path = (
            f"{self.path}/current/step-{len(self.history())}-version-{version}"
        )
        folders.write_marker(self.spark, marker_path)

    @contextmanager
    def publishing(self) -> Iterator[OutputFolder]:
        """Yield a new version's folder, then commit it and make it current on success."""
        version = max(self._numbers(""), default=0) + 1
        folder = self.folder(version)
        yield folder
        folders.write_marker(self.spark, folder.path_of("_COMMITTED"))
        self.make_current(version)
