"""Versioned table replacement: readers always see a complete snapshot, either old or new.

New data is written to its own directory and *published* only once complete, so a rejected or
interrupted write needs no cleanup. Nothing is ever deleted or overwritten.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ginigrid.errors import SetupError
from ginigrid.storage import StoragePath, mark_managed_folder, get_hidden_sibling_path

MAX_VERSIONS = 1_000_000

_COMMIT_MARKERS_DIR = "_published"


@dataclass(frozen=True)
class Versions:
    """Table versions stored as subdirectories of ``folder``. The last one published is current.

    Publishing creates an empty commit marker whose name encodes the sequence number and version.
    This is atomic on any file system, including object stores, and moves no data. Running queries
    continue to read the version they started with.
    """

    spark: SparkSession
    folder: str

    def begin(self) -> str:
        """Create an unpublished version and return its directory."""
        version_name = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        StoragePath(self.spark, f"{self.folder}/{version_name}/_BEGUN").write_text("")
        return f"{self.folder}/{version_name}"

    def publish(self, version: str) -> None:
        """Commit a version, identified by directory or name, as the current version."""
        sequence_number = int((self._marks().last_name() or "0").partition(".")[0]) + 1
        marker_path = f"{self.folder}/{_COMMIT_MARKERS_DIR}/{sequence_number:09d}.{version.rpartition('/')[2]}"
        StoragePath(self.spark, marker_path).write_text("")

    def restore(self, version_name: str) -> None:
        """Roll back to a previously published version that still exists."""
        if version_name not in self.published() or version_name not in self.stored():
            raise SetupError(f"{self.folder} has no complete version {version_name}")
        self.publish(version_name)

    def current(self) -> str | None:
        """Return the current version's directory, or None if nothing has been published."""
        marker_name = self._marks().last_name()
        return marker_name and f"{self.folder}/{marker_name.partition('.')[2]}"

    def published(self) -> list[str]:
        """List the published version names in commit order."""
        return [
            marker.name.partition(".")[2]
            for marker in self._marks().matches("*", MAX_VERSIONS)
        ]

    def stored(self) -> list[str]:
        """List all version names, including incomplete ones. Only the current version is needed."""
        matches = StoragePath(self.spark, self.folder).matches("[0-9]*", MAX_VERSIONS)
        return [version.name for version in matches]

    def _marks(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{_COMMIT_MARKERS_DIR}")


class BuildMarker:
    """A completion marker in a table's directory that records the fingerprint of its inputs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.note = StoragePath(spark, f"{folder}/_BUILT_FROM")

    def inputs(self) -> str | None:
        """Return the recorded input fingerprint, or None if the table is incomplete."""
        return self.note.read_text() or None


@contextmanager
def replacing(
    spark: SparkSession, path: str, built_from: str | None = None
) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` on success.

    Use this for output that other tools read as a plain directory. The previous data is backed up
    in a hidden sibling directory. ``built_from`` is saved in the new table's :class:`BuildMarker`.
    """
    mark_managed_folder(spark, path)
    versions = _get_backup_versions(spark, path)
    target = StoragePath(spark, path)
    version_dir = versions.begin()
    yield f"{version_dir}/new"
    if built_from is not None:
        BuildMarker(spark, f"{version_dir}/new").note.write_text(built_from)
    if target.exists():
        versions.publish(version_dir)
        target.move_to(f"{version_dir}/replaced")
    StoragePath(spark, f"{version_dir}/new").move_to(path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if :func:`replacing` was interrupted between its renames."""
    if StoragePath(spark, path).exists():
        return path
    version_dir = _get_backup_versions(spark, path).current()
    return path if version_dir is None else f"{version_dir}/replaced"


def _get_backup_versions(spark: SparkSession, path: str) -> Versions:
    return Versions(spark, get_hidden_sibling_path(path, "versions"))
