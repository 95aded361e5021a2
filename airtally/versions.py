"""Versioned output folders that can be rewritten without affecting concurrent readers.

Nothing is overwritten in place. Each write goes to the next numbered subfolder and is committed
by creating an empty marker file next to it::

    routes/v000001/   routes/_v000001.full     full snapshot
    routes/v000002/   routes/_v000002.patch    incremental changes to the snapshot
    routes/v000003/   routes/_v000003.rollup   compacted changes, replacing all earlier patches
    routes/v000004/                            uncommitted write, ignored

A failed job therefore leaves committed data readable and can safely be rerun. Each folder
supports only one writer at a time.
"""

import time
from typing import NamedTuple

from pyspark.sql import SparkSession

from airtally import files

FULL, PATCH, ROLLUP = "full", "patch", "rollup"

RETENTION_SECONDS = 3600
"""How long an active writer retains its superseded versions for in-flight readers."""


class Version(NamedTuple):
    number: int
    kind: str

    @property
    def folder(self) -> str:
        return f"v{self.number:06d}"

    @property
    def marker(self) -> str:
        return f"_{self.folder}.{self.kind}"


class VersionedFolder:
    """Manages the numbered versions under an output path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._owned = files.PathAllocator(spark)
        self._last_sweep = time.monotonic()

    def current(self) -> list[str]:
        """Return paths of the latest full version and later changes; empty before any commit."""
        return [
            self.path_of(version) for version in _get_active_versions(self._committed())
        ]

    def superseded(self, retention_seconds: float) -> list[Version]:
        """Return the versions that were superseded at least ``retention_seconds`` ago."""
        committed = self._committed()
        cutoff = time.time() - retention_seconds
        while (
            committed
            and files.get_modification_time(self._spark, self.marker_of(committed[-1]))
            > cutoff
        ):
            committed.pop()
        return sorted(set(committed) - set(_get_active_versions(committed)))

    def begin(self, kind: str = FULL) -> Version:
        """Reserve the next version. Write to ``path_of(version)``, then ``commit`` or ``discard``."""
        folder_names = files.list_matching_names(self._spark, self._path, "v[0-9]*")
        latest_number = max(
            (int(name[1:]) for name in folder_names if name[1:].isdecimal()), default=0
        )
        version = Version(latest_number + 1, kind)
        self._owned.claim(self.path_of(version))
        return version

    def path_of(self, version: Version) -> str:
        return files.join(self._path, version.folder)

    def marker_of(self, version: Version) -> str:
        return files.join(self._path, version.marker)

    def commit(self, version: Version) -> None:
        """Make a written version visible, and periodically delete this instance's expired ones."""
        files.touch(self._spark, self._owned.claim(self.marker_of(version)))
        if time.monotonic() - self._last_sweep >= RETENTION_SECONDS:
            self._last_sweep = time.monotonic()
            for expired_version in self.superseded(RETENTION_SECONDS):
                self.discard(expired_version)

    def discard(self, version: Version) -> None:
        """Delete a version if this instance created it. Other runs' versions are never deleted."""
        self._owned.discard(self.marker_of(version))
        self._owned.discard(self.path_of(version))

    def _committed(self) -> list[Version]:
        markers = files.list_matching_names(
            self._spark, self._path, f"_v[0-9]*.{{{FULL},{PATCH},{ROLLUP}}}"
        )
        marker_parts = (marker.removeprefix("_v").split(".") for marker in markers)
        return sorted(Version(int(number), kind) for number, kind in marker_parts)


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is versioned output, otherwise ``path``."""
    current_paths = VersionedFolder(spark, path).current()
    if len(current_paths) > 1:
        raise ValueError(
            f"{path} holds a keyed table with patches; read it with KeyedTable"
        )
    if not current_paths and files.exists(
        spark, files.join(path, Version(1, FULL).folder)
    ):
        raise FileNotFoundError(f"no job has finished writing {path}")
    return current_paths[0] if current_paths else path


def require_unversioned_path(spark: SparkSession, path: str) -> None:
    """Reject versioned output as a streaming source, since each version would duplicate rows."""
    if (current_path := resolve_current_version(spark, path)) != path:
        raise ValueError(
            f"{path} holds versions of an output; stream one, such as {current_path}"
        )


def _get_active_versions(committed: list[Version]) -> list[Version]:
    active_versions: list[Version] = []
    for version in committed:
        num_retained = {FULL: 0, ROLLUP: 1, PATCH: len(active_versions)}[version.kind]
        active_versions[num_retained:] = [version]
    return active_versions
