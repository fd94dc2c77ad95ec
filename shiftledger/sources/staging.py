"""Staged writes that publish Spark output only once it is complete.

Overwriting a folder deletes the old data before the new data exists. Instead, Spark writes to a draft folder under
``_staging``, next to the table, and the draft is then renamed into place. Replaced data is also kept there until
the storage retention policy expires it. Renames are instant on HDFS and other hierarchical file systems.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shiftledger.session import new_workspace_path

_STAGING_DIR = "_staging"
# A draft entry with this prefix is a tombstone: the entry it names is removed without a replacement.
_SUPERSEDED_PREFIX = "_superseded-"
_SWAP_LOCK = threading.RLock()
_MAX_CONCURRENT_RENAMES = 8


class HadoopFileSystem:
    """Wrapper around a location's Hadoop file system, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so other libraries and hosts resolve the path the same way as Spark."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must be an unused path in an existing folder."""
        target_path = self._path(target)
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(
                f"Could not move {source} to {target}. Is another job writing to the same table?"
            )

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


class TrialFolder(HadoopFileSystem):
    """Scratch folder for a store created by the current run. This is the only place where data is ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._made = new_workspace_path(spark, "store")
        super().__init__(spark, self._made)
        self.make_folder(self._made)

    @property
    def path(self) -> str:
        return self._made

    def remove_earlier_versions(self) -> None:
        """Delete the drafts and replaced table versions that this run left in the folder."""
        staging_dir = f"{self._made}/{_STAGING_DIR}"
        if self.exists(staging_dir) and not self._system.delete(
            self._path(staging_dir), True
        ):
            raise OSError(f"Could not remove {staging_dir}.")


class StagingArea:
    """Stages and publishes drafts for one location. Supports a single writer at a time.

    A swap takes several renames, so the draft is first marked as ready. If a rename fails, completed renames are
    rolled back and readers see the old data again. If the job is killed mid-swap, the next writer completes it.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self.files = HadoopFileSystem(spark, self.location)
        parent, name = posixpath.split(self.location)
        self._folder = posixpath.join(parent, _STAGING_DIR, name)
        self._whole, self._entries = (
            f"{self._folder}/ready-whole",
            f"{self._folder}/ready-entries",
        )

    def recover(self) -> None:
        """Complete any swap left unfinished by a killed writer. Only writers may call this."""
        with _SWAP_LOCK:
            self._publish([])

    def new_draft(self) -> str:
        """Return a unique staging path for Spark to write to."""
        return f"{self._folder}/draft-{_new_version_id()}"

    def leftovers(self) -> list[str]:
        """List the paths of replaced versions and abandoned drafts."""
        return [
            f"{self._folder}/{name}" for name in sorted(self.files.names(self._folder))
        ]

    def add(self, draft_path: str, name: str) -> None:
        """Publish the draft as a new subfolder of the location in a single rename."""
        self.files.make_folder(self.location)
        self.files.move(draft_path, f"{self.location}/{name}")

    def swap_whole(self, draft_path: str) -> None:
        """Replace the entire contents of the location with the draft."""
        self._swap(draft_path, self._whole)

    def swap_entries(self, draft_path: str, superseded: Iterable[str] = ()) -> None:
        """Publish the draft's entries, overwriting by name, and remove ``superseded`` entries. Others are unchanged."""
        for name in superseded:
            self.files.make_folder(f"{draft_path}/{_SUPERSEDED_PREFIX}{name}")
        self._swap(draft_path, self._entries)

    def _swap(self, draft_path: str, ready_path: str) -> None:
        with _SWAP_LOCK:
            self.recover()
            self.files.move(draft_path, ready_path)
            completed_renames = [(draft_path, ready_path)]
            try:
                self._publish(completed_renames)
            except Exception:
                for source, target in reversed(completed_renames):
                    self.files.move(target, source)
                raise

    def _publish(self, completed_renames: list[tuple[str, str]]) -> None:
        """Rename any ready draft into place, recording each rename in ``completed_renames`` for rollback."""
        fs = self.files
        backup_dir = f"{self._folder}/replaced-{_new_version_id()}"

        def replace_path(
            source: str | None, target: str, backup_path: str, target_exists: bool
        ) -> None:
            for rename, is_needed in (
                ((target, backup_path), target_exists),
                ((source, target), source),
            ):
                if is_needed:
                    fs.move(*rename)
                    completed_renames.append(rename)

        def publish_entry(entry: str, existing_names: set[str]) -> None:
            name = entry.removeprefix(_SUPERSEDED_PREFIX)
            source = f"{self._entries}/{name}" if name == entry else None
            replace_path(
                source,
                f"{self.location}/{name}",
                f"{backup_dir}/{name}",
                name in existing_names,
            )

        if fs.exists(self._whole):
            replace_path(
                self._whole, self.location, backup_dir, fs.exists(self.location)
            )
        elif fs.exists(self._entries):
            fs.make_folder(backup_dir)
            existing_names = set(fs.names(self.location))
            with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
                futures = [
                    pool.submit(publish_entry, entry, existing_names)
                    for entry in fs.names(self._entries)
                ]
            for future in futures:
                future.result()
            fs.move(self._entries, f"{backup_dir}/_swapped")


def _new_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
