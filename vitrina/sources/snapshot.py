"""Page snapshots: a frame written once as a Parquet table and reused.

A dashboard page computes about ten results from one wide frame.  Instead of
re-running the joins for every result, the page writes the frame once as a
Parquet table in the shared folder and every result reads that table (with
its own column pruning and filter pushdown).  The written table also cuts the
lineage: losing an executor never forces the joins to run again.

A snapshot is reused for at most ``ttl_seconds`` (600 by default; a page may
keep its snapshot until an explicit refresh instead); after that the next
request rebuilds it from the current extract.  A process that stops and starts again always builds a fresh
snapshot, so a rerun reads the current data.

The lifetime starts when the snapshot is written, however long that took.  Jobs may still
read a snapshot that was replaced, so its folder is deleted only a day later.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Hashable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrina.session import shared_folder

DEFAULT_TTL_SECONDS = 600.0
RETENTION_SECONDS = 86_400.0  # far longer than any job that reads a snapshot


@dataclass
class _Entry:
    path: str
    created: float
    ttl: float = 0.0


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this package wrote itself (through Hadoop's file API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


class SnapshotStore:
    """Write-once, reuse-until-expiry store of page frames."""

    def __init__(self, ttl_seconds: float = DEFAULT_TTL_SECONDS,
                 retention_seconds: float = RETENTION_SECONDS):
        self.ttl_seconds = ttl_seconds
        self.retention_seconds = retention_seconds
        self._replaced: list[_Entry] = []           # with the time of their replacement
        self._entries: dict[Hashable, _Entry] = {}
        self._lock = threading.Lock()               # guards the two dictionaries
        self._key_locks: dict[Hashable, threading.Lock] = {}

    def frame(self, spark: SparkSession, name: str, key: Hashable,
              build: Callable[[], DataFrame], cluster_by: str | None = None,
              ttl_seconds: float | None = None, refresh: bool = False) -> DataFrame:
        """The snapshot for ``key``, building and writing it when missing or expired.

        ``cluster_by`` sorts the rows of every written file by that column, so
        each Parquet row group covers a narrow range of it and a range filter
        on it skips row groups by their statistics (a local sort, no shuffle).
        ``ttl_seconds`` overrides the store's lifetime for this page
        (``math.inf``: until a refresh); ``refresh`` forces a new snapshot.
        """
        ttl = self.ttl_seconds if ttl_seconds is None else ttl_seconds
        full_key = (spark.sparkContext.applicationId, name, key)
        with self._lock:
            key_lock = self._key_locks.setdefault(full_key, threading.Lock())
        with key_lock:  # one build per page at a time; other pages build concurrently
            with self._lock:
                entry = self._entries.get(full_key)
            if entry is not None and not refresh and time.monotonic() - entry.created < ttl:
                return spark.read.parquet(entry.path)
            path = f"{shared_folder(spark)}/vitrina-snapshots/{name}-{uuid.uuid4().hex}"
            frame = build()
            if cluster_by:
                frame = frame.sortWithinPartitions(cluster_by)
            frame.write.parquet(path)
            with self._lock:
                self._entries[full_key] = _Entry(path, time.monotonic(), ttl)
                if entry is not None:
                    self._replaced.append(_Entry(entry.path, time.monotonic()))
        self._delete_old(spark)
        return spark.read.parquet(path)

    def _delete_old(self, spark: SparkSession) -> None:
        """Delete snapshots replaced, or expired without being asked for, longer ago than the retention time."""
        now = time.monotonic()
        with self._lock:
            for key, entry in list(self._entries.items()):
                if now - entry.created > entry.ttl + self.retention_seconds:
                    self._replaced.append(self._entries.pop(key))
            old = [e for e in self._replaced if now - e.created > self.retention_seconds]
            self._replaced = [e for e in self._replaced if e not in old]
        for entry in old:
            delete_path(spark, entry.path)

    def version(self, spark: SparkSession, name: str, key: Hashable) -> str | None:
        """Folder of the current snapshot for ``key`` (None when there is none)."""
        with self._lock:
            entry = self._entries.get((spark.sparkContext.applicationId, name, key))
        return entry.path if entry is not None else None

    def clear(self, spark: SparkSession | None = None) -> None:
        """Forget every snapshot; delete their folders when a session is given."""
        with self._lock:
            entries = [*self._entries.values(), *self._replaced]
            self._entries, self._replaced = {}, []
        if spark is not None:
            for entry in entries:
                delete_path(spark, entry.path)


# Store shared by the page jobs of this process.
SNAPSHOTS = SnapshotStore()
