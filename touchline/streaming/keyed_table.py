"""A merge-on-read Parquet table whose upsert cost scales with batch size, not table size."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.operators.frames import create_empty_df, latest
from touchline.operators.skew import semi_join
from touchline.schemas import Schema, to_ddl
from touchline.sources.filesystem import Location, ManagedFolder
from touchline.sources.tables import read_parquet

_COMMIT_FOLDER_PATTERN = re.compile(r"commits-(\d+)-to-(\d+)")

# Folders created by this run, keyed by path. Only these may be deleted.
_managed_folders: dict[str, ManagedFolder] = {}


class _CommitRange(NamedTuple):
    """The inclusive range of commits stored in one folder."""

    last: int
    first: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as one folder per batch of changes.

    Reads return the row with the highest ``version`` for each key, breaking ties by latest commit,
    so late rows and batches replayed after a restart are safe. A batch is visible only once fully
    written. When the folder count exceeds ``max_folders``, the newest are compacted into one. The
    superseded folders are retained for ``grace`` more commits for active readers, then deleted.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    version: Sequence[str] = ()
    max_folders: int = 24
    grace: int = 24

    def exists(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._versions(self._live()))

    def read_matching(self, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the latest rows that match ``other`` on ``join_keys``, a subset of ``keys``."""
        if not set(join_keys) <= set(self.keys):
            raise ValueError(
                f"{', '.join(join_keys)} must be among the keys {', '.join(self.keys)}"
            )
        return self._current(semi_join(self._versions(self._live()), other, join_keys))

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Insert or replace rows unless a higher version is stored. Return the batch as written."""
        live_ranges = self._live()
        commit_id = live_ranges[0].last + 1 if live_ranges else 0
        batch_range = _CommitRange(last=commit_id, first=commit_id)
        self._write(updates, batch_range)
        if len(live_ranges) >= self.max_folders:
            self._merge_newest([batch_range, *live_ranges])
            self._retire(merged_by=commit_id - self.grace)
        return read_parquet(self.spark, self._folder(batch_range), self.schema)

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by compaction. The owner must delete those from earlier runs."""
        live_ranges = self._live()
        older_ranges = (
            commits
            for commits in self._listed()
            if live_ranges and commits < live_ranges[0]
        )
        return [
            self._folder(commits)
            for commits in older_ranges
            if commits not in live_ranges
        ]

    def _merge_newest(self, live_ranges: Sequence[_CommitRange]) -> None:
        """Compact the newest folders into one.

        Beyond the first two, a folder is included only if newer ones total at least half its size.
        """
        sizes = [
            Location(self.spark, self._folder(commits)).size()
            for commits in live_ranges
        ]
        n_folders = 2
        while n_folders < len(live_ranges) and sizes[n_folders] <= 2 * sum(
            sizes[:n_folders]
        ):
            n_folders += 1
        compacted_range = _CommitRange(
            last=live_ranges[0].last + 1, first=live_ranges[n_folders - 1].first
        )
        self._write(
            self._current(self._versions(live_ranges[:n_folders])), compacted_range
        )

    def _retire(self, merged_by: int) -> None:
        """Delete this run's folders that were already superseded as of commit ``merged_by``."""
        retained_ranges = {*self._live(merged_by), *self._live()}
        for commits in self._listed():
            is_expired = commits.last <= merged_by and commits not in retained_ranges
            if is_expired and self._folder(commits) in _managed_folders:
                _managed_folders.pop(self._folder(commits)).remove()

    def _versions(self, live_ranges: Sequence[_CommitRange]) -> DataFrame:
        storage_schema = {**self.schema, "_commit": "bigint"}
        if not live_ranges:
            return create_empty_df(self.spark, storage_schema)
        return self.spark.read.schema(to_ddl(storage_schema)).parquet(
            *map(self._folder, live_ranges)
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        return latest(versions, self.keys, [*self.version, "_commit"]).select(
            *self.schema
        )

    def _write(self, df: DataFrame, commits: _CommitRange) -> None:
        versioned_rows = df.select(
            *self.schema, lit(commits.last).cast("bigint").alias("_commit")
        )
        # Sort by key so Parquet readers can skip data when filtering on keys.
        sorted_rows = versioned_rows.sortWithinPartitions(*self.keys)
        path = self._folder(commits)
        if not Location(self.spark, path).exists():
            _managed_folders[path] = ManagedFolder(self.spark, path)
        sorted_rows.write.mode("overwrite").parquet(path)

    def _folder(self, commits: _CommitRange) -> str:
        return f"{self.path}/commits-{commits.first:09d}-to-{commits.last:09d}"

    def _listed(self) -> list[_CommitRange]:
        """List the commit ranges of all folders, newest first."""
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, Location(self.spark, self.path).names()
        )
        ranges = [
            _CommitRange(first=int(match[1]), last=int(match[2]))
            for match in matches
            if match
        ]
        return sorted(ranges, reverse=True)

    def _live(self, as_of: float = math.inf) -> list[_CommitRange]:
        """List the fully written commit ranges not superseded by compaction, newest first."""
        live_ranges = []
        for commits in (
            candidate for candidate in self._listed() if candidate.last <= as_of
        ):
            is_superseded = bool(live_ranges) and commits.last >= live_ranges[-1].first
            if (
                not is_superseded
                and Location(self.spark, f"{self._folder(commits)}/_SUCCESS").exists()
            ):
                live_ranges.append(commits)
        return live_ranges
