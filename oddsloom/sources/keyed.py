"""A merge-on-read Parquet table that supports upserts and deletes, and stays readable if a write is interrupted.

Each version is written to a new numbered folder, which becomes visible only once its commit marker exists. It
contains only the changed rows, so write cost is proportional to the size of the change. When folders accumulate,
the newest ones are compacted, and an older one is included only if it is of comparable size. Files are clustered
by the first key column, so key lookups skip unrelated data. Nothing is modified in place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsloom.functions.expressions import named_columns
from oddsloom.operators.joins import join_dimension, prefilter_by_keys
from oddsloom.schemas import BOOLEAN, LONG, schema_of
from oddsloom.sources import files
from oddsloom.sources.clustered import (
    BUCKET_SCHEMA,
    build_clustered_writer,
    build_bucket_predicate,
)
from oddsloom.sources.tables import conform_to_schema

_MARKER, _NOTE = "_COMMITTED", "_NOTE"
_FOLDER_NAME = re.compile(r"(\d+)\.(full|changes|since(\d+))")
_BOOKKEEPING = schema_of(_version=LONG, _deleted=BOOLEAN)
# An older folder is compacted with the newer ones if it is at most this many times their total size.
_SIZE_RATIO = 2
# At or above this size, reads prefilter so that unrequested rows and rows with no newer version skip the shuffle.
_SIFT_FROM_BYTES = 2 << 20


class _DeltaFolder(NamedTuple):
    """A folder holding the net changes of versions ``since`` through ``version``."""

    since: int
    version: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path``. Upserted rows replace all stored rows with the same non-null ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    max_change_folders: int = 16
    _made_here: dict[str, files.ManagedFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        folders = self._current_folders()
        return folders[-1].version if folders else None

    def note(self, before: int | None = None) -> dict:
        """Return the commit metadata of the latest version, or of the latest version earlier than ``before``."""
        paths = [
            f"{folder.path}/{_NOTE}" for folder in self._current_folders(before)[-1:]
        ]
        if not paths or not files.exists(self.spark, paths[0]):
            return {}
        return json.loads(files.read_text(self.spark, paths[0]))

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        buckets: str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to version ``before``.

        ``only`` holds distinct keys, used to prune the scan and filter rows before any shuffle. Callers that
        read several tables for the same keys can compute ``buckets`` once with :func:`build_bucket_predicate`.
        """
        latest_df = self._newest_rows(self._current_folders(before), only, buckets)
        return latest_df.filter("NOT _deleted").select(*self.schema.names)

    def versions(self, before: int, buckets: str) -> DataFrame:
        """Return rows stored prior to version ``before``, even if superseded, with ``_version`` and ``_deleted``.

        This needs no shuffle, so a caller that already groups by the key can select the latest version itself.
        """
        return self._scan(self._current_folders(before), buckets)

    def keys_written_after(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted after ``version``, possibly with duplicates. Skips older folders."""
        folders = [
            folder for folder in self._current_folders() if folder.version > version
        ]
        return self._scan(folders).filter(f"_version > {version}").select(*self.key)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        df = self._scan(self._current_folders(version + 1)[-1:])
        return df.filter(f"_version = {version} AND NOT _deleted").select(
            *self.schema.names
        )

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
        note: Mapping | None = None,
    ) -> int:
        """Delete the keys in ``deleted``, then upsert ``rows``, in a single commit. Return its version.

        Passing ``version`` makes the merge idempotent: a version that is already committed is skipped.
        """
        folders = self._current_folders()
        next_version = folders[-1].version + 1 if folders else 0
        version = next_version if version is None else version
        if version < next_version:
            return version

        def with_version_columns(df: DataFrame, is_deleted: bool) -> DataFrame:
            return df.select(
                "*", *named_columns(_version=f"{version}L", _deleted=str(is_deleted))
            )

        changes_df = with_version_columns(conform_to_schema(rows, self.schema), False)
        if deleted is not None:
            changes_df = changes_df.unionByName(
                with_version_columns(deleted.select(*self.key), True), True
            )
        self._commit(
            changes_df, f"{version:010}.{'changes' if folders else 'full'}", note
        )
        if len(folders) >= self.max_change_folders:
            self._combine_newest(note)
        return version

    def superseded_folders(self) -> list[str]:
        """Return the folders that neither the latest nor the previous version needs, which are safe to expire."""
        latest = self.latest_version() or 0
        retained = {*self._current_folders(), *self._current_folders(before=latest)}
        return [
            folder.path
            for folder in self._all_folders()
            if folder.version < latest and folder not in retained
        ]

    def expire(self) -> None:
        """Delete the superseded folders created by this instance. Folders from earlier runs are kept."""
        for path in self._made_here.keys() & self.superseded_folders():
            self._made_here.pop(path).remove()

    def _combine_newest(self, note: Mapping | None) -> None:
        folders = self._current_folders()
        sizes = [files.size(self.spark, folder.path) for folder in folders]
        start_index = len(folders) - 2
        while start_index and sizes[start_index - 1] <= _SIZE_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        # Tombstones must be retained as long as an older folder may still contain the deleted key.
        compacted_df = self._newest_rows(folders[start_index:]).filter(
            "true" if start_index else "NOT _deleted"
        )
        suffix = f"since{folders[start_index].since}" if start_index else "full"
        self._commit(compacted_df, f"{folders[-1].version:010}.{suffix}", note)

    def _commit(self, rows: DataFrame, name: str, note: Mapping | None) -> None:
        folder = f"{self.path}/{name}"
        if not files.exists(self.spark, folder):
            self._made_here[folder] = files.ManagedFolder(self.spark, folder)
        build_clustered_writer(rows, *self.key).mode("overwrite").parquet(folder)
        if note:
            files.write_text(self.spark, f"{folder}/{_NOTE}", json.dumps(note))
        files.touch(self.spark, f"{folder}/{_MARKER}")

    def _all_folders(self) -> list[_DeltaFolder]:
        matches = filter(
            None,
            map(_FOLDER_NAME.fullmatch, files.list_child_names(self.spark, self.path)),
        )
        return [
            _DeltaFolder(
                0 if match[2] == "full" else int(match[3] or match[1]),
                int(match[1]),
                f"{self.path}/{match[0]}",
            )
            for match in matches
        ]

    def _current_folders(self, before: int | None = None) -> list[_DeltaFolder]:
        """Return the minimal set of committed folders that make up the snapshot, oldest first."""
        snapshot_folders = []
        for folder in sorted(
            self._all_folders(), key=lambda folder: (-folder.version, folder.since)
        ):
            is_before_cutoff = before is None or folder.version < before
            if is_before_cutoff and files.exists(
                self.spark, f"{folder.path}/{_MARKER}"
            ):
                snapshot_folders.insert(0, folder)
                before = folder.since
        return snapshot_folders

    def _scan(
        self, folders: Sequence[_DeltaFolder], buckets: str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, *_BOOKKEEPING, *BUCKET_SCHEMA])
        )
        df = (
            reader.parquet(*(folder.path for folder in folders))
            .filter(buckets or "true")
            .drop(*BUCKET_SCHEMA.names)
        )
        return df if folders else df.limit(0)

    def _newest_rows(
        self,
        folders: Sequence[_DeltaFolder],
        only: DataFrame | None = None,
        buckets: str | None = None,
    ) -> DataFrame:
        """Return the rows of each key's latest version in ``folders``, including tombstones."""
        if folders and only is not None and buckets is None:
            first_key, *other_keys = self.key
            buckets = build_bucket_predicate(
                only,
                first_key,
                *(name for name in other_keys if self.schema[name].dataType == LONG),
            )
        df = self._scan(folders, buckets)
        deltas_df = self._scan(folders[1:], buckets)
        is_large = (
            bool(folders)
            and files.size(self.spark, folders[0].path) >= _SIFT_FROM_BYTES
        )
        if is_large and only is not None:
            keys_df = conform_to_schema(
                only, StructType([self.schema[name] for name in self.key])
            )
            df = prefilter_by_keys(df, keys_df, *self.key)
            deltas_df = prefilter_by_keys(deltas_df, keys_df, *self.key)
        if len(folders) < 2:
            return (
                df
                if only is None
                else join_dimension(df, only, *self.key, how="left_semi")
            )

        def get_latest_versions(changes_df: DataFrame) -> DataFrame:
            return changes_df.groupBy(*self.key).agg(
                *named_columns(_newest="max(_version)")
            )

        if only is not None:
            df = join_dimension(
                df,
                only.join(get_latest_versions(deltas_df), list(self.key), "left"),
                *self.key,
            )
        elif not is_large:
            df = join_dimension(
                df, get_latest_versions(deltas_df), *self.key, how="left"
            )
        else:
            # Emit each changed key once per earlier folder, so that a row never matches itself in the prefilter.
            older_df = self._scan(folders[:-1], buckets)
            filter_keys = [*self.key, "_folder"]
            folder_versions_expr = (
                f"array({', '.join(f'{folder.version}L' for folder in folders)})"
            )
            when_clauses = " ".join(
                f"WHEN _version <= {folder.version} THEN {folder.version}L"
                for folder in folders
            )
            older_df = older_df.select(
                "*", *named_columns(_folder=f"CASE {when_clauses} END")
            )
            superseded_keys_df = deltas_df.select(
                "*", *named_columns(_folder=f"explode({folder_versions_expr})")
            ).filter("_folder < _version")
            candidates_df = prefilter_by_keys(
                older_df, superseded_keys_df, *filter_keys
            )
            df = (
                join_dimension(
                    candidates_df,
                    get_latest_versions(
                        prefilter_by_keys(deltas_df, candidates_df, *self.key)
                    ),
                    *self.key,
                    how="left",
                )
                .unionByName(
                    prefilter_by_keys(
                        older_df, superseded_keys_df, *filter_keys, how="left_anti"
                    ),
                    allowMissingColumns=True,
                )
                .drop("_folder")
                .unionByName(
                    self._scan(folders[-1:], buckets), allowMissingColumns=True
                )
            )
        return df.filter("_newest IS NULL OR _version = _newest").drop("_newest")
