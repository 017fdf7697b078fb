"""Versioned Parquet tables with atomic partition overwrites.

Overwriting a Parquet partition in place deletes it before its replacement is ready. Instead, each
write goes to a new folder, and a small commit record then maps each partition to its folder. A job
that fails before committing leaves the table unchanged.

Aggregate tables also support *parts*: append-only partial aggregates that are merged with the
existing rows on read and periodically compacted into them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.frames import as_struct, cached, empty_frame, cast_to_schema
from quoteflow.functions.times import HOUR, iso_timestamp, utc_date
from quoteflow.sources.files import Journal, Location, OwnedFolder
from quoteflow.sources.folders import write_parquet

Combine = Callable[[DataFrame], DataFrame]

# Compact once this many parts are pending: every ten minutes at the default trigger interval.
MAX_WAITING_PARTS = 60


class TableReservedError(RuntimeError):
    """The table is locked by a job that is moving rows out of it and must finish first."""


@dataclass(frozen=True)
class Partitioning:
    """The partition column name and expression that determine a row's ``name=value`` folder."""

    name: str
    value: Column


def by_day(instant: str) -> Partitioning:
    """One partition per UTC date, such as ``day=2025-03-14``."""
    return Partitioning("day", utc_date(instant))


def by_hour(instant: str) -> Partitioning:
    """Partition by UTC hour, such as ``hour=2025-03-14T20``."""
    return Partitioning("hour", F.substring_index(iso_timestamp(instant), ":", 1))


@dataclass
class _Version:
    columns: str
    layout: str
    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    token: str | None = None
    reserved_token: str | None = None
    reserved_for: str | None = None
    parts: list[str] = field(default_factory=list)


class VersionedTable:
    """A single-writer versioned table. Without ``partitioning``, it is rewritten in full.

    Folders written and later superseded by this instance are deleted after a ``grace`` period that
    lets readers finish. Folders from earlier runs are only listed, by ``superseded_folders``.

    ``combine`` enables parts. It must reduce rows to one per key, give the same result regardless
    of how they were pre-aggregated, and never merge rows across partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
        grace: timedelta = HOUR,
        combine: Combine | None = None,
    ):
        self.spark = spark
        self.schema = as_struct(schema)
        self.combine = combine
        self._partitioning = partitioning
        self._columns = self.schema.simpleString()
        self._layout = partitioning.name if partitioning else "rows"
        self._grace = grace
        self._data = Location(spark, path) / "data"
        self._journal = Journal(Location(spark, path) / "versions")
        self._last_in_use: dict[OwnedFolder, float] = {}

    @classmethod
    def for_reading(
        cls,
        spark: SparkSession,
        path: str,
        kinds: Sequence[Callable[[SparkSession, str], VersionedTable]] = (),
    ) -> VersionedTable:
        """Open a table using its stored schema. A table with parts must match one of ``kinds``."""
        _, record = Journal(Location(spark, path) / "versions").latest()
        if record is None:
            raise FileNotFoundError(f"Nothing has been stored in {path}")
        for table in (factory(spark, path) for factory in kinds):
            if table._columns == record["columns"]:
                return table
        read_only_error = F.raise_error("This table was opened for reading").cast(
            "string"
        )
        return cls(
            spark,
            path,
            record["columns"],
            Partitioning(record["layout"], read_only_error),
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._current().writes)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. Each gets a commit record entry."""
        values_df = df.select(self._partitioning.value.alias("value")).distinct()
        return sorted(
            row[0] for row in values_df.select(F.col("value").cast("string")).collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        version = self._current()
        if not version.parts:
            return self._read(version, partitions)
        if self.combine is None or partitions is not None:
            raise ValueError(
                f"{self._data.uri} has parts: read it whole, as its own kind of table"
            )
        parts_df = self._read_parts(version)
        read_existing = partial(self._read, version, None)
        affected = self._reached_by(parts_df, read_existing) if version.writes else []
        merged_df = self.combine(self._read(version, affected).unionByName(parts_df))
        return self._read(version, version.writes.keys() - affected).unionByName(
            merged_df
        )

    def add_part(self, df: DataFrame, token: str) -> None:
        """Aggregate ``df`` and append it as a part, at a cost independent of the table size.

        Repeating the latest ``token`` is a no-op, so replaying a micro-batch is idempotent.
        """
        version = self._current()
        if token == version.token:
            return
        target = self._data.new_folder()
        write_parquet(cast_to_schema(self.combine(df), self.schema), target / "part")
        version.number, version.token = version.number + 1, token
        version.parts.append(target.name)
        self._journal.add(version.number, asdict(version))
        self._last_in_use[target] = time.monotonic()
        if len(version.parts) >= MAX_WAITING_PARTS:
            self.fold_parts()

    def fold_parts(self) -> None:
        """Compact pending parts into the affected partitions without changing query results."""
        base = self._current()
        if base.parts:
            parts_df = self._read_parts(base)
            affected = self._reached_by(parts_df, partial(self._read, base, None))
            compacted_df = self.combine(
                self._read(base, affected).unionByName(parts_df)
            )
            self._write(base, compacted_df, affected, token=None, holds_parts=True)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        token: str | None = None,
    ) -> None:
        """Overwrite the table, or only ``partitions``, with ``df``. Partitions may end up empty."""
        self._write(self._current(), df, partitions, token)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        token: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``combine(existing_df, updates_df)``.

        Defaults to the partitions in ``updates_df``; others are neither read nor written.
        Repeating the latest ``token`` is a no-op, so replaying a micro-batch is idempotent.
        Fails if a concurrent writer commits first.
        """
        base = self._current()
        if token is not None and token == base.token:
            return
        if partitions is not None or self._partitioning is None:
            self._write(
                base,
                combine(self._read(base, partitions), updates_df),
                partitions,
                token,
            )
            return
        with cached(updates_df):
            if affected := self.partitions_of(updates_df):
                self._write(
                    base,
                    combine(self._read(base, affected), updates_df),
                    affected,
                    token,
                )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], token: str | None = None
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys``."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            )

        self.merge(df, apply_updates, token)

    def fold(
        self,
        df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Merge ``df`` by applying ``reduce`` to its union with the existing rows."""
        self.merge(
            df,
            lambda old_df, new_df: reduce(old_df.unionByName(new_df)),
            token,
            partitions,
        )

    def reserve(self, purpose: str) -> str:
        """Lock the table, rejecting writes until one supplies the returned token.

        A job that copies rows elsewhere and then deletes them here uses the token for both steps.
        If it fails between them, the retry gets the same token and the same rows.
        """
        version = self._current()
        if version.reserved_for not in (None, purpose):
            raise TableReservedError(
                f"Repeat the stopped job first: {version.reserved_for}"
            )
        if version.reserved_for is None:
            version.number += 1
            version.reserved_for, version.reserved_token = purpose, uuid.uuid4().hex
            self._journal.add(version.number, asdict(version))
        return version.reserved_token

    def reserved_for(self) -> str | None:
        """Return the purpose of the lock left by an unfinished job, if any."""
        return self._current().reserved_for

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders for a retention job to delete while no writer is active."""
        version = self._current()
        active_folders = {
            self._folder(write_id, value) for value, write_id in version.writes.items()
        }
        active_folders.update(self._part_folders(version))
        all_folders = (
            f"{self._data.uri}/{write_id}/{name}"
            for write_id in self._data.names()
            for name in (self._data / write_id).names()
        )
        return [folder for folder in all_folders if folder not in active_folders]

    def _current(self) -> _Version:
        _, record = self._journal.latest()
        version = (
            _Version(**record) if record else _Version(self._columns, self._layout)
        )
        if (version.columns, version.layout) != (self._columns, self._layout):
            stored_definition = f"{version.columns}, stored by {version.layout}"
            raise ValueError(
                f"{self._data.uri} holds another kind of table: {stored_definition}"
            )
        return version

    def _read(self, version: _Version, partitions: Collection[str] | None) -> DataFrame:
        selected = (
            version.writes.keys()
            if partitions is None
            else version.writes.keys() & partitions
        )
        if not selected:
            return empty_frame(self.spark, self.schema)
        paths = [
            self._folder(version.writes[value], value) for value in sorted(selected)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _read_parts(self, version: _Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._part_folders(version))

    def _part_folders(self, version: _Version) -> list[str]:
        return [f"{self._data.uri}/{write_id}/part" for write_id in version.parts]

    def _reached_by(
        self, parts_df: DataFrame, read_existing: Callable[[], DataFrame]
    ) -> list[str]:
        """Return the existing or new partitions affected by ``parts_df``."""
        return self.partitions_of(parts_df) if self._partitioning else ["all"]

    def _write(
        self,
        base: _Version,
        df: DataFrame,
        partitions: Collection[str] | None,
        token: str | None,
        holds_parts: bool = False,
    ) -> None:
        if base.parts and not holds_parts:
            raise ValueError(
                f"Fold the parts of {self._data.uri} before replacing any of its rows"
            )
        if base.reserved_token not in (None, token):
            raise TableReservedError(
                f"Repeat the stopped job first: {base.reserved_for}"
            )
        df = cast_to_schema(df, self.schema)
        target = self._data.new_folder()
        if self._partitioning is None:
            write_parquet(df, target / f"{self._layout}=all")
        else:
            partitioned_df = df.withColumn(self._layout, self._partitioning.value)
            write_parquet(partitioned_df, target, [self._layout])
        written = {name.partition("=")[2]: target.name for name in target.names()}
        replaced = {*base.writes, *written} if partitions is None else set(partitions)
        if unexpected := sorted(written.keys() - replaced):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {unexpected}"
            )
        unchanged = {
            value: write_id
            for value, write_id in base.writes.items()
            if value not in replaced
        }
        version = _Version(
            self._columns,
            self._layout,
            base.number + 1,
            unchanged | written,
            token or base.token,
        )
        self._journal.add(version.number, asdict(version))
        self._last_in_use[target] = time.monotonic()
        self._remove_own_leftovers(
            {*base.writes.values(), *base.parts, *version.writes.values()}
        )

    def _folder(self, write_id: str, value: str) -> str:
        return f"{self._data.uri}/{write_id}/{self._layout}={value}"

    def _remove_own_leftovers(self, active_write_ids: Collection[str]) -> None:
        now = time.monotonic()
        for folder, last_in_use in list(self._last_in_use.items()):
            if folder.name in active_write_ids:
                self._last_in_use[folder] = now
            elif now - last_in_use >= self._grace.total_seconds():
                folder.remove()
                del self._last_in_use[folder]
