"""Discover snapshot queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteflow.queries import (
    estimates,
    history,
    intraday,
    loading,
    publishing,
    quality,
    streams,
    tables,
)

_MODULES = (loading, publishing, tables, streams, quality, intraday, history, estimates)


@dataclass(frozen=True)
class SnapshotQuery:
    """A query function of ``(spark, data_dir)`` and its optional reference SQL."""

    function: Callable[..., DataFrame]
    sql: str | None

    def run(
        self, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Run the query, passing ``as_of`` if it is set and the function accepts it."""
        if as_of and "as_of" in inspect.signature(self.function).parameters:
            return self.function(spark, data_dir, as_of=as_of)
        return self.function(spark, data_dir)


def discover_snapshot_queries() -> dict[str, SnapshotQuery]:
    """Return a ``SnapshotQuery`` for each public function in the query modules, keyed by name."""
    return {
        name: SnapshotQuery(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
