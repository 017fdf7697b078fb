"""Skew-resistant joins for data in which one symbol accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import ObservedCounts, materialize
from quoteflow.operators.ordered import (
    SLICE_COLUMN,
    TIME_SLICE,
    preceding_frame,
    time_slice,
    cumulative_frame,
)

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 500_000

# Salt at most this many keys. Less frequent keys hold too small a share of rows to cause skew.
_MAX_HOT_KEYS = 10_000


class Lookup:
    """A narrow lookup table, materialized and counted once, for joining to much larger data.

    It is broadcast if small enough. Otherwise both sides are shuffled and hot keys are salted.
    For rows with arrays, ``weight`` gives the equivalent number of narrow rows (at least 1).
    """

    def __init__(
        self,
        df: DataFrame,
        broadcast_rows: int = MAX_BROADCAST_ROWS,
        rows_per_salt: int = ROWS_PER_SALT,
        weight: Column | None = None,
    ):
        observed = ObservedCounts(
            df, size=F.count("*") if weight is None else F.sum(weight)
        )
        self.rows = materialize(observed.rows)
        self.size = observed.counts()["size"] or 0
        self._broadcast_rows = broadcast_rows
        self._rows_per_salt = rows_per_salt

    def select(self, *columns: Column | str) -> Lookup:
        """Return a projection of this lookup without materializing or counting it again."""
        projected = copy(self)
        projected.rows = self.rows.select(*columns)
        return projected

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join on ``keys`` and ``where``. Salting uses ``spread_by``, which should vary within a key."""
        if self.size <= self._broadcast_rows:
            # A lookup that is known to be empty lets the optimizer eliminate the join.
            lookup = F.broadcast(self.rows if self.size else self.rows.limit(0))
        else:
            df, lookup = self._salted(df, list(keys), spread_by)
            keys = [*keys, "_salt"]
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
        if where is not None:
            conditions.append(where)
        joined = df.join(lookup.withColumnsRenamed(key_aliases), conditions, how)
        return joined.drop("_salt", *key_aliases.values())

    def _salted(
        self, df: DataFrame, keys: list[str], spread_by: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt hot keys in proportion to their row counts and replicate only their lookup rows."""
        required_salts = F.ceil(F.count("*") / self._rows_per_salt).alias("_salts")
        hot_keys = df.groupBy(*keys).agg(required_salts).filter(F.col("_salts") > 1)
        top_hot_keys = F.broadcast(
            materialize(hot_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS))
        )
        num_salts = F.coalesce("_salts", F.lit(1))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            return side.join(top_hot_keys, keys, "left").select(
                *side.columns, salt.alias("_salt")
            )

        return (
            with_salt(df, F.pmod(F.xxhash64(spread_by), num_salts)),
            with_salt(self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))).hint(
                "merge"
            ),
        )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    slice_width: timedelta = TIME_SLICE,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    ``right`` must be unique by ``keys`` and time. To avoid a range join, both sides are unioned and
    sorted within time slices. Each slice with left rows is seeded with the last right row before it.
    """
    right_columns = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    right_sliced = right.select(
        *keys,
        time_slice(right_time, slice_width).alias(SLICE_COLUMN),
        F.struct(*right_columns).alias("_match"),
    )
    left_sliced = left.withColumn(SLICE_COLUMN, time_slice(left_time, slice_width))
    # Hash every column to prevent column pruning, so Spark reuses one plan for both uses of `left`.
    slice_markers = left_sliced.groupBy(*keys, SLICE_COLUMN).agg(
        F.max(F.hash(*left.columns)).alias("_requested")
    )
    preceding_slices = preceding_frame(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    seed_rows = (
        right_sliced.unionByName(slice_markers, allowMissingColumns=True)
        .groupBy(SLICE_COLUMN, *keys)
        .agg(F.max("_match").alias("_match"), F.max("_requested").alias("_requested"))
        .withColumn("_match", F.last("_match", ignorenulls=True).over(preceding_slices))
        .filter(F.col("_requested").isNotNull() & F.col("_match").isNotNull())
        .drop("_requested")
    )
    combined = left_sliced.withColumn("_is_left", F.lit(True)).unionByName(
        right_sliced.unionByName(seed_rows), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(
        F.coalesce(left_time, F.col("_match")[right_time]), "_is_left"
    )
    return (
        combined.withColumn(
            "_match", F.last("_match", True).over(cumulative_frame(slice_window))
        )
        .filter(F.col("_is_left"))
        .select(*left.columns, "_match.*")
    )
