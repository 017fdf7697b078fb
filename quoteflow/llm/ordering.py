"""Running totals and lead values over a global ordering, without shuffling to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteflow.operators.joins import Lookup
from quoteflow.session import shuffle_partitions

SAMPLES_PER_RANGE = 50

_RANGE_COLUMN = "_range"


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max(length.bit_length(), 1)))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(
            F.get(sorted_array, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )


class RangeOrder:
    """Balanced range partitioning of ``df`` by short ``keys``, ascending with nulls first.

    Range boundaries are sampled once, from the key columns only, and embedded in the plan as
    literals. A retried task therefore rebuilds the same range, which ``repartitionByRange`` does not
    guarantee across jobs. Results never depend on the boundaries. ``df`` is scanned several times.
    Ranges are balanced by row count, or by the sum of the ``size`` column if given.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], size: str | None = None):
        self._rows, self._keys = df, list(keys)
        weight = F.col(size) if size else F.lit(1)
        target_samples = shuffle_partitions(df.sparkSession) * SAMPLES_PER_RANGE
        sample_probability = weight * (
            target_samples / (df.agg(F.sum(weight)).first()[0] or 1)
        )
        weighted_keys = df.select(*keys, sample_probability.alias("_chance"))
        sampled_keys = sorted(
            weighted_keys.filter(F.rand(0) < F.col("_chance"))
            .drop("_chance")
            .collect(),
            key=lambda row: [(value is not None, value) for value in row],
        )
        boundaries = dict.fromkeys(sampled_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
        self._last = len(boundaries)
        boundaries_json = json.dumps([boundary.asDict() for boundary in boundaries])
        self._cuts = F.from_json(
            F.lit(boundaries_json), ArrayType(df.select(*keys).schema)
        )
        self._range = count_at_most(self._cuts, len(boundaries), F.struct(*keys))

    def with_total_before(
        self,
        output_col: str,
        weight: Column,
        by: Sequence[str] = (),
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``output_col``, the sum of ``weight`` over all preceding rows in the same ``by`` group.

        The ``by`` columns must not contain nulls. The ``ties`` columns, whose values can be of any
        length, break ties between equal keys. Without ``by``, the result is sorted in ascending
        order both across and within partitions.
        """
        with_range = self._rows.withColumn(_RANGE_COLUMN, self._range)
        preceding_frame = (Window.unboundedPreceding, -1)
        range_window = (
            Window.partitionBy(*by).orderBy(_RANGE_COLUMN).rowsBetween(*preceding_frame)
        )
        row_window = (
            Window.partitionBy(_RANGE_COLUMN, *by)
            .orderBy(*self._keys, *ties)
            .rowsBetween(*preceding_frame)
        )
        range_offsets = (
            with_range.groupBy(_RANGE_COLUMN, *by)
            .agg(F.sum(weight).alias("_base"))
            .withColumn(
                "_base", F.coalesce(F.sum("_base").over(range_window), F.lit(0))
            )
        )
        running_total = F.col("_base") + F.coalesce(
            F.sum(weight).over(row_window), F.lit(0)
        )
        if by:
            with_offset = Lookup(range_offsets).join_to(
                with_range, [_RANGE_COLUMN, *by], self._keys[-1]
            )
        else:
            with_offset = with_range.join(F.broadcast(range_offsets), _RANGE_COLUMN)
        return (
            with_offset.repartitionById(self._last + 1, _RANGE_COLUMN)
            .withColumn(output_col, running_total)
            .sortWithinPartitions(_RANGE_COLUMN, *by, *self._keys)
            .drop(_RANGE_COLUMN, "_base")
        )

    def with_next(self, output_col: str, input_col: str) -> DataFrame:
        """Add ``output_col``, the next row's ``input_col``. The last row wraps around to the first."""
        key = F.struct(*self._keys)
        range_id = F.col("_own")
        min_key = self._rows.agg(F.min(key)).scalar()
        # Every boundary is the key of an existing row, so that row can be replicated into the
        # preceding range to supply its last lead value.
        target_ranges = F.array(
            range_id,
            F.when(key == F.get(self._cuts, range_id - 1), range_id - 1),
            F.when(key == F.col("_lowest"), F.lit(self._last)),
        )
        row_window = Window.partitionBy(_RANGE_COLUMN).orderBy("_borrowed", *self._keys)
        return (
            self._rows.withColumns({"_own": self._range, "_lowest": min_key})
            .select(
                *self._rows.columns,
                F.posexplode(target_ranges).alias("_borrowed", _RANGE_COLUMN)
            )
            .filter(F.col(_RANGE_COLUMN).isNotNull())
            .repartitionById(self._last + 1, _RANGE_COLUMN)
            .withColumn(output_col, F.lead(input_col).over(row_window))
            .filter(F.col("_borrowed") == 0)
            .drop(_RANGE_COLUMN, "_borrowed")
        )
