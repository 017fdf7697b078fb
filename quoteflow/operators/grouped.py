"""Apply NumPy kernels to batches of many small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``kernel(table, bounds)`` on complete, sorted groups, each of which must fit in memory.

    Group ``i`` spans rows ``bounds[i]:bounds[i + 1]``. Unlike ``applyInPandas``, one call handles
    all groups in an Arrow batch, which matters with millions of groups. Keys must not be null.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield from kernel(table, _group_bounds(table, keys)).to_batches()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_kernel, schema)
    )


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def with_arrays(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Return ``table`` with the given arrays appended as columns."""
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values))
    return table


def _group_bounds(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(rows) - 1, dtype=bool)
    for key in keys:
        key_changed |= np.asarray(
            pc.not_equal(rows[key][1:], rows[key][:-1]), dtype=bool
        )
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(rows)]))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Align batches to group boundaries by buffering the last group of each batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _group_bounds(batch, keys)[-2]
        starts_new_group = buffer and any(
            buffer[-1][key][-1] != batch[key][0] for key in keys
        )
        if last_group_start or starts_new_group:
            yield pa.Table.from_batches(
                [*buffer, batch[:last_group_start]]
            ).combine_chunks()
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
