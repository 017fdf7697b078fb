"""Small DataFrame utilities shared by all jobs."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quoteflow.session import session_setting, shared_folder

_COALESCE_CACHES_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def report_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from the metrics reported by a job."""
    struct_type = as_struct(schema)
    # Unlike createDataFrame, a single literal can be evaluated without Python workers.
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    records = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def with_costly_column(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column, preventing the optimizer from inlining its expression into later filters."""
    return rows.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where they outlive any executor."""
    spark_context = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # By default, cached plans do not coalesce shuffle partitions, even for very small data.
    with session_setting(rows.sparkSession, _COALESCE_CACHES_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedCounts:
    """Counts collected as observed metrics during an action on ``rows``, avoiding an extra scan."""

    def __init__(self, rows: DataFrame, **counts: Column):
        self._source = rows
        self._counts = [count.alias(name) for name, count in counts.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def counts(self) -> dict[str, int]:
        """Return the counts by name. Call this only after an action on ``rows``."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        # Spark drops the observation when it prunes an empty plan branch, so fall back to agg().
        return metrics or self._source.agg(*self._counts).first().asDict()
