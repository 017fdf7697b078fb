"""Shared helpers for corpus operators: reading text, wrapping rows and staging results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import shared_folder, work_folder
from quoteflow.sources.files import Location

ROW_COLUMN = "row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so kernels can read it."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct and add ``columns``, avoiding name collisions."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias(ROW_COLUMN), *extra_columns)


def unwrap_rows(rows: DataFrame) -> DataFrame:
    """Restore the input rows nested by ``wrap_rows``."""
    return rows.select(f"{ROW_COLUMN}.*")


def unwrap_with_text(rows: DataFrame, text: Column, **added: Column) -> DataFrame:
    """Unwrap rows, updating the text and ``n_chars`` wherever ``text`` is not null."""
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    columns = {}
    for field in rows.schema[ROW_COLUMN].dataType:
        value = F.col(ROW_COLUMN)[field.name]
        if field.name in updates:
            value = F.coalesce(updates[field.name].cast(field.dataType), value)
        columns[field.name] = value
    output_columns = [column.alias(name) for name, column in (columns | added).items()]
    return rows.withColumn("new_text", text).select(*output_columns)


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Unlike a checkpoint, the table lets later steps read its narrow columns without the wide ones.
    """
    return _write_and_reload(rows, work_folder(rows.sparkSession, label))


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``stage_to_parquet``, in a temporary folder that is deleted on exit."""
    folder = Location(rows.sparkSession, shared_folder(rows.sparkSession)).new_folder()
    try:
        yield _write_and_reload(rows, folder.uri)
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
