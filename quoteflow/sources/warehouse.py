"""Price table backed by the Spark catalog or by an external warehouse connector."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow import schemas
from quoteflow.frames import as_struct, cached, empty_frame
from quoteflow.functions.times import as_utc, as_of_timestamp
from quoteflow.operators.constraints import (
    check_required,
    conform_to_schema,
    enforce_not_null,
)
from quoteflow.operators.monitor import FRESHNESS_WINDOW
from quoteflow.sources.files import Journal, Location
from quoteflow.sources.folders import ParquetFolder, timestamp_statistics
from quoteflow.sources.secrets import redact

log = logging.getLogger(__name__)

# Default namespace and name of the price table. Settings can override both.
DEFAULT_NAMESPACE = "PUBLIC"
DEFAULT_TABLE = "STOCK_PRICES"

# Rewritten table versions and the change log are stored next to the original table directory.
_REWRITES, _CHANGES = "-rewrites", "_changes"

# Full-table scan options, which cannot be combined with the query option.
_SCAN_OPTIONS = ("dbtable", "partitioncolumn", "lowerbound", "upperbound")


class RowCounts(NamedTuple):
    """Row counts: total, with a null ``processing_time``, and loaded in the last hour."""

    table_rows: int
    unstamped_rows: int
    record_count: int


class PriceTable(ABC):
    """An append-only table with the ``PRICES`` schema and no primary key.

    ``as_of`` pins the timestamp used when ``processing_time`` is omitted, and becomes the column's
    permanent default if this instance creates the table.
    """

    def __init__(self, spark: SparkSession, as_of: datetime | None):
        self.spark = spark
        self.as_of = as_of

    @abstractmethod
    def provision(self) -> None:
        """Create the namespace and table if they do not exist, preserving existing rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a batch DataFrame."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Read existing and future rows as a streaming DataFrame."""

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append ``df`` in a single pass. A null in a required column fails the write.

        If the table supports idempotency tokens, an append that repeats a ``token`` is a no-op.
        """
        self._write(enforce_not_null(self._conform(df)), token)

    def append_all_or_nothing(self, df: DataFrame) -> int:
        """Validate all rows before appending any, and return the row count.

        Raises ``RequiredValueError`` with the null count for each required column. Unlike a write
        that fails midway, this leaves no partial output, regardless of the output committer.
        """
        with cached(df):
            row_count = check_required(df)
            self.append(df)
        return row_count

    def count(self, loaded_since: datetime | None = None) -> int:
        """Count all rows, or only those loaded at or after ``loaded_since``."""
        df = self.read()
        if loaded_since:
            df = df.filter(F.col("processing_time") >= as_of_timestamp(loaded_since))
        return df.count()

    def count_fresh(self, as_of: datetime | None = None) -> int:
        """Count the rows loaded no earlier than one hour before ``as_of``."""
        return self.count(_freshness_cutoff(as_of))

    def census(self, as_of: datetime | None = None) -> RowCounts:
        """Compute the ``RowCounts`` in a single scan of ``processing_time``."""
        load_time = F.col("processing_time")
        is_fresh = load_time >= as_of_timestamp(_freshness_cutoff(as_of))
        counts = self.read().agg(
            F.count("*"), F.count_if(load_time.isNull()), F.count_if(is_fresh)
        )
        return RowCounts(*counts.first())

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.as_of)

    @abstractmethod
    def _write(self, df: DataFrame, token: str | None) -> None:
        """Append rows that already conform to the table schema."""


class CatalogTable(PriceTable):
    """A Parquet table in the Spark catalog. An empty namespace defaults to ``PUBLIC``.

    ``location`` is the namespace directory. If omitted, the catalog's warehouse directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = "",
        name: str = DEFAULT_TABLE,
        location: str | None = None,
        catalog: str | None = None,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, as_of)
        self.namespace = _quote_identifier(catalog, namespace or DEFAULT_NAMESPACE)
        self.name = f"{self.namespace}.{_quote_identifier(name)}"
        self._namespace_folder = Location(spark, location) if location else None
        self._folder_name = name.lower()

    def provision(self) -> None:
        self.create_namespace()
        self.create_table()

    def create_namespace(self) -> None:
        """Create the table's namespace if it does not exist."""
        self._create("NAMESPACE", self.namespace, "", self._namespace_folder)

    def create_table(self) -> None:
        """Create the table if it does not exist, picking up any files already in its directory."""
        default_time_sql = "current_timestamp()"
        if self.as_of:
            default_time_sql = f"TIMESTAMP '{as_utc(self.as_of).isoformat()}'"
        constraints = _column_constraints(default_time_sql)
        schema, table_dir = self._last_declared()
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()} {constraints.get(field.name, '')}"
            for field in schema
        )
        self._create("TABLE", self.name, f"({columns_ddl}) USING parquet", table_dir)

    def add_columns(self, columns: StructType) -> None:
        """Add any missing nullable ``columns`` without rewriting files. Existing rows read null.

        Raises ``ValueError`` if a column already exists with a different type.
        """
        existing = {field.name.lower(): field.dataType for field in self.read().schema}
        for field in columns:
            if existing.get(field.name.lower(), field.dataType) != field.dataType:
                raise ValueError(
                    f"{self.name} has a column {field.name} of another type"
                )
        if missing := [
            field for field in columns if field.name.lower() not in existing
        ]:
            statement = f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(missing).toDDL()})"
            self.spark.sql(statement, {"name": self.name})
            self._record_change()

    def folder(self) -> Location:
        """Return the table's current data directory."""
        describe_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        details = {row.col_name: row.data_type for row in describe_df.collect()}
        if (
            details.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in details
        ):
            raise ValueError(
                f"{self.name} must be an unpartitioned Parquet table for this job"
            )
        return Location(self.spark, details["Location"])

    def rewrites(self) -> Location:
        """Return the directory of rewritten versions, a sibling of the original table directory."""
        parent = self._namespace_folder
        if parent is None:
            statement = "DESCRIBE NAMESPACE IDENTIFIER(:name)"
            details = dict(
                self.spark.sql(statement, {"name": self.namespace}).collect()
            )
            parent = Location(self.spark, details["Location"])
        return parent / (self._folder_name + _REWRITES)

    def switch_to(self, location: Location) -> None:
        """Atomically point the table at ``location``. The old files are not deleted."""
        params = {"name": self.name, "at": location.absolute_uri()}
        self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :at", params)
        self._record_change()

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_stream(self) -> DataFrame:
        return self.spark.readStream.table(self.name)

    def _changes(self) -> Journal:
        """Return the change log, which persists schema and location even without a metastore."""
        return Journal(self.rewrites() / _CHANGES)

    def _record_change(self) -> None:
        change_log = self._changes()
        record = {
            "columns": self.read().schema.simpleString(),
            "folder": self.folder().uri,
        }
        change_log.add(change_log.latest()[0] + 1, record)

    def _last_declared(self) -> tuple[StructType, Location | None]:
        if self._namespace_folder is None:
            return schemas.PRICES, None
        if record := self._changes().latest()[1]:
            return as_struct(record["columns"]), Location(self.spark, record["folder"])
        return schemas.PRICES, self._namespace_folder / self._folder_name

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.as_of, self.spark.table(self.name).schema)

    def _create(
        self, object_type: str, name: str, ddl: str, location: Location | None
    ) -> None:
        statement = f"CREATE {object_type} IF NOT EXISTS IDENTIFIER(:name) {ddl}"
        if location:
            location.make_folder()
            # The catalog would resolve a relative path against its own warehouse directory.
            self.spark.sql(
                f"{statement} LOCATION :at",
                {"name": name, "at": location.absolute_uri()},
            )
        else:
            self.spark.sql(statement, {"name": name})
        log.info("%s %s is in place", object_type.capitalize(), name)

    def _write(self, df: DataFrame, token: str | None) -> None:
        if token is None:
            with timestamp_statistics(df.sparkSession):
                df.write.insertInto(self.name)
        else:
            ParquetFolder(self.spark, self.folder().uri, df.schema).append(df, token)
        self.spark.catalog.refreshTable(self.name)


class ConnectorTable(PriceTable):
    """A table accessed through any Spark connector that accepts ``dbtable``, such as ``jdbc``.

    DDL and count queries are pushed down to the warehouse as standard SQL with UTC timestamps.
    DDL is passed via ``sessionInitStatement`` for JDBC and ``preactions`` for other connectors;
    counts use the ``query`` option. If the ``path`` option is set, the connector is treated as a
    file format, and Spark creates the table and computes the counts instead.

    Idempotency tokens are not supported, so a replayed append writes duplicates. JDBC inserts by
    column name, in which case the warehouse's column default fills an omitted ``processing_time``.
    """

    type_names = {
        "string": "VARCHAR",
        "double": "DOUBLE PRECISION",
        "timestamp": "TIMESTAMP",
    }

    def __init__(
        self,
        spark: SparkSession,
        data_format: str,
        options: Mapping[str, str],
        namespace: str = "",
        name: str = DEFAULT_TABLE,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, as_of)
        self.data_format = data_format
        self.options = {
            "dbtable": f"{namespace or DEFAULT_NAMESPACE}.{name}",
            **options,
        }
        self._runs_sql = "path" not in options
        self._inserts_by_name = data_format.lower() == "jdbc"

    def provision(self) -> None:
        empty_df = empty_frame(self.spark, schemas.PRICES)
        if not self._runs_sql:
            self._save(empty_df)
        elif self.data_format.lower() == "jdbc":
            for statement in self.definition():
                self._ask("SELECT 1 AS done", sessionInitStatement=statement)
        else:
            self._save(empty_df, preactions="; ".join(self.definition()))
        log.info("Table %s is in place", self.options["dbtable"])

    def definition(self) -> list[str]:
        """Return the DDL statements that create the namespace and table if they do not exist."""
        table = self.options["dbtable"]
        constraints = _column_constraints(
            _timestamp_literal(self.as_of) if self.as_of else "CURRENT_TIMESTAMP"
        )
        columns_ddl = ", ".join(
            f'"{name}" {self.type_names[dtype]} {constraints.get(name, "")}'.rstrip()
            for name, dtype in (
                (field.name, field.dataType.typeName()) for field in schemas.PRICES
            )
        )
        namespace = table.rpartition(".")[0]
        namespace_ddl = (
            [f"CREATE SCHEMA IF NOT EXISTS {namespace}"] if namespace else []
        )
        return [*namespace_ddl, f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl})"]

    def count(self, loaded_since: datetime | None = None) -> int:
        if not self._runs_sql:
            return super().count(loaded_since)
        query = f"SELECT COUNT(*) AS record_count FROM {self.options['dbtable']}"
        if loaded_since:
            query += f' WHERE "processing_time" >= {_timestamp_literal(loaded_since)}'
        return int(self._ask(query)[0])

    def census(self, as_of: datetime | None = None) -> RowCounts:
        if not self._runs_sql:
            return super().census(as_of)
        cutoff = _timestamp_literal(_freshness_cutoff(as_of))
        counts = self._ask(
            'SELECT COUNT(*) AS table_rows, COUNT(*) - COUNT("processing_time") AS unstamped_rows, '
            f'COUNT(CASE WHEN "processing_time" >= {cutoff} THEN 1 END) AS record_count '
            f"FROM {self.options['dbtable']}"
        )
        return RowCounts(*map(int, counts))

    def read(self) -> DataFrame:
        raw_df = self.spark.read.format(self.data_format).options(**self.options).load()
        return conform_to_schema(raw_df, self.as_of)

    def read_stream(self) -> DataFrame:
        raw_df = (
            self.spark.readStream.format(self.data_format)
            .options(**self.options)
            .load()
        )
        return conform_to_schema(raw_df, self.as_of)

    def _conform(self, df: DataFrame) -> DataFrame:
        conformed_df = super()._conform(df)
        if self._inserts_by_name and "processing_time" not in map(
            str.lower, df.columns
        ):
            return conformed_df.drop("processing_time")
        return conformed_df

    def _write(self, df: DataFrame, token: str | None) -> None:
        # Counting first surfaces invalid rows before any task commits. It also populates the
        # caller's observed metrics, which the connector's own job may never report.
        with cached(df):
            log.info("Appending %d rows with %s", df.count(), redact(self.options))
            self._save(df)

    def _save(self, df: DataFrame, **overrides: str) -> None:
        df.write.format(self.data_format).options(**self.options | overrides).mode(
            "append"
        ).save()

    def _ask(self, query: str, **overrides: str) -> Row:
        """Run ``query`` in the warehouse and return its single result row."""
        opts = {
            key: val
            for key, val in self.options.items()
            if key.lower() not in _SCAN_OPTIONS
        }
        reader = self.spark.read.format(self.data_format).options(
            **opts | overrides, query=query
        )
        return reader.load().collect()[0]


def current_folder(original_dir: Location) -> Location:
    """Return the current data directory of the catalog table created in ``original_dir``."""
    _, record = Journal(
        Location(original_dir.spark, original_dir.uri + _REWRITES) / _CHANGES
    ).latest()
    return Location(original_dir.spark, record["folder"]) if record else original_dir


def run_sql(
    prices: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    name: str = DEFAULT_TABLE,
) -> DataFrame:
    """Run ``statement`` with ``prices`` registered as the temporary view ``name``.

    ``parameters`` are bound to named ``:markers``, never interpolated into the SQL. Errors in the
    statement propagate, and any existing temporary view of the same name is restored afterwards.
    """
    spark = prices.sparkSession
    view = _quote_identifier(name)
    temp_view_exists = (
        spark.catalog.tableExists(view) and spark.catalog.getTable(view).isTemporary
    )
    previous_view_df = spark.table(view) if temp_view_exists else None
    prices.createOrReplaceTempView(view)
    try:
        return spark.sql(statement, dict(parameters or {}))
    finally:
        if previous_view_df is None:
            spark.catalog.dropTempView(name)
        else:
            previous_view_df.createOrReplaceTempView(view)


def _freshness_cutoff(as_of: datetime | None) -> datetime:
    return as_utc(as_of or datetime.now(UTC)) - FRESHNESS_WINDOW


def _column_constraints(default_time_sql: str) -> dict[str, str]:
    not_null_constraints = dict.fromkeys(schemas.REQUIRED_COLUMNS, "NOT NULL")
    return not_null_constraints | {"processing_time": f"DEFAULT {default_time_sql}"}


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{as_utc(timestamp).replace(tzinfo=None).isoformat(' ')}'"


def _quote_identifier(*parts: str | None) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)
