"""A simulated external warehouse for dry runs of a deployment."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from quoteflow.sources.files import Location
from quoteflow.sources.warehouse import DEFAULT_TABLE, ConnectorTable

log = logging.getLogger(__name__)

DRY_RUN = "rehearsal"

_STANDARD_SQL = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class DryRunTable(ConnectorTable):
    """A connector table that runs warehouse SQL in a separate Spark session.

    Namespace data is stored under ``folder``, and ``as_of`` overrides the warehouse's current time.
    """

    type_names = {"string": "STRING", "double": "DOUBLE", "timestamp": "TIMESTAMP"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str = "",
        name: str = DEFAULT_TABLE,
        as_of: datetime | None = None,
    ):
        # Sessions share a catalog, so prefix the namespace to isolate dry runs from the real table.
        super().__init__(spark, DRY_RUN, {}, f"{DRY_RUN}_{namespace}", name, as_of)
        self._inserts_by_name = True
        self._folder = Location(spark, folder) / DRY_RUN
        self._warehouse = spark.newSession()
        for key, value in _STANDARD_SQL.items():
            self._warehouse.conf.set(key, value)

    def provision(self) -> None:
        namespace_ddl, table_ddl = self.definition()
        self._warehouse.sql(
            f"{namespace_ddl} LOCATION :at", {"at": self._folder.absolute_uri()}
        )
        self._warehouse.sql(f"{table_ddl} USING parquet")
        log.info("Table %s is in place", self.options["dbtable"])

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.options["dbtable"])
        return self.spark.table(self.options["dbtable"])

    def read_stream(self) -> DataFrame:
        return self.spark.readStream.table(self.options["dbtable"])

    def _write(self, df: DataFrame, token: str | None) -> None:
        table = self.options["dbtable"]
        view = f"offered_{uuid.uuid4().hex}"
        df.createGlobalTempView(view)
        try:
            self._warehouse.sql(
                f"INSERT INTO {table} BY NAME SELECT * FROM global_temp.{view}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view)

    def _ask(self, query: str, **extra_options: str) -> Row:
        return self._warehouse.sql(query).first()
