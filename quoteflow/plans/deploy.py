"""Migrate the price table to a new warehouse."""

import logging

from pyspark.sql import DataFrame

from quoteflow.frames import report_frame
from quoteflow.settings import Settings
from quoteflow.sources.topic import Topic

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "step INT, table_rows BIGINT, unstamped_rows BIGINT, record_count BIGINT"
)


def deploy(settings: Settings, existing_prices: DataFrame, topic: Topic) -> DataFrame:
    """Populate the table configured in ``settings`` and return its row counts after each step.

    The steps are: provision the table, append ``existing_prices`` unchanged, provision again (as
    every later run will), and load the topic using the table's default load time. The table is
    never truncated, so deploying twice duplicates rows. A failed step aborts the remaining ones.
    """
    spark = existing_prices.sparkSession
    rules = settings.load_rules
    table = settings.open_table(spark)

    def migrate_existing() -> None:
        table.append(existing_prices)

    def load_from_topic() -> None:
        table.append(
            rules.price_rows(rules.parse(topic.read())).drop("processing_time")
        )

    report = []
    for number, step in enumerate(
        (table.provision, migrate_existing, table.provision, load_from_topic), start=1
    ):
        step()
        counts = table.census(settings.as_of)
        log.info("After step %d: %s", number, counts)
        report.append((number, *counts))
    return report_frame(spark, report, _REPORT_SCHEMA)
