"""Deployment settings, each configurable by a ``QUOTEFLOW_*`` environment variable or CLI flag."""

from __future__ import annotations

import json
import os
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, FloatType

from quoteflow import schemas
from quoteflow.functions.times import as_utc
from quoteflow.operators.feed import DEFAULT_SYMBOLS, LOOKBACK, POLL_PERIOD, Watchlist
from quoteflow.operators.ingest import LoadRules, Transform
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.rehearsal import DRY_RUN, DryRunTable
from quoteflow.sources.secrets import scrub
from quoteflow.sources.topic import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    KafkaTopic,
    ParquetTopic,
    Topic,
)
from quoteflow.sources.warehouse import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    CatalogTable,
    ConnectorTable,
    PriceTable,
)

VARIABLE_PREFIX = "QUOTEFLOW_"

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a positive duration such as ``10s``, ``5m``, ``24h`` or ``7d``."""
    if text[-1:] not in _UNITS or float(text[:-1]) <= 0:
        raise ValueError(
            f"{text!r} is not a positive duration such as 10s, 5m, 24h or 7d"
        )
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _resolve_transforms(text: str) -> tuple[Transform, ...]:
    return tuple(map(pkgutil.resolve_name, _parse_names(text)))


def _one_of(**choices: Any) -> Callable[[str], Any]:
    def parse_choice(text: str) -> Any:
        if text not in choices:
            raise ValueError(f"{text!r} is not one of {', '.join(choices)}")
        return choices[text]

    return parse_choice


def _setting(default: Any, help_text: str, parser: Callable[[str], Any] = str) -> Any:
    return field(default=default, metadata={"about": help_text, "parse": parser})


def _options(help_text: str) -> Any:
    """Define a connector options field, excluded from ``repr`` as it may contain passwords."""
    return field(
        default_factory=dict,
        repr=False,
        metadata={"about": help_text, "parse": json.loads},
    )


@dataclass(frozen=True)
class Settings:
    """Source, sink and timing configuration for the jobs."""

    topic: str = _setting(DEFAULT_TOPIC, "topic name")
    brokers: str = _setting(DEFAULT_BROKERS, "Kafka bootstrap servers")
    topic_partitions: int | None = _setting(
        None, "number of Kafka partitions, if known", int
    )
    topic_options: Mapping[str, str] = _options(
        "further Kafka options, as a JSON object"
    )
    topic_path: str | None = _setting(
        None, "folder of a Parquet log to use instead of Kafka"
    )

    catalog: str | None = _setting(None, "Spark catalog of the price table")
    namespace: str = _setting(DEFAULT_NAMESPACE, "namespace of the price table")
    table: str = _setting(DEFAULT_TABLE, "name of the price table")
    namespace_path: str | None = _setting(
        None, "folder in which the namespace keeps its tables"
    )
    connector: str | None = _setting(
        None, "a warehouse's Spark format, such as jdbc, or rehearsal"
    )
    connector_options: Mapping[str, str] = _options(
        "that connector's options, as a JSON object"
    )

    bars_path: str | None = _setting(None, "folder of minute bars")
    daily_bars_path: str | None = _setting(None, "folder of daily bars")
    symbols: tuple[str, ...] = _setting(
        DEFAULT_SYMBOLS, "watched symbols, comma-separated", _parse_names
    )
    watchlist_path: str | None = _setting(
        None, "table of watched symbols, instead of a list"
    )

    as_of: datetime | None = _setting(
        None, "fixed clock as ISO text, instead of now", instant
    )
    lookback: timedelta = _setting(LOOKBACK, "how old a quoted bar may be", duration)
    period: timedelta = _setting(
        POLL_PERIOD, "time between polls and stream batches", duration
    )
    max_batch_bytes: int | None = _setting(
        None, "most file bytes in one stream batch", int
    )
    transforms: tuple[Transform, ...] = _setting(
        (), "load steps as module:function, comma-separated", _resolve_transforms
    )
    price_type: DataType = _setting(
        FloatType(), "float or double", _one_of(float=FloatType(), double=DoubleType())
    )
    strict: bool = _setting(
        False,
        "true to fail on a quote without a poll time",
        _one_of(true=True, false=False),
    )

    @classmethod
    def load(
        cls,
        overrides: Mapping[str, str | None] | None = None,
        environ: Mapping[str, str] = os.environ,
    ) -> Settings:
        """Load settings from ``overrides``, then the environment. Empty values count as unset."""
        values = {}
        for setting in fields(cls):
            env_var = VARIABLE_PREFIX + setting.name.upper()
            if text := (overrides or {}).get(setting.name) or environ.get(env_var):
                values[setting.name] = setting.metadata["parse"](text)
        return cls(**values)

    @property
    def load_rules(self) -> LoadRules:
        return LoadRules(self.as_of, self.transforms, self.price_type, self.strict)

    def open_topic(self, spark: SparkSession) -> Topic:
        if self.topic_path:
            return ParquetTopic(
                spark, self.topic_path, self.topic, self.max_batch_bytes
            )
        return KafkaTopic(
            spark, self.brokers, self.topic, self.topic_options, self.topic_partitions
        )

    def open_table(self, spark: SparkSession) -> PriceTable:
        identifier = (self.namespace, self.table)
        folder = self.namespace_path
        if self.connector == DRY_RUN:
            return DryRunTable(
                spark, self._required("namespace_path"), *identifier, self.as_of
            )
        if self.connector:
            return ConnectorTable(
                spark, self.connector, self.connector_options, *identifier
            )
        if (
            self.catalog
            or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            return CatalogTable(spark, *identifier, folder, self.catalog)
        # Without a metastore, each process has to re-register the table at its storage location.
        folder = (
            folder
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.namespace.lower()}"
        )
        table = CatalogTable(spark, *identifier, folder)
        table.provision()
        return table

    def open_bars(self, spark: SparkSession) -> ParquetFolder:
        return ParquetFolder(spark, self._required("bars_path"), schemas.PRICE_BARS)

    def read_daily_bars(self, spark: SparkSession) -> DataFrame:
        return ParquetFolder(
            spark, self._required("daily_bars_path"), schemas.DAILY_BARS
        ).read()

    def read_watchlist(self, spark: SparkSession) -> Watchlist:
        if self.watchlist_path:
            return ParquetFolder(spark, self.watchlist_path, schemas.WATCHLIST).read()
        return self.symbols

    def without_secrets(self, text: str) -> str:
        """Redact the configured credentials from ``text``, such as an error message."""
        return scrub(scrub(text, self.topic_options), self.connector_options)

    def _required(self, name: str) -> str:
        if value := getattr(self, name):
            return value
        raise ValueError(
            f"Set {VARIABLE_PREFIX}{name.upper()} or --{name.replace('_', '-')}"
        )
