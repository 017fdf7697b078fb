"""Provisioning, checks and maintenance for the price table and related tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.frames import report_frame
from quoteflow.functions.times import DAY, as_utc, utc_date
from quoteflow.operators import monitor
from quoteflow.operators.ingest import LoadRules
from quoteflow.operators.ordered import with_quantile_slices
from quoteflow.plans import (
    curate,
    deploy,
    load,
    maintenance,
    merge,
    raw_archive,
    upkeep,
)
from quoteflow.queries.common_sql import MINUTE_BARS, NOW, QUOTES
from quoteflow.queries.loading import COMPLETE_ROWS_SQL, complete_rows
from quoteflow.queries.workspace import SNAPSHOT_TIME, Workspace
from quoteflow.settings import Settings
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.rehearsal import DRY_RUN
from quoteflow.sources.warehouse import run_sql


def namespace_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun creation of a populated namespace, and list its tables with their row counts."""
    table = Workspace(spark).price_table()
    table.append(Dataset(spark, data_dir).stock_prices)
    table.create_namespace()
    row_counts = [
        (table_info.name, spark.table(f"{table.namespace}.{table_info.name}").count())
        for table_info in spark.catalog.listTables(table.namespace)
        if not table_info.isTemporary
    ]
    return report_frame(spark, row_counts, "table_name STRING, row_count BIGINT")


NAMESPACE_CONTENTS_SQL = """
SELECT 'stock_prices' AS table_name, count(*) AS row_count FROM stock_prices
"""


def recreated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun creation of a populated price table, and return its rows to check idempotency."""
    table = Workspace(spark).price_table()
    table.append(Dataset(spark, data_dir).stock_prices)
    table.create_table()
    return table.read()


RECREATED_TABLE_SQL = "SELECT * FROM stock_prices"


def appended_table(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append the topic's quotes to a copy of the price table, and return old and new rows."""
    table = Workspace(spark).price_table()
    table.append(Dataset(spark, data_dir).stock_prices)
    table.append(complete_rows(spark, data_dir, as_of))
    return table.read()


APPENDED_TABLE_SQL = f"SELECT * FROM stock_prices UNION ALL ({COMPLETE_ROWS_SQL})"


def warehouse_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision, populate and reprovision the price table, then describe its columns."""
    table = Workspace(spark).price_table()
    table.append(Dataset(spark, data_dir).stock_prices)
    table.provision()
    return monitor.describe_columns(table.read())


WAREHOUSE_PROVISION_SQL = """
SELECT unnest(['symbol', 'price', 'timestamp', 'market_timestamp', 'processing_time'])
           AS column_name,
       unnest([1, 2, 3, 4, 5]) AS ordinal,
       unnest(['string', 'double', 'timestamp', 'string', 'timestamp']) AS data_type,
       unnest([true, true, true, false, false]) AS required,
       unnest([count(symbol), count(price), count(timestamp), count(market_timestamp),
               count(processing_time)]) AS filled_rows
FROM stock_prices
"""


def freshness_count(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the price rows loaded in the last hour."""
    return monitor.freshness_count(Dataset(spark, data_dir).stock_prices, as_of)


FRESHNESS_COUNT_SQL = f"""
SELECT count(*) AS record_count FROM stock_prices WHERE processing_time >= {NOW} - INTERVAL 1 HOUR
"""


def recent_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the rows loaded in the last hour, flagging quotes more than an hour old."""
    return monitor.filter_recent_rows(Dataset(spark, data_dir).stock_prices, as_of)


RECENT_ROWS_SQL = f"""
SELECT *, timestamp < {NOW} - INTERVAL 1 HOUR AS old_quote
FROM stock_prices WHERE processing_time >= {NOW} - INTERVAL 1 HOUR
"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the price table's schema, and return its first five rows sorted by all columns."""
    return monitor.preview(
        Dataset(spark, data_dir).stock_prices, 5, order=schemas.PRICES.names
    )


TABLE_PREVIEW_SQL = "SELECT * FROM stock_prices ORDER BY ALL NULLS FIRST LIMIT 5"


def recent_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the price rows loaded in the last hour by processing time, using SQL."""
    statement = """
        SELECT processing_time, count(*) AS record_count FROM stock_prices
        WHERE processing_time >= dateadd(HOUR, -1, :as_of) GROUP BY processing_time
    """
    return run_sql(
        Dataset(spark, data_dir).stock_prices, statement, {"as_of": as_utc(as_of)}
    )


RECENT_LOADS_SQL = f"""
SELECT processing_time, count(*) AS record_count FROM ({RECENT_ROWS_SQL}) GROUP BY ALL
"""


def daily_price_summary(
    spark: SparkSession, data_dir: str, min_price: float = 1.0
) -> DataFrame:
    """Compute row counts, load counts and price statistics per symbol and UTC day, using SQL."""
    statement = """
        SELECT symbol,
               date_from_unix_date(int(floor(unix_seconds(timestamp) / 86400))) AS quote_date,
               count(*) AS row_count, count(DISTINCT processing_time) AS load_count,
               min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price
        FROM stock_prices
        WHERE price >= :min_price AND price < double('Infinity')
        GROUP BY symbol, quote_date
    """
    return run_sql(
        Dataset(spark, data_dir).stock_prices, statement, {"min_price": min_price}
    )


DAILY_PRICE_SUMMARY_SQL = """
SELECT symbol, timestamp::DATE AS quote_date, count(*) AS row_count,
       count(DISTINCT processing_time) AS load_count,
       min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price
FROM stock_prices WHERE isfinite(price) AND price >= 1 GROUP BY ALL
"""


def topic_merge_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Deduplicate prices by symbol and poll time, upsert the topic, and return the table."""
    data = Dataset(spark, data_dir)
    table = merge.partitioned_prices_table(spark, Workspace(spark).path("prices"))
    table.replace(merge.deduplicate_by_quote_key(data.stock_prices))
    merge.merge_topic(data.topic, table, LoadRules(as_of))
    return table.read()


TOPIC_MERGE_LOAD_SQL = f"""
WITH {QUOTES},
stored AS (
    SELECT * FROM stock_prices
    QUALIFY row_number() OVER (
        PARTITION BY symbol, timestamp
        ORDER BY processing_time DESC NULLS LAST, price DESC,
                 market_timestamp DESC NULLS LAST) = 1),
changed AS (
    (SELECT symbol, price, timestamp, market_timestamp FROM loadable
     QUALIFY row_number() OVER (
         PARTITION BY symbol, timestamp
         ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1)
    EXCEPT SELECT symbol, price, timestamp, market_timestamp FROM stored)
SELECT * FROM stored ANTI JOIN changed USING (symbol, timestamp)
UNION ALL SELECT *, {NOW} FROM changed
"""


def bar_revision_merge(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Upsert the bar feed in batches into a table of current bars, and return the table."""
    bars = Dataset(spark, data_dir).price_bars
    table = merge.partitioned_bars_table(spark, Workspace(spark).path("bars"))
    batched_bars = with_quantile_slices(bars, "delivery", F.col("seq"), deliveries)
    for batch_id in range(deliveries):
        merge.merge_bars(
            batched_bars.filter(F.col("delivery") == batch_id).drop("delivery"), table
        )
    return table.read().select(
        "symbol", "bar_ts", "seq", "open", "high", "low", "close", "volume"
    )


BAR_REVISION_MERGE_SQL = f"""
WITH {MINUTE_BARS} SELECT symbol, bar_ts, seq, open, high, low, close, volume FROM current_bars
"""


def price_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the price table, and return it."""
    table = maintenance.compacted_prices_table(spark, Workspace(spark).path("prices"))
    maintenance.compact(Dataset(spark, data_dir).stock_prices, table)
    return table.read()


PRICE_TABLE_DEDUP_SQL = """
SELECT symbol, price, timestamp, market_timestamp,
       min(processing_time) AS processing_time, count(*) AS copies
FROM stock_prices GROUP BY ALL
"""


def price_day_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Partition prices by day, reload the previous day from the topic, and return the table."""
    data = Dataset(spark, data_dir)
    table = merge.partitioned_prices_table(spark, Workspace(spark).path("prices"))
    table.replace(data.stock_prices)
    maintenance.reload_day(
        data.topic, table, (as_utc(as_of) - DAY).date(), LoadRules(as_of)
    )
    return table.read().withColumn("quote_date", utc_date("timestamp"))


PRICE_DAY_RELOAD_SQL = f"""
SELECT *, timestamp::DATE AS quote_date FROM stock_prices WHERE quote_date <> {NOW}::DATE - 1
UNION ALL
SELECT *, timestamp::DATE AS quote_date FROM ({COMPLETE_ROWS_SQL})
WHERE quote_date = {NOW}::DATE - 1
"""


def price_table_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Archive quotes older than a week, and summarise the live table and archive by day."""
    workspace = Workspace(spark)
    live_table = merge.partitioned_prices_table(spark, workspace.path("live"))
    archive = maintenance.price_archive(spark, workspace.path("archive"))
    live_table.replace(Dataset(spark, data_dir).stock_prices)
    maintenance.archive_old_quotes(live_table, archive, as_of - 7 * DAY)
    live = live_table.read().select(F.lit("live").alias("store"), "symbol", "timestamp")
    archived = archive.read_if_present().select(
        F.lit("archive").alias("store"), "symbol", "timestamp"
    )
    return (
        live.unionByName(archived)
        .groupBy("store", utc_date("timestamp").alias("quote_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


PRICE_TABLE_ARCHIVE_SQL = f"""
SELECT if(timestamp < {NOW} - INTERVAL 168 HOUR, 'archive', 'live') AS store,
       timestamp::DATE AS quote_date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM stock_prices GROUP BY ALL
"""


def topic_raw_archive(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Archive the raw topic by hour ``runs`` times, and return the archive's manifest."""
    archive = raw_archive.message_archive(spark, Workspace(spark).path("archive"))
    for _ in range(runs):
        raw_archive.archive_topic(Dataset(spark, data_dir).topic, archive)
    return raw_archive.build_archive_manifest(archive.read())


TOPIC_RAW_ARCHIVE_SQL = """
SELECT date_trunc('hour', timestamp) AS hour_start, msg_partition, count(*) AS messages,
       count(*) - count(value) AS null_payloads,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM quote_messages GROUP BY ALL
"""


def external_warehouse_run(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Deploy to a simulated external warehouse, and return its row counts after each step."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    settings = Settings(
        connector=DRY_RUN,
        namespace=workspace.namespace,
        namespace_path=workspace.folder,
        as_of=as_of,
    )
    return deploy.deploy(settings, data.stock_prices, data.topic)


EXTERNAL_WAREHOUSE_RUN_SQL = f"""
WITH appended AS (
    SELECT 2 AS since_step, processing_time FROM stock_prices
    UNION ALL SELECT 4, processing_time FROM ({COMPLETE_ROWS_SQL}))
SELECT step::INT AS step, count(since_step) AS table_rows,
       count(since_step) - count(processing_time) AS unstamped_rows,
       count(*) FILTER (processing_time >= {NOW} - INTERVAL 1 HOUR) AS record_count
FROM range(1, 5) AS steps(step) LEFT JOIN appended ON since_step <= step GROUP BY ALL
"""


def price_table_upkeep(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, days: int = 2
) -> DataFrame:
    """Run daily maintenance on a copy of the price table, and return live and archived rows."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    job = upkeep.TableMaintenance(workspace.price_table(), workspace.path("archive"))
    job.start_with(data.stock_prices)
    for day in range(days):
        job.run_cycle(data.topic, LoadRules(as_utc(as_of) + day * DAY))
    live = job.table.read().select(F.lit("live").alias("store"), "*")
    archived = job.archive().read_if_present().withColumn("store", F.lit("archive"))
    return live.unionByName(archived.drop("quote_date"))


PRICE_TABLE_UPKEEP_SQL = f"""
SELECT if(timestamp < {NOW} - INTERVAL 144 HOUR, 'archive', 'live') AS store,
       symbol, price, timestamp, market_timestamp, min(processing_time) AS processing_time
FROM ({APPENDED_TABLE_SQL}) GROUP BY ALL
"""


def curated_price_table(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the curated and rejected price tables, and return every row with its status."""
    workspace = Workspace(spark)
    curated = merge.partitioned_prices_table(spark, workspace.path("curated"))
    rejected = curate.rejected_prices_table(spark, workspace.path("set-aside"))
    rules = curate.CurationRules(as_of)
    curate.curate(Dataset(spark, data_dir).stock_prices, curated, rejected, rules)
    return (
        curated.read()
        .withColumn("status", F.lit(curate.CLEAN))
        .unionByName(curate.explode_copies(rejected.read()))
        .select("symbol", "price", "timestamp", "processing_time", "status")
    )


def schema_evolution_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add extra payload columns to a price table copy, load the topic, and return all rows."""
    data = Dataset(spark, data_dir)
    table = Workspace(spark).price_table()
    table.append(data.stock_prices)
    load.load_with_extras(data.topic, table, LoadRules(as_of))
    return table.read()
