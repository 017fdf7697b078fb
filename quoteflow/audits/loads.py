"""Load audits: topic-to-table reconciliation, per-run row counts, completeness and freshness."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    as_of_timestamp,
    floor_div,
    to_micros,
    micros_between,
    period_number,
    add_duration,
    utc_date,
)
from quoteflow.operators.feed import POLL_PERIOD, Watchlist, watched_symbols
from quoteflow.operators.ingest import MESSAGE_ID_COLUMNS, parse_loadable_quotes
from quoteflow.operators.joins import Lookup
from quoteflow.operators.monitor import FRESHNESS_WINDOW
from quoteflow.operators.ordered import (
    running_max,
    running_sum,
    time_slice,
    with_running_aggregates,
)
from quoteflow.operators.series import get_first_load_times

RUNS_PER_BLOCK = 1024

# Later than any load time, but small enough to avoid overflow.
_MAX_TIMESTAMP_MICROS = 1 << 62
# collect_set does not deduplicate NaNs. This sentinel cannot collide with a 32-bit price.
_NAN_SENTINEL = 1e300


def reconcile(messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Per symbol and day, count the poll times found in the topic, in the table, or in both.

    ``price_conflicts`` counts poll times found in both sources with no 32-bit price in common.
    """

    def normalize_prices(df: DataFrame, price_alias: str) -> DataFrame:
        price = F.nanvl(
            F.col("price").cast("float").cast("double"), F.lit(_NAN_SENTINEL)
        )
        return df.select("timestamp", "symbol", price.alias(price_alias))

    in_topic = F.size("sent") > 0
    in_table = F.size("stored") > 0
    prices_match = F.arrays_overlap("sent", "stored")
    return (
        normalize_prices(parse_loadable_quotes(messages), "sent")
        .unionByName(normalize_prices(prices, "stored"), allowMissingColumns=True)
        .groupBy("timestamp", "symbol")
        .agg(
            F.collect_set("sent").alias("sent"), F.collect_set("stored").alias("stored")
        )
        .groupBy("symbol", utc_date("timestamp").alias("quote_date"))
        .agg(
            F.count_if(~in_table).alias("topic_only"),
            F.count_if(~in_topic).alias("table_only"),
            F.count_if(in_topic & in_table).alias("in_both"),
            F.count_if(in_topic & in_table & ~prices_match).alias("price_conflicts"),
        )
    )


def audit_runs(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Count rows written and new quotes per run, and flag successful runs that wrote nothing.

    Runs may overlap or still be in progress, so their start and end events are merged into one
    timeline with the loads instead of using a range join. A run's count is the difference between
    the running totals at its end and its start.
    """
    start_event, load_event, end_event = range(3)

    def build_load_events(df: DataFrame, count_alias: str) -> DataFrame:
        return df.groupBy(F.col("processing_time").alias("at")).agg(
            F.lit(load_event).alias("event"), F.count("*").alias(count_alias)
        )

    effective_end = F.coalesce(
        "ended_at", F.timestamp_micros(F.lit(_MAX_TIMESTAMP_MICROS))
    )
    run_boundaries = F.create_map(
        F.lit(start_event), "started_at", F.lit(end_event), effective_end
    )
    prices_with_load_time = prices.filter(F.col("processing_time").isNotNull())
    timeline = materialize(
        runs.select(
            "run_id", "run_state", F.explode(run_boundaries).alias("event", "at")
        )
        .unionByName(
            build_load_events(prices_with_load_time, "written"),
            allowMissingColumns=True,
        )
        .unionByName(
            build_load_events(get_first_load_times(prices), "new"),
            allowMissingColumns=True,
        )
    )
    running_totals = with_running_aggregates(
        timeline,
        keys=[],
        order=["at", "event"],
        slice_of=time_slice("at"),
        written=running_sum(F.col("written")),
        new=running_sum(F.col("new")),
    )

    def count_during_run(total_col: str) -> Column:
        signed_total = F.when(F.col("event") == end_event, F.col(total_col)).otherwise(
            -F.col(total_col)
        )
        return F.greatest(F.sum(signed_total), F.lit(0))

    rows_written = F.col("rows_written")
    return (
        running_totals.filter(F.col("event") != load_event)
        .groupBy("run_id", "run_state")
        .agg(
            count_during_run("written").alias("rows_written"),
            count_during_run("new").alias("new_quotes"),
        )
        .withColumn("redundant_rows", rows_written - F.col("new_quotes"))
        .withColumn(
            "silent_failure", (F.col("run_state") == "success") & (rows_written == 0)
        )
    )


def find_lost_messages(
    messages: DataFrame,
    prices: DataFrame,
    runs: DataFrame,
    runs_per_block: int = RUNS_PER_BLOCK,
) -> DataFrame:
    """Return loadable messages missed by finished runs, with the run count and the first such run.

    Each run reads the whole topic, so it missed any message sent before its start and not stored by
    its end. ``stored_at`` is the quote's first load time, or null if it was never loaded. Runs are
    batched into arrays of about ``runs_per_block`` to avoid producing a row per message-run pair.
    """
    quote_keys = ["symbol", "timestamp", "price"]
    float32_price = F.col("price").cast("float")
    first_load_times = (
        prices.filter(F.col("processing_time").isNotNull())
        .withColumn("price", float32_price)
        .groupBy(*quote_keys)
        .agg(F.min("processing_time").alias("stored_at"))
    )
    finished_runs = runs.filter(F.col("ended_at").isNotNull())
    num_blocks = finished_runs.count() // runs_per_block + 1
    run_blocks = finished_runs.groupBy(
        F.pmod(F.hash("run_id"), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_list(F.struct("started_at", "run_id", "ended_at")).alias("runs"))

    def is_missed_by(run: Column) -> Column:
        stored_in_time = (F.col("stored_at") <= run["ended_at"]).eqNullSafe(True)
        return (F.col("sent_at") < run["started_at"]) & ~stored_in_time

    sent_quotes = (
        parse_loadable_quotes(messages)
        .withColumn("price", float32_price)
        .select(*MESSAGE_ID_COLUMNS, "sent_at", *quote_keys)
        .join(first_load_times, quote_keys, "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    )
    return (
        Lookup(run_blocks, weight=F.size("runs"))
        .join_to(sent_quotes, ["block"], "msg_offset")
        .withColumn("losers", F.filter("runs", is_missed_by))
        .filter(F.exists("runs", is_missed_by))
        .groupBy(*MESSAGE_ID_COLUMNS, "symbol", "timestamp", "stored_at")
        .agg(
            F.sum(F.size("losers")).alias("lost_runs"),
            F.min(F.array_min("losers"))["run_id"].alias("first_run_id"),
        )
    )


def check_freshness(
    prices: DataFrame,
    watchlist: Watchlist,
    as_of: datetime | None = None,
    window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Classify each watched symbol as ``fresh``, ``stale`` or ``never`` seen, by poll time."""
    now = as_of_timestamp(as_of)
    poll_time = F.col("timestamp")
    symbol_stats = (
        prices.filter(poll_time <= now)
        .groupBy("symbol")
        .agg(
            F.max(poll_time).alias("last_quote_ts"),
            F.count_distinct(
                F.when(poll_time >= add_duration(now, -window), poll_time)
            ).alias("recent"),
        )
    )
    recent_count = F.col("recent")
    status = (
        F.when(recent_count > 0, "fresh")
        .when(recent_count == 0, "stale")
        .otherwise("never")
    )
    return (
        watched_symbols(prices.sparkSession, watchlist)
        .join(symbol_stats, "symbol", "left")
        .select(
            "symbol",
            "last_quote_ts",
            floor_div(micros_between("last_quote_ts", now), to_micros(SECOND)).alias(
                "age_seconds"
            ),
            F.coalesce(recent_count, F.lit(0)).alias("recent_quotes"),
            status.alias("status"),
        )
    )


def find_poll_gaps(
    prices: DataFrame,
    bars: DataFrame,
    max_pause: timedelta = MINUTE,
    period: timedelta = POLL_PERIOD,
) -> DataFrame:
    """Find gaps longer than ``max_pause`` in each symbol's quotes and count the bars in each gap.

    No such gap fits inside a time bucket of length ``max_pause``, so quotes are pre-aggregated to
    each bucket's first and last poll time. Bars and buckets are then grouped by the latest
    preceding quote.
    """
    poll_buckets = prices.groupBy("symbol", period_number("timestamp", max_pause)).agg(
        F.min("timestamp").alias("at"), F.max("timestamp").alias("until")
    )
    timeline = poll_buckets.select(
        "symbol", "at", "until", F.lit(False).alias("is_bar")
    ).unionByName(
        bars.groupBy("symbol", F.col("bar_ts").alias("at")).agg(
            F.lit(True).alias("is_bar")
        ),
        allowMissingColumns=True,
    )
    with_gap_start = with_running_aggregates(
        timeline,
        keys=["symbol"],
        order=["at", "is_bar"],
        slice_of=time_slice("at", DAY),
        gap_start=running_max(F.col("until")),
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        with_gap_start.filter(F.col("at") > F.col("gap_start"))
        .groupBy("symbol", "gap_start")
        .agg(
            F.min(F.when(~F.col("is_bar"), F.col("at"))).alias("gap_end"),
            F.count_if("is_bar").alias("bars_in_gap"),
        )
        .filter(gap_micros > to_micros(max_pause))
        .withColumn("missed_polls", floor_div(gap_micros - 1, to_micros(period)))
        .select("symbol", "gap_start", "gap_end", "missed_polls", "bars_in_gap")
    )
