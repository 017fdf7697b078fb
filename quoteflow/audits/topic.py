"""Topic audits: missing, duplicate and out-of-order messages, schema drift and clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quoteflow.frames import with_costly_column
from quoteflow.functions.payloads import json_key_types
from quoteflow.functions.prices import is_positive_finite, widen_price
from quoteflow.functions.times import (
    MINUTE,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from quoteflow.operators.ingest import (
    MESSAGE_ID_COLUMNS,
    flatten_quotes,
    parse_loadable_quotes,
)
from quoteflow.operators.ordered import (
    running_max,
    with_lag_lead,
    with_running_aggregates,
)
from quoteflow.schemas import QUOTE_FIELDS

# A topic has few partitions, so each is split into slices of this many offsets for parallelism.
OFFSETS_PER_SLICE = 1 << 16


def find_offset_gaps(
    messages: DataFrame, slice_offsets: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return missing offset ranges per partition, with the send times before and after each gap."""
    with_neighbors = with_lag_lead(
        messages.select(*MESSAGE_ID_COLUMNS, "timestamp"),
        keys=["msg_partition"],
        order=["msg_offset"],
        slice_of=floor_div(F.col("msg_offset"), slice_offsets),
        columns=["msg_offset", "timestamp"],
    )
    offset = F.col("msg_offset")
    next_offset = F.col("next_msg_offset")
    return with_neighbors.filter(next_offset - offset > 1).select(
        "msg_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - offset - 1).alias("missing"),
        F.col("timestamp").alias("sent_before"),
        F.col("next_timestamp").alias("sent_after"),
    )


def audit_message_order(
    messages: DataFrame, slice_offsets: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Count duplicate and out-of-order messages per partition and send date."""
    send_date = utc_date("timestamp")
    lag_micros = micros_between("timestamp", "latest_sent")
    order_stats = (
        with_running_aggregates(
            messages.select(*MESSAGE_ID_COLUMNS, "timestamp"),
            keys=["msg_partition"],
            order=["msg_offset"],
            slice_of=floor_div(F.col("msg_offset"), slice_offsets),
            latest_sent=running_max(F.col("timestamp")),
        )
        .groupBy("msg_partition", send_date.alias("send_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag_micros > 0).alias("out_of_order"),
            F.greatest(F.max(lag_micros), F.lit(0)).alias("max_behind_us"),
        )
    )
    # Shuffle SHA-256 digests instead of full payloads. A message with a null payload is never a
    # duplicate, so it is keyed by its offset.
    dedup_keys = F.unhex(F.sha2("value", 256)), F.when(
        F.col("value").isNull(), F.col("msg_offset")
    )
    distinct_counts = (
        messages.groupBy("msg_partition", *dedup_keys)
        .agg(F.min_by(send_date, "msg_offset").alias("send_date"))
        .groupBy("msg_partition", "send_date")
        .agg(F.count("*").alias("originals"))
    )
    return order_stats.join(
        distinct_counts, ["msg_partition", "send_date"], "left"
    ).select(
        "msg_partition",
        "send_date",
        "messages",
        (F.col("messages") - F.coalesce("originals", F.lit(0))).alias("retries"),
        "out_of_order",
        "max_behind_us",
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile top-level payload keys and value types, flagging the keys declared in the schema."""
    later_keys = F.slice("keys", F.col("place") + 2, F.size("keys"))
    return (
        with_costly_column(messages, "members", json_key_types(F.col("value")))
        # Nearly all messages share a few schemas, so aggregate by schema before exploding the keys.
        .groupBy(
            F.col("members.json_key").alias("keys"),
            F.col("members.json_type").alias("types"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
        .select("*", F.posexplode("keys").alias("place", "json_key"))
        .filter(~F.array_contains(later_keys, F.col("json_key")))
        .groupBy("json_key", F.get("types", "place").alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )
        .withColumn("declared", F.col("json_key").isin(*QUOTE_FIELDS))
    )


def detect_clock_skew(messages: DataFrame, step: timedelta = 30 * MINUTE) -> DataFrame:
    """Find symbols with skew between poll and send times, e.g. from a wrong time zone.

    Skew is rounded to the nearest multiple of ``step``.
    """
    skew_steps = floor_div(
        micros_between("sent_at", "timestamp") + to_micros(step) // 2, to_micros(step)
    )
    share = F.col("quotes") / F.sum("quotes").over(Window.partitionBy("symbol"))
    return (
        parse_loadable_quotes(messages)
        .groupBy("symbol", (skew_steps * (step // MINUTE)).alias("skew_minutes"))
        .agg(
            F.count("*").alias("quotes"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .select(
            "symbol",
            "skew_minutes",
            "quotes",
            share.alias("share"),
            "first_sent",
            "last_sent",
        )
        .filter(F.col("skew_minutes") != 0)
    )


def measure_precision_loss(messages: DataFrame) -> DataFrame:
    """Measure the rounding error from storing sent prices as 32-bit floats, per symbol."""
    stored_price = widen_price(F.col("price").cast("float"))
    error = F.abs(stored_price - F.col("price"))
    return (
        flatten_quotes(messages, DoubleType())
        .filter(F.col("symbol").isNotNull() & is_positive_finite(stored_price))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(error > 0).alias("changed"),
            F.count_if(error > 0.005).alias("cents_wrong"),
            F.max(error).alias("max_error"),
        )
    )
