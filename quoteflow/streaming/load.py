"""Streaming ingestion of quotes from the topic into the price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.frames import cached
from quoteflow.operators.constraints import enforce_not_null
from quoteflow.operators.ingest import LoadRules, with_processing_time
from quoteflow.operators.series import prune_to_quote_periods
from quoteflow.schemas import QUOTE_FIELDS
from quoteflow.sources.warehouse import PriceTable
from quoteflow.streaming.runner import StreamRun


def start_load(
    messages: DataFrame,
    table: PriceTable,
    run: StreamRun,
    rules: LoadRules = LoadRules(),
) -> StreamingQuery:
    """Append each loadable message once, however late it arrives. The query is stateless."""

    # Spark's built-in file sink would hide rows that batch loads append to the same table.
    def append_batch(batch_df: DataFrame, token: str) -> None:
        table.append(rules.price_rows(batch_df), token)

    return run.start(rules.parse(messages).select(*QUOTE_FIELDS), append_batch)


def start_dedup_load(
    messages: DataFrame,
    table: PriceTable,
    run: StreamRun,
    rules: LoadRules = LoadRules(),
) -> StreamingQuery:
    """Append deduplicated quotes, skipping late redeliveries and quotes stored by other writers.

    The table serves as the deduplication state: each micro-batch is anti-joined against the
    existing rows for the hours it covers.
    """

    def append_new_quotes(batch_df: DataFrame, token: str) -> None:
        incoming_df = (
            enforce_not_null(rules.price_rows(batch_df))
            .select(*QUOTE_FIELDS)
            .distinct()
        )
        with cached(incoming_df):
            existing_df = prune_to_quote_periods(table.read(), incoming_df)
            join_cond = [
                F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in QUOTE_FIELDS
            ]
            new_df = incoming_df.alias("new").join(
                existing_df.alias("old"), join_cond, "left_anti"
            )
            table.append(with_processing_time(new_df, rules.as_of), token)

    return run.start(rules.parse(messages).select(*QUOTE_FIELDS), append_new_quotes)
