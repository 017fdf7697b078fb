"""Scheduled incremental loads that resume from checkpointed offsets."""

import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import cached
from quoteflow.operators.ingest import MESSAGE_ID_COLUMNS, LoadRules
from quoteflow.schemas import QUOTE_FIELDS
from quoteflow.sources.files import Journal, Location
from quoteflow.sources.topic import Offsets, Topic, offset_for
from quoteflow.sources.warehouse import PriceTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionLoad:
    """Offset range and row counts for one topic partition in one run."""

    msg_partition: int
    first_offset: int
    last_offset: int
    rows_read: int
    rows_written: int


@dataclass
class _Run:
    """Checkpoint for a run over the offsets in ``(after, through]``.

    Both bounds are serialised to JSON as lists of (partition, offset) pairs.
    """

    token: str
    after: list[tuple[int, int]]
    through: list[tuple[int, int]]
    finished: bool = False


def load_new_messages(
    topic: Topic,
    table: PriceTable,
    checkpoint_path: str,
    rules: LoadRules = LoadRules(),
    max_offsets: Offsets | None = None,
) -> list[PartitionLoad]:
    """Append the messages after the offsets saved in ``checkpoint_path``.

    ``max_offsets`` limits the run to the given partitions and inclusive end offsets, so a backlog
    can be processed in batches. Each run checkpoints its offset range before writing and appends
    with an idempotency token. If it is interrupted, the next run first completes exactly that
    range, so no rows are lost or duplicated.
    """
    journal = Journal(Location(table.spark, checkpoint_path))
    entry_number, record = journal.latest()
    previous_run = _Run(**record) if record else _Run("", [], [], finished=True)

    def save_checkpoint(run: _Run) -> None:
        nonlocal entry_number
        entry_number += 1
        journal.add(entry_number, asdict(run))

    def commit_run(run: _Run, parsed: DataFrame) -> None:
        table.append(
            rules.price_rows(_filter_through_offsets(parsed, dict(run.through))),
            run.token,
        )
        run.finished = True
        save_checkpoint(run)

    if not previous_run.finished:
        log.warning("Completing a run that was stopped")
        commit_run(
            previous_run, rules.parse(topic.read(after=dict(previous_run.after)))
        )

    committed_offsets = dict(previous_run.through)
    new_messages = rules.parse(
        _filter_through_offsets(topic.read(after=committed_offsets), max_offsets)
    )
    with cached(new_messages.select(*MESSAGE_ID_COLUMNS, *QUOTE_FIELDS)) as parsed:
        loads = _count_by_partition(
            parsed, rules.price_rows(parsed, keep=["msg_partition"])
        )
        if loads:
            end_offsets = committed_offsets | {
                load.msg_partition: load.last_offset for load in loads
            }
            run = _Run(
                uuid.uuid4().hex,
                list(committed_offsets.items()),
                list(end_offsets.items()),
            )
            save_checkpoint(run)
            commit_run(run, parsed)
    log.info("Loaded %d new rows", sum(load.rows_written for load in loads))
    return loads


def _filter_through_offsets(messages: DataFrame, offsets: Offsets | None) -> DataFrame:
    if offsets is None:
        return messages
    return messages.filter(
        F.col("msg_offset") <= offset_for(F.col("msg_partition"), offsets)
    )


def _count_by_partition(
    input_rows: DataFrame, output_rows: DataFrame
) -> list[PartitionLoad]:
    combined = input_rows.select(*MESSAGE_ID_COLUMNS).unionByName(
        output_rows.select("msg_partition", F.lit(True).alias("written")),
        allowMissingColumns=True,
    )
    counts = combined.groupBy("msg_partition").agg(
        F.min("msg_offset"),
        F.max("msg_offset"),
        F.count("msg_offset"),
        F.count("written"),
    )
    return [PartitionLoad(*row) for row in sorted(counts.collect())]
