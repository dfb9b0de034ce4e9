"""Streaming ingestion from the staging zone.

Spark's file source either keeps every path it has seen in memory or skips late files, so these
streams use a rate source purely as a trigger. In each micro-batch, executors list the zone and a
ledger identifies the new files. They are read the same way as in batch ingestion: new tables and
columns may appear mid-stream, and large files are read in parallel. Files must be written
atomically, as they are in object stores or through a rename.

A rate source is never exhausted, so do not wait on it with ``processAllAvailable``. To process the
available files and stop, run the stream without an interval.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from varve.plans.backlog import backlog_of
from varve.plans.ingest import ingest_listed
from varve.sources.bar_list import Blocklist
from varve.sources.ledger import Ledger
from varve.sources.scratch import materialize, workspace
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone
from varve.streaming.current import CurrentStateTable
from varve.streaming.runner import StreamRun


def stream_into_logs(
    staging: StagingZone,
    logs: LogZone,
    config: StreamRun,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest files for all tables as they arrive.

    The stream shares its ledger with batch ingestion. Records are never duplicated, even if the
    two modes are mixed or the checkpoint is lost.
    """

    def process_batch(new_files: DataFrame) -> None:
        ingest_listed(new_files, staging, logs)

    return _stream_new_files(
        staging.listing, logs.ledger, process_batch, config, bytes_per_batch
    )


def stream_into_current_table(
    staging: StagingZone,
    table_path: str,
    table: CurrentStateTable,
    config: StreamRun,
    bytes_per_batch: int | None = None,
    blocklist: Blocklist | None = None,
) -> StreamingQuery:
    """Maintain a table's current state directly from its staged files, bypassing the event log.

    Pass the log zone's blocklist as ``blocklist`` to exclude erased values from this table too.
    """
    ledger = Ledger(table.stored.location / "_ledger")

    def process_batch(new_files: DataFrame) -> None:
        with backlog_of(staging, new_files) as backlog:
            if table_path in backlog.table_paths:
                events = backlog.events(table_path)
                table.apply(blocklist.admit(events) if blocklist else events)
            backlog.enter_into(ledger)

    return _stream_new_files(
        lambda: staging.table_listing(table_path),
        ledger,
        process_batch,
        config,
        bytes_per_batch,
    )


def _stream_new_files(
    list_files: Callable[[], DataFrame],
    ledger: Ledger,
    process_batch: Callable[[DataFrame], None],
    config: StreamRun,
    bytes_per_batch: int | None,
) -> StreamingQuery:
    """On each trigger, pass files not yet in the ledger to ``process_batch``, batched by size."""
    spark = ledger.location.spark

    def process_new_files(_: DataFrame) -> None:
        with workspace(spark, "landed") as scratch:
            new_files = materialize(ledger.unseen(list_files(), scratch), scratch)
            num_files, total_bytes = new_files.agg(
                count("*"), F.sum("size_bytes")
            ).first()
            target_batches = (
                math.ceil(total_bytes / bytes_per_batch)
                if total_bytes and bytes_per_batch
                else 1
            )
            num_batches = min(num_files, target_batches)
            for index in range(num_batches):
                process_batch(
                    new_files.filter(pmod(xxhash64("file_path"), num_batches) == index)
                )

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return config.follow(trigger_stream, process_new_files)
