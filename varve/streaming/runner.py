"""Runner for streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.sources.storage import Location


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, used to resume the query.
        every: Trigger interval, such as ``"1 minute"``, for a query that runs in the background.
            If unset, the query processes all available data and stops before the call returns.
    """

    checkpoint: Location | str | PathLike
    every: str | None = None

    def follow(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

        Delivery is at-least-once, so a batch may be replayed.
        """
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        writer = writer.outputMode("update").option(
            "checkpointLocation", str(self.checkpoint)
        )
        if self.every:
            return writer.trigger(processingTime=self.every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
