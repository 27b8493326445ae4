"""Run a function on every micro-batch of a stream, checkpointing progress between runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Takes a micro-batch and its batch id. Must be idempotent: after a failure or shutdown, Spark
# redelivers any batch that was not committed to the checkpoint.
BatchJob = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Stream:
    rows: DataFrame
    job: BatchJob
    progress_path: str

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then return."""
        self._start(availableNow=True).awaitTermination()

    def poll_every(self, interval: str) -> StreamingQuery:
        """Poll for new rows every `interval` (e.g. '30 seconds') until the query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.rows.writeStream.foreachBatch(self.job)
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger_options)
            .start()
        )
