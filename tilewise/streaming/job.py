"""Base class for streaming jobs, each with a storage directory, a checkpoint in it, and one commit per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilewise.sources.store import Store, TableWrite

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


class StreamJob(ABC):
    """A job that incrementally updates the tables under ``path`` from one stream.

    To resume a stopped job, restart it with the same path. Spark replays at most the last micro-batch,
    which is skipped if it was already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/stream")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        # Disable no-data batches, which timers would trigger indefinitely. The query copies the config at startup.
        conf = stream.sparkSession.conf
        original_value = conf.get(_NO_DATA_BATCHES_SETTING)
        conf.set(_NO_DATA_BATCHES_SETTING, "false")
        try:
            return writer.start()
        finally:
            conf.set(_NO_DATA_BATCHES_SETTING, original_value)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame) -> list[TableWrite]:
        """Return the table writes for one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last commit."""

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.has_batch(batch_id):
            self.store.commit(*self.update(batch), batch_id=batch_id)
        elif self.output_mode != "append":
            # Spark commits a batch's state only when the batch is consumed, even on replay.
            batch.write.format("noop").mode("overwrite").save()
