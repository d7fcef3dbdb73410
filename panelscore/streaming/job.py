"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelscore.sources.sinks import Output


class StreamJob(ABC):
    """Consumes a stream and maintains tables in its own output subdirectory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so ``apply`` must
    be idempotent.
    """

    name: str

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self.spark = spark
        self.output = Output(output.path(self.name))

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the data processed so far."""

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the streaming query in the background with a processing-time trigger."""
        return self._writer(*streams).trigger(processingTime=every).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self._writer(*streams).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        writer = self.prepare(*streams).writeStream.foreachBatch(self.apply)
        return writer.option("checkpointLocation", self.output.path("_progress"))
