"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakelens.sources.storage import Folder
from wakelens.sources.stored import HourlyTable, VersionedTable, UpdateId

_COMPACTION_THRESHOLD = 256


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.folder = spark, Folder(location)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored results so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.folder.uri("checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class TableStreamJob(StreamJob):
    """A job that applies each micro-batch to stored tables.

    Spark retries an interrupted batch with the same batch ID. Each table tracks the IDs it has committed, which
    gives exactly-once semantics.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. If this aggregates, batches contain only the updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        """Apply a micro-batch to the tables, passing ``update_id`` to every write."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, UpdateId("stream", batch_id))

        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.folder.uri(name),
            schema,
            keys,
            compact_after=_COMPACTION_THRESHOLD,
        )

    def hourly_table(
        self, name: str, schema: str, keys: Sequence[str] = ()
    ) -> HourlyTable:
        return HourlyTable(
            self.spark,
            self.folder.uri(name),
            schema,
            keys,
            compact_after=_COMPACTION_THRESHOLD,
        )


class AggregateStreamJob(TableStreamJob):
    """A job whose ``prepare`` aggregates in Spark's state store, and whose ``groups`` table mirrors that state."""

    groups: VersionedTable

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        # A retried batch must be consumed again for Spark to rebuild its state. The upsert is idempotent.
        self.groups.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.groups.read()
