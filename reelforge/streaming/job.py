"""Base class for streaming jobs: target directory, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelforge.sinks.commits import AppendTable, KeyedTable
from reelforge.sinks.targets import folder_target


class StreamJob(ABC):
    """Writes a stream to tables under `target`, resuming from the checkpoint there on restart."""

    # Name of the job's main table, also used for its checkpoint directory.
    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.store = folder_target(spark, target)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches reach `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch as commit `batch_id`, reading only earlier commits."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every `interval` (e.g. '1 minute'); if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.store.table_path(f"_checkpoints/{self.name}")
            )
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _keyed_table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        path = self.store.table_path(name)
        return KeyedTable(self.spark, path, schema, keys, bucket_by=bucket_by)

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self.store.table_path(name), schema)
