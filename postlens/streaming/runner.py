"""Helpers for starting streaming queries and supplying their input."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.session import temporary_settings
from postlens.sources.folders import exists

# RocksDB keeps state on executor disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    ``state_partitions`` defaults to the cluster's core count and cannot change after the first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        output: str,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that writes to ``output`` via ``write_batch``. The last batch is replayed after a failure."""
        spark = stream.sparkSession
        if exists(spark, output) and not exists(spark, f"{self.checkpoint}/offsets"):
            raise ValueError(
                f"{output} was not written from the checkpoint {self.checkpoint}, so batches would clash"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        settings = dict(_LARGE_STATE_CONFIG) if large_state else {}
        if output_mode == "update":
            num_partitions = (
                self.state_partitions or spark.sparkContext.defaultParallelism
            )
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        # The query copies the session config on start, so the caller's settings can be restored afterwards.
        with temporary_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


@dataclass(frozen=True)
class ParquetInbox:
    """A directory of Parquet files with an explicit schema, used as a streaming source."""

    spark: SparkSession
    location: str
    schema: StructType | str

    def watch(self, max_files_per_batch: int = 10_000) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(self.location)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the directory for the stream to consume."""
        df.write.mode("append").parquet(self.location)


def split_into_batches(df: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split a stored table into roughly equal batches to backfill a stream incrementally."""
    return df.randomSplit([1.0] * num_batches, seed=0)
