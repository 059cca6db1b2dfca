"""Helpers for running a function on each micro-batch of a checkpointed stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourlake.session import while_opening

# State is never evicted, since rows can arrive arbitrarily late. RocksDB keeps it on disk instead
# of on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Trigger:
    """Run a batch every ``interval_seconds`` or, with ``drain``, process available input and stop.

    Each batch closes its files and writes a checkpoint, so the interval also controls how often
    files are rolled and checkpoints are taken.
    """

    interval_seconds: float = 60
    drain: bool = False

    def options(self) -> dict[str, str | bool]:
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.interval_seconds * 1000)} milliseconds"}


EVERY_MINUTE = Trigger()
AVAILABLE_NOW = Trigger(drain=True)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure it is replayed with the same rows and batch number."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def commit_id(self) -> str:
        """An ID unique to this batch, even when multiple streams write to the same table."""
        return f"{self.stream_id}-{self.number:08}"


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[Batch], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    Progress is only committed after ``handler`` returns, so the handler must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            Batch(
                batch_df,
                batch_id,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            )
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with while_opening(spark, _STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger.options())
            .start()
        )
