"""Streaming sink that writes micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemill.scratch import job_scratch
from casemill.session import default_settings
from casemill.sources.store import Store, Update

# Reports can arrive arbitrarily late, so state is never evicted and must be kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch to `write` and resumes from the store's checkpoint on restart.

    The batch ID is committed together with the batch's rows. If the job stops before Spark marks the batch as
    complete, Spark replays it and the job skips the write. Small files are compacted every `merge_every` batches,
    so readers have few paths to open no matter how long the job runs.
    """

    name: str
    stream: DataFrame
    store: Store
    write: Callable[[Update, DataFrame], None]
    settings: Mapping[str, str] = field(default_factory=lambda: STATE_SETTINGS)
    merge_every: int = 500

    def run(self) -> Store:
        """Process all currently available data and return the store."""
        self.start().awaitTermination()
        return self.store

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query in the background. With a trigger interval such as `1 minute`, keep polling for new data."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.store.folder.location}/_checkpoints/{self.name}",
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._take_batch)
        )
        with default_settings(self.store.spark, self.settings):
            return writer.start()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"last batch of {self.name}"
        if batch_id <= self.store.progress(progress_key, -1):
            # Consume the replayed batch anyway, or stateful operators won't commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with job_scratch(self.store.spark), self.store.update() as update:
            self.write(update, batch_df)
            update.progress[progress_key] = batch_id
        if (batch_id + 1) % self.merge_every == 0:
            self.store.merge_recent_loads()
