"""Shared infrastructure for streaming jobs: checkpointing, state store settings and an at-least-once sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartloom.sources.tables import Store
from chartloom.toolkit.scratch import working_scope
from chartloom.toolkit.skew import SHUFFLE_SETTING, get_shuffle_partitions

# Without a watermark no state is ever evicted, so store it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of `changes` with `apply` and exposes the result through `read`.

    Checkpoints are kept in the store. After a crash Spark replays the unfinished micro-batch, so `apply` must be
    idempotent.
    """

    name: str
    store: Store
    changes: DataFrame
    apply: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or by default process available data and stop."""

        def process_micro_batch(micro_batch: DataFrame, _: int) -> None:
            with working_scope():
                self.apply(micro_batch)
            self.store.retire()

        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(process_micro_batch)
            .option("checkpointLocation", f"{self.store.path}/_progress/{self.name}")
        )
        with _use_default_settings(
            self.changes.sparkSession,
            STATE_STORE_SETTINGS
            | {SHUFFLE_SETTING: str(get_shuffle_partitions(self.changes))},
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.start().awaitTermination()
        return self.read()


def build_upsert_job(
    name: str, store: Store, changes: DataFrame, keys: list[str]
) -> StreamJob:
    """Build a job that upserts `changes`, the latest values per key, into the table `name`."""
    table = store.table(name, keys, changes.schema)
    return StreamJob(name, store, changes, table.upsert, table.read)
