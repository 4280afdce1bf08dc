"""Apply streaming micro-batches to a store with exactly-once semantics.

Each batch's changes are committed atomically across all tables and tagged with the batch ID, so a
batch that Spark replays after a failure is detected and skipped. No job sets a watermark, because
ratings can arrive years late and must still be counted.

Each batch writes only its changes and releases its scratch data when it ends. Jobs periodically
compact their own tables so that read performance does not degrade as batches accumulate.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelrank import schemas
from reelrank.plans.compaction import compact
from reelrank.runtime import ScratchScope
from reelrank.sources.delimited import scan_lines
from reelrank.sources.store import ConcurrentUpdateError, Store, Update

Batch = TypeVar("Batch")

BATCHES_PER_COMPACTION = 50
# Compact a table only once its changelog reaches this fraction of its size, which bounds write
# amplification.
COMPACTION_CHANGE_RATIO = 0.5

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that files are moved into once fully written.

    With a trigger `interval` such as `1 minute`, the job polls the directory until stopped. Without
    one, it processes the available files and exits, which suits scheduled runs.
    """

    folder: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream raw lines from delimited files."""
        return scan_lines(self._reader(spark), self.folder)

    def ratings(self, spark: SparkSession) -> DataFrame:
        """Stream ratings from Parquet files."""
        return self._reader(spark).schema(schemas.RATINGS).parquet(self.folder)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )


def create_rocksdb_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a copy of the session that keeps streaming state in RocksDB instead of on the heap."""
    session = spark.newSession()
    target_conf = (
        spark.conf.getAll
        | _ROCKSDB_STATE_CONF
        | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    for key, value in target_conf.items() - session.conf.getAll.items():
        # A builder can leave SparkContext-level configs in a running session; setting those fails.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def start_job(
    name: str,
    store: Store,
    stream_df: DataFrame,
    interval: str | None,
    prepare_batch: Callable[[DataFrame], Batch],
    apply_batch: Callable[[Update, Batch], None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch through `prepare_batch`, then `apply_batch`.

    The checkpoint is kept inside the store so that batch IDs stay in sync with the tables they
    updated.
    """
    label = f"stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(label, batch_id):
            # Spark's streaming state only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchScope():
            batch = prepare_batch(batch_df)
            with store.update(label, batch_id) as update:
                apply_batch(update, batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            with suppress(ConcurrentUpdateError):
                compact(
                    store, update.tables(written_only=True), COMPACTION_CHANGE_RATIO
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")
