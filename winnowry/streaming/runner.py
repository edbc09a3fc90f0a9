"""Run streaming jobs with exactly-once semantics."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from winnowry.operators.joins import lookup
from winnowry.session import concurrently
from winnowry.sources import scratch
from winnowry.sources.store import TableStore, PendingUpdate

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming query whose micro-batches update the tables in a store.

    Table changes and the batch ID are committed atomically. After a failure, Spark retries the last
    batch; if its ID is already in the store, it is not applied again.

    No job uses a watermark, so late rows are never dropped. Instead, state is either bounded by
    the number of calendar days or kept in the stored table itself.
    """

    name: str

    # Number of state partitions for jobs whose plan aggregates. These receive their full state in every batch.
    state_partitions: int | None = None

    def __init__(self, store: TableStore):
        self.store = store

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        """Return the table changes for one micro-batch of :meth:`plan`."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        mark_key = f"{self.name} batch"
        if batch_id > self.store.marks.get(mark_key, -1):
            with scratch.scope(self.store.spark):
                update = self.apply(batch_df)
                self.store.commit(
                    update.replace, update.append, marks={mark_key: batch_id}
                )
            self.store.compact()
        elif self.state_partitions:
            # Force evaluation, since Spark only saves state for a batch that has been computed.
            batch_df.write.format("noop").mode("append").save()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint, triggering at an interval such as ``"1 minute"`` or with ``availableNow``."""
        writer = (
            self.plan(*streams)
            .writeStream.foreachBatch(self.process)
            .outputMode("complete" if self.state_partitions else "append")
            .option(
                "checkpointLocation",
                f"{self.store.folder.path}/_checkpoints/{self.name}",
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        if not self.state_partitions:
            return writer.start()
        with _override_shuffle_partitions(self.store.spark, self.state_partitions):
            return writer.start()


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Queries copy the session config at startup, so this is enough."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


def replay(
    job: StreamJob,
    *tables: DataFrame,
    row_id: Sequence[str] = ("row_pos",),
    num_batches: int = 3,
) -> None:
    """Replay stored tables through a job as file streams, for backfills or testing.

    Rows are hash-partitioned into batches by ID, so they arrive out of time order. Each batch is
    moved into the job's inbox, and the job runs until it has processed that batch. A later replay
    finishes any batches left by an interrupted run, then processes the rows with new IDs.
    """
    store = job.store
    mark_key = f"{job.name} deliveries"
    spark, folder = store.spark, store.folder
    inboxes = {f"_inbox/{job.name}/{index}": df for index, df in enumerate(tables)}
    streams = [
        spark.readStream.schema(df.schema).parquet(f"{folder.path}/{inbox}/*")
        for inbox, df in inboxes.items()
    ]

    def process_pending_batches() -> None:
        for batch_index in range(num_batches):
            destinations = {
                f"{outbox}/part={batch_index}": inbox
                for outbox, inbox in zip(store.marks[mark_key], inboxes)
            }
            pending_paths = list(filter(folder.contains, destinations))
            for path in pending_paths:
                folder.rename(path, f"{destinations[path]}/{uuid.uuid4().hex}")
            if pending_paths or batch_index == 0:
                job.start(*streams).awaitTermination()

    def get_new_rows(inbox: str) -> DataFrame:
        df = inboxes[inbox]
        if not folder.contains(inbox):
            return df
        return lookup(
            df,
            spark.read.schema(df.schema).parquet(f"{folder.path}/{inbox}/*"),
            row_id,
            "anti",
        )

    if mark_key in store.marks:
        process_pending_batches()
    new_dfs = list(map(get_new_rows, inboxes))
    if mark_key not in store.marks or not all(df.isEmpty() for df in new_dfs):
        partition_expr = F.pmod(F.xxhash64(*row_id), F.lit(num_batches))
        with concurrently(spark) as submit:
            futures = [
                submit(store.write_split, "_outbox", df, partition_expr)
                for df in new_dfs
            ]
        store.commit(
            marks={
                mark_key: [
                    store.relative(future.result().folder.path) for future in futures
                ]
            }
        )
        process_pending_batches()
    if f"{job.name} batch" not in store.marks:
        # An empty stream produces no batches, but its output tables should still be created.
        update = job.apply(job.plan(*[df.limit(0) for df in tables]))
        store.commit(update.replace, update.append)
