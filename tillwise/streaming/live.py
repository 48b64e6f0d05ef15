"""Shared streaming runtime that publishes one release per micro-batch, exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.errors import ConfigurationError
from tillwise.runtime.scratch import materialize, scratch_scope
from tillwise.sinks.folder import DraftRelease, FolderSink, Release


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning for a new stream's tables: by time ``grain`` or into hash ``buckets``.

    A batch reads and rewrites only the affected partitions, so large tenants should use
    fine-grained partitioning.
    """

    grain: str = "day"
    buckets: int = 8


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table maintained by a stream, optionally seeded with ``initial`` rows."""

    name: str
    schema: StructType
    partition_by: str | None = None
    initial: DataFrame | None = None


@dataclass(frozen=True)
class LiveTable:
    """A ``result`` table maintained by applying ``merge`` to each micro-batch of ``updates``.

    ``state`` lists the state tables that the merge maintains. If the current result also depends
    on them, ``view`` builds it at read time.
    """

    result: TableSpec
    updates: DataFrame
    merge: Callable[[DataFrame, DraftRelease], None]
    state: Sequence[TableSpec] = ()
    view: Callable[[Release], DataFrame] | None = None

    def start(self, results: FolderSink, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The stream must be the only writer to ``results``, where it also stores its checkpoint.
        Each batch ID is committed with the batch's rows, which makes replays idempotent.
        """
        checkpoint_path = f"{results.root}/checkpoints/{self.result.name}"
        self._prepare(results, checkpoint_path)
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(
                lambda batch_df, batch_id: self._publish(results, batch_df, batch_id)
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, results: FolderSink) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(results, availableNow=True).awaitTermination()
        return (
            self.view(results.latest()) if self.view else results.read(self.result.name)
        )

    @property
    def _feed(self) -> str:
        return f"{self.result.name}/stream"

    def _prepare(self, results: FolderSink, checkpoint_path: str) -> None:
        release = results.latest()
        if release.includes(self._feed, 0) and not results.files.exists(
            checkpoint_path
        ):
            raise ConfigurationError(
                f"{checkpoint_path} is gone; start over in a new results folder"
            )
        if self._feed in release.marks:
            return
        with results.publish() as draft:
            for table in (self.result, *self.state):
                if table.name in draft.tables:
                    raise ConfigurationError(
                        f"another job publishes {table.name} in this folder"
                    )
                draft.define(table.name, table.schema, table.partition_by)
                if table.initial is not None:
                    draft.put(table.name, table.initial)
            draft.mark(self._feed, -1)

    def _publish(self, results: FolderSink, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a replayed batch must be computed, or Spark's state store would not advance.
            batch_df = materialize(batch_df, results.spark)
            if not results.latest().includes(self._feed, batch_id):
                with results.publish() as draft:
                    self.merge(batch_df, draft)
                    draft.mark(self._feed, batch_id)
