"""Apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fluvane.session import cached
from fluvane.sources.warehouse import CommitMetadata, Table

_MILLISECOND = timedelta(milliseconds=1)

# Compact a partition once micro-batches have appended this many directories to it.
_MAX_DIRS_PER_PARTITION = 16


@dataclass(frozen=True)
class StreamingRefresh:
    """A source stream, its target table, and the function that writes each micro-batch.

    `apply` must pass the commit metadata it receives to its write of `table`, and perform that
    write last. The metadata holds the batch ID, so a batch replayed after a restart is detected.

    Stateful aggregations need a different `output_mode`: with `update` a batch contains only the
    aggregates that changed, and with `complete` it contains all of them.
    """

    stream: DataFrame
    table: Table
    apply: Callable[[DataFrame, CommitMetadata], object]
    target_lag: timedelta
    output_mode: str = "append"

    def start(self) -> StreamingQuery:
        """Start the query, triggering at half the target lag to leave the rest for processing."""
        return self._start(
            processingTime=f"{self.target_lag / 2 // _MILLISECOND} milliseconds"
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.table.read()

    def _start(self, **trigger: object) -> StreamingQuery:
        if self.table.dry_run:
            raise ValueError(
                "a stream has no dry run: its checkpoint would skip unwritten rows"
            )
        return (
            self.stream.writeStream.option(
                "checkpointLocation", f"{self.table.path}/checkpoint"
            )
            .outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = {"batch_id": batch_id}
        if is_batch_pending(self.table, metadata):
            self.apply(batch_df, metadata)
        else:
            # The batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()


def is_batch_pending(table: Table, metadata: CommitMetadata) -> bool:
    """Return whether the batch identified by `metadata` has yet to be committed to the table."""
    return metadata["batch_id"] > table.notes.get("batch_id", -1)


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    reduce_by_key: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert a batch into a partitioned table, combining each key's rows with `reduce_by_key`.

    Rows with new keys are appended. A partition is rewritten only if it has a matching key or is
    due for compaction, and partitions that the batch does not touch are never read.
    """
    if not table.exists:
        table.replace(
            reduce_by_key(batch_df),
            metadata,
            only_if=lambda metrics: metrics["rows"] > 0,
        )
        return
    with cached(batch_df):
        if batch_partitions := table.periods_of(batch_df):
            matched_partitions = table.periods_of(
                table.read(batch_partitions).join(
                    batch_df, list(key_columns), "left_semi"
                )
            )
            dir_counts = table.periods
            partitions_to_rewrite = {
                *matched_partitions,
                *(
                    p
                    for p in batch_partitions
                    if dir_counts[p] >= _MAX_DIRS_PER_PARTITION
                ),
            }
            merged_df = reduce_by_key(
                batch_df.unionByName(table.read(partitions_to_rewrite))
            )
            table.replace(merged_df, metadata, periods=partitions_to_rewrite)
