"""Base class for streams with exactly-once commits to a set of tables.

Arbitrarily late data must still be processed, which rules out watermarks. Without a watermark, a state store
would grow unbounded and send all duplicates of a hot key to one task, so each stream keeps its state in
its own tables instead. A batch appends only new rows, and tables with mutable rows are resolved to
their current state at read time (merge-on-read).
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from billsieve.functions.money import checked_sum
from billsieve.sources.table_set import Tables, TableSet
from billsieve.streaming.inputs import stream_input

log = logging.getLogger(__name__)


class TableStream(ABC):
    """A stream that writes each micro-batch as one commit to the tables in ``folder``.

    The commit records the batch id, so a batch that Spark replays after a restart is skipped.
    """

    schemas: ClassVar[dict[str, str]]
    sorted_by: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, self.schemas, self.sorted_by)

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Apply the expensive transformations shared by all tables, once per batch."""
        return batch

    @abstractmethod
    def additions(self, prepared: DataFrame) -> Tables:
        """Return the rows to append to each table for this batch."""

    def replacements(self, prepared: DataFrame) -> Tables:
        """Return the small summary tables to overwrite for this batch."""
        return {}

    def current(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        return self.tables.read(name)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, resuming from this folder's checkpoint if there is one."""
        checkpoint_path = f"{self.tables.root}/_progress"
        writer = stream_df.writeStream.foreachBatch(self._commit).option(
            "checkpointLocation", checkpoint_path
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self

    def catch_up_with(self, data_dir: str, name: str) -> Self:
        """Run :meth:`catch_up` on an input in ``data_dir``: a source table, a document folder or a job output."""
        return self.catch_up(
            stream_input(self.tables.spark, data_dir, name, f"{self.tables.root}/inbox")
        )

    def compact(self) -> None:
        """Rewrite each table into a single folder, dropping superseded rows. Call this between runs."""
        self.tables.commit(replace={name: self.current(name) for name in self.schemas})

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.batch_id:
            return
        prepared = self.prepare(batch)
        row_counts = self.tables.commit(
            self.additions(prepared), self.replacements(prepared), batch_id
        )
        log.info("%s committed batch %d: %s", type(self).__name__, batch_id, row_counts)

    def _unseen(self, df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
        """Deduplicate on ``keys`` and drop rows whose key is already in ``table``.

        Duplicates have the same ``day``, so only the days present in ``df`` are scanned.
        """
        deduplicated = df.dropDuplicates(list(keys))
        if not self.tables.folders[table]:
            return deduplicated
        (days,) = df.agg(collect_set("day")).first()
        return deduplicated.join(
            self.tables.read(table).filter(col("day").isin(days)),
            list(keys),
            "left_anti",
        )

    def _added_up(
        self, table: str, keys: Sequence[str], increments: DataFrame
    ) -> DataFrame:
        """Return the summary ``table`` with the batch's ``increments`` added to its running totals."""
        sums = [
            checked_sum(name).alias(name)
            for name in increments.columns
            if name not in keys
        ]
        return (
            self.tables.read(table)
            .select(increments.columns)
            .union(increments)
            .groupBy(*keys)
            .agg(*sums)
        )
