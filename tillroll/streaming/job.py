"""Base classes for exactly-once processing of micro-batches, streamed or submitted directly."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.integrity import any_null
from tillroll.operators.versions import ARRIVAL_ORDER, compute_version_deltas
from tillroll.schema import BIGINT, NEW_ORDERS, Table
from tillroll.session import run_for_each
from tillroll.sources.database import Database
from tillroll.sources.files import Location
from tillroll.sources.outbox import Target
from tillroll.sources.scratch import scratch_path
from tillroll.sources.shelf import Snapshot, SnapshotStore
from tillroll.sources.tables import Source, read
from tillroll.streaming.state import merge_all, sum_table, version_table


class LiveJob(ABC):
    """Maintain state tables in ``target``, using reference tables from ``source``.

    All tables are committed atomically in one snapshot per micro-batch, and updates are idempotent.
    A batch that Spark replays after a restart is therefore neither lost nor double-counted, and
    the result doesn't depend on batch boundaries or ordering.
    """

    feeds: ClassVar[tuple[Table, ...]] = (NEW_ORDERS,)

    def __init__(
        self, spark: SparkSession, source: Source, target: Target = None
    ) -> None:
        self.spark = spark
        self.source = source
        self.shelf = SnapshotStore(spark, target)

    @abstractmethod
    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        """Merge one micro-batch into the job's state tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def deliver(self, batch_df: DataFrame) -> None:
        """Process one micro-batch and publish a new snapshot."""
        with self.shelf.publish() as snapshot:
            self.update(batch_df, snapshot)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on one stream per feed, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        labelled = [
            (
                stream
                if len(self.feeds) == 1
                else stream.withColumn("feed", lit(feed.name))
            )
            for feed, stream in zip(self.feeds, streams, strict=True)
        ]
        writer = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
            .writeStream.foreachBatch(lambda batch_df, _: self.deliver(batch_df))
            .option("checkpointLocation", f"{self.shelf.root}/checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def replay(self, num_batches: int = 3) -> DataFrame:
        """Stream the pending feed rows in ``source`` through the job and return the result."""

        def stage_as_stream(feed: Table) -> DataFrame:
            df = self[feed]
            path = scratch_path(self.spark, "landing")
            rows_per_batch = math.ceil(df.count() / num_batches)
            df.write.option("maxRecordsPerFile", rows_per_batch).parquet(path)
            num_files = sum(
                name.endswith(".parquet") for name in Location(self.spark, path).names()
            )
            return read_feed_stream(
                self.spark, feed, path, math.ceil(num_files / num_batches)
            )

        streams = run_for_each(self.spark, stage_as_stream, self.feeds)
        self.start(*streams.values(), availableNow=True).awaitTermination()
        return self.result()

    def __getitem__(self, table: Table) -> DataFrame:
        """Reload a table from ``source`` so that each batch sees its current rows."""
        if isinstance(self.source, Database):
            self.source.refresh(table)
        return read(self.spark, self.source, table)


class StreamingSumJob(LiveJob):
    """Maintain running sums per ``group`` over the selected version of each feed key.

    The selected versions are stored too. When one is superseded, its contribution is retracted, so
    a correction can move an amount from one group to another.
    """

    group: ClassVar[tuple[str, ...]]
    count_name: ClassVar[str]
    pick: ClassVar[Callable[[Column], Column]] = staticmethod(F.max)

    def __init__(
        self, spark: SparkSession, source: Source, target: Target = None
    ) -> None:
        super().__init__(spark, source, target)
        self.key = self.feeds[0].key
        self.versions = version_table("versions", self.key, self.pick)
        self.sums = sum_table("sums", self.group)

    @abstractmethod
    def usable(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows eligible for aggregation, including the ``group`` columns."""

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return the per-row expressions to sum, each in the data type of its aggregate."""

    def history(self) -> DataFrame | None:
        """Return the initial sums, or None to start from empty state."""
        return None

    def report(self, sums: DataFrame) -> DataFrame | None:
        """Build a report from the sums after each batch, or return None to use them as is."""
        return None

    def update_report(self, snapshot: Snapshot, deltas: DataFrame) -> None:
        """Rewrite the report after a batch's ``deltas`` have been merged into the sums."""
        if (report := self.report(self.sums.read(snapshot))) is not None:
            snapshot.write("report", report)

    def deliver(self, batch_df: DataFrame) -> None:
        if self.shelf.current().number == 0 and (history := self.history()) is not None:
            with self.shelf.publish() as snapshot:
                snapshot.write(self.sums.name, history)
        super().deliver(batch_df)

    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        measures = {self.count_name: lit(1).cast(BIGINT), **self.measures()}
        valid = self.usable(batch_df.filter(~any_null(self.key))).withColumns(measures)
        incoming = valid.select(*self.key, *ARRIVAL_ORDER, *self.group, *measures)
        stored = self.versions.stored_for(snapshot, batch_df)
        changes = compute_version_deltas(stored, incoming, self.key, self.pick).filter(
            ~any_null(self.group)
        )
        signed_measures = [
            (col(name) * col("sign")).cast(incoming.schema[name].dataType).alias(name)
            for name in measures
        ]
        deltas = changes.select(*self.group, *signed_measures)
        merge_all(snapshot, {self.versions: incoming, self.sums: deltas})
        self.update_report(snapshot, deltas)

    def result(self) -> DataFrame:
        snapshot = self.shelf.current()
        return (
            snapshot.read("report")
            if "report" in snapshot
            else self.sums.read(snapshot)
        )


def read_feed_stream(
    spark: SparkSession, feed: Table, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with the feed's declared schema."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path)
