"""State tables that merge micro-batches without a full shuffle or rewrite."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.skew import is_broadcastable, prefilter_by_batch
from tillroll.operators.versions import pick_version
from tillroll.session import run_for_each
from tillroll.sources.shelf import Snapshot

# Directories of up to this many bytes are cheaper to compact than to keep.
REWRITE_BYTES_CONF = "spark.tillroll.state.rewriteBytes"
_DEFAULT_REWRITE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table defined by applying ``combine`` to all rows merged into it.

    ``combine`` operates per key, and partial aggregation must not change its result. This lets a
    large table append a batch as a new directory. A directory is compacted only once the newer ones
    together reach its size, which keeps both the directory count and write amplification low.
    """

    name: str
    key: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table, recombining only the keys updated since the base was written."""
        base = snapshot.read(self.name, slice(1))
        if len(snapshot.folders(self.name)) == 1:
            return base
        updates = snapshot.read(self.name, slice(1, None))
        key = list(self.key)
        updated_keys = updates.select(*self.key)
        merged = self.combine(base.join(updated_keys, key, "semi").unionByName(updates))
        return merged.unionByName(base.join(updated_keys, key, "anti"))

    def stored_for(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame | None:
        """Return an uncombined superset of the rows for the batch's keys; None if no state exists.

        A leading key column that is a sequence number or date increases with the feed, so
        filtering on the batch's key range lets the scan of a large table skip most of its history.
        """
        if self.name not in snapshot:
            return None
        stored = snapshot.read(self.name)
        leading_key = col(self.key[0])
        if is_broadcastable(stored):
            return stored
        min_key, max_key = batch_df.agg(F.min(leading_key), F.max(leading_key)).first()
        return prefilter_by_batch(
            stored.filter(leading_key.between(min_key, max_key)), batch_df, *self.key
        )

    def unseen(
        self, snapshot: Snapshot, df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Deduplicate ``df``, a subset of ``batch_df``, by key and drop keys already stored."""
        df = df.dropDuplicates(list(self.key))
        stored = self.stored_for(snapshot, batch_df)
        return df if stored is None else df.join(stored, list(self.key), "anti")

    def merge(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Merge ``df`` into the table in ``snapshot``, compacting directories as needed."""
        sizes = snapshot.sizes(self.name) if self.name in snapshot else []
        rewrite_bytes = int(
            snapshot.spark.conf.get(REWRITE_BYTES_CONF, str(_DEFAULT_REWRITE_BYTES))
        )
        num_retained = 0
        while num_retained < len(sizes) and sizes[num_retained] > max(
            rewrite_bytes, sum(sizes[num_retained + 1 :])
        ):
            num_retained += 1
        if num_retained < len(sizes):
            df = df.unionByName(snapshot.read(self.name, slice(num_retained, None)))
        snapshot.extend(
            self.name, self.combine(df).sortWithinPartitions(self.key[0]), num_retained
        )


def merge_all(snapshot: Snapshot, updates: Mapping[KeyedTable, DataFrame]) -> None:
    """Merge updates into multiple tables concurrently."""
    run_for_each(
        snapshot.spark, lambda table: table.merge(snapshot, updates[table]), updates
    )


def version_table(
    name: str, key: Sequence[str], agg_func: Callable[[Column], Column] = F.max
) -> KeyedTable:
    """Define a table that keeps the latest version per key, or the earliest with ``F.min``."""
    return KeyedTable(name, tuple(key), lambda df: pick_version(df, key, agg_func))


def distinct_table(name: str, key: Sequence[str]) -> KeyedTable:
    """Define a table deduplicated by key, assuming rows with equal keys are identical."""
    return KeyedTable(name, tuple(key), lambda df: df.dropDuplicates(list(key)))


def sum_table(name: str, key: Sequence[str]) -> KeyedTable:
    """Define a table that sums non-key columns per key and drops keys whose sums are all 0."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = [field for field in df.schema if field.name not in key]
        sums = df.groupBy(*key).agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            )
        )
        return sums.filter(" OR ".join(f"{field.name} != 0" for field in measures))

    return KeyedTable(name, tuple(key), sum_by_key)
