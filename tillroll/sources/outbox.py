"""Publish datasets at fixed paths, so that external tools see only the latest run.

Overwriting a folder exposes partial output to readers and loses the previous output if the job
fails. Instead, all of a run's datasets are written to a staging folder, then renamed into place::

    target/sales/part-....csv
    target/_superseded/20250401T060000000000/sales/

The library never deletes output from earlier runs, so apply your own retention policy to
``_superseded``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_for_each
from tillroll.sources.files import Location, ManagedFolder
from tillroll.sources.scratch import scratch_path

# An output folder. If None, the job writes to scratch space.
Target = str | PathLike | None


def resolve_target_folder(spark: SparkSession, target: Target) -> str:
    """Return the output folder for ``target``, defaulting to a new scratch path."""
    return fspath(target).rstrip("/") if target else scratch_path(spark, "output")


class Outbox:
    """The output datasets of one run, written inside a ``publish`` block and read after it."""

    def __init__(self, spark: SparkSession, target: Target) -> None:
        self.spark = spark
        self.root = resolve_target_folder(spark, target)
        self.draft = ManagedFolder(spark, self.root, "_draft")
        self.schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path where a dataset is published."""
        return f"{self.root}/{name}"

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options
    ) -> None:
        """Stage ``rows`` as the full contents of a dataset."""
        rows.write.save(f"{self.draft.path}/{name}", file_format, **options)
        self.schemas[name] = rows.schema

    def write_all(self, datasets: Mapping[str, DataFrame]) -> None:
        """Stage multiple Parquet datasets concurrently."""
        run_for_each(
            self.spark, lambda name: self.write(name, datasets[name]), datasets
        )

    def read(self, name: str) -> DataFrame:
        """Read a published Parquet dataset."""
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))


@contextmanager
def publish(spark: SparkSession, target: Target = None) -> Iterator[Outbox]:
    """Publish the staged datasets if the block succeeds. Otherwise keep the previous datasets."""
    outbox = Outbox(spark, target)
    try:
        yield outbox
        archive_path = (
            f"{outbox.root}/_superseded/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        )
        for name in outbox.schemas:
            if (published_path := Location(spark, outbox.path(name))).exists():
                Location(spark, archive_path).make_folder()
                published_path.move_to(Location(spark, f"{archive_path}/{name}"))
            Location(spark, f"{outbox.draft.path}/{name}").move_to(published_path)
    finally:
        outbox.draft.remove()
