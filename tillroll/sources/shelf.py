"""Store a streaming job's datasets as versioned snapshots that are committed atomically.

Overwriting a folder exposes partial output to readers and loses the previous output if the job
fails. Instead, every write goes to a new subfolder, and a small manifest, written last, lists the
subfolders in the snapshot. The manifest with the highest version is the current one::

    target/editions/0000000002.json
    target/sums/0000000001-5be0.../
    target/sums/0000000002-97c1.../
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import NotPublishedError
from tillroll.sources.files import Location, ManagedFolder
from tillroll.sources.outbox import Target, resolve_target_folder


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema as JSON, and its folders, oldest first, with their sizes in bytes."""

    schema: dict
    folders: dict[str, int]


@dataclass
class Snapshot:
    """One version of the datasets in a ``SnapshotStore``."""

    spark: SparkSession
    root: str
    number: int = 0
    datasets: dict[str, Dataset] = field(default_factory=dict)
    written: list[ManagedFolder] = field(default_factory=list)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def folders(self, name: str) -> list[str]:
        """Return a dataset's folder paths, oldest first."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._dataset(name).folders
        ]

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each folder in ``folders(name)``."""
        return list(self._dataset(name).folders.values())

    def read(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a dataset, optionally limited to the folders selected by ``folder_slice``."""
        schema = StructType.fromJson(self._dataset(name).schema)
        return self.spark.read.schema(schema).parquet(*self.folders(name)[folder_slice])

    def write(self, name: str, rows: DataFrame) -> None:
        """Create or replace a dataset with ``rows``."""
        folder = ManagedFolder(self.spark, f"{self.root}/{name}", f"{self.number:010d}")
        rows.write.parquet(folder.path)
        self.written.append(folder)
        self.datasets[name] = Dataset(
            rows.schema.jsonValue(), {folder.name: folder.size()}
        )

    def extend(self, name: str, rows: DataFrame, keep_first: int | None = None) -> None:
        """Append ``rows`` to a dataset, optionally keeping only its first ``keep_first`` folders."""
        retained = (
            dict(islice(self.datasets[name].folders.items(), keep_first))
            if name in self
            else {}
        )
        self.write(name, rows)
        appended = self.datasets[name]
        self.datasets[name] = Dataset(appended.schema, retained | appended.folders)

    def _dataset(self, name: str) -> Dataset:
        if name not in self:
            raise NotPublishedError(
                f"nothing named {name} has been published in {self.root}"
            )
        return self.datasets[name]


class SnapshotStore:
    """The snapshots published in one folder. Supports only one writer at a time.

    A long-running writer deletes the subfolders it wrote once none of its last ``keep`` snapshots
    references them. Output from earlier runs is left untouched.
    """

    def __init__(
        self, spark: SparkSession, target: Target = None, keep: int = 10
    ) -> None:
        self.spark = spark
        self.root = resolve_target_folder(spark, target)
        self._own: list[ManagedFolder] = []
        self._recent: deque[Snapshot] = deque(maxlen=keep)
        manifests = Location(spark, f"{self.root}/editions").names()
        versions = [
            int(name.removesuffix(".json"))
            for name in manifests
            if name.endswith(".json")
        ]
        self._known = (
            self._open(max(versions)) if versions else Snapshot(spark, self.root)
        )

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        while self._index(self._known.number + 1).exists():
            self._known = self._open(self._known.number + 1)
        return self._known

    @contextmanager
    def publish(self) -> Iterator[Snapshot]:
        """Yield a copy of the current snapshot, and commit it if the block succeeds."""
        base = self.current()
        snapshot = Snapshot(self.spark, self.root, base.number + 1, dict(base.datasets))
        yield snapshot
        manifest = {
            name: asdict(dataset) for name, dataset in snapshot.datasets.items()
        }
        self._index(snapshot.number).create_text(json.dumps(manifest))
        self._known = snapshot
        self._remove_own_leftovers(snapshot)

    def _index(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/editions/{version:010d}.json")

    def _open(self, version: int) -> Snapshot:
        manifest = json.loads(self._index(version).read_text())
        datasets = {name: Dataset(**dataset) for name, dataset in manifest.items()}
        return Snapshot(self.spark, self.root, version, datasets)

    def _remove_own_leftovers(self, snapshot: Snapshot) -> None:
        self._recent.append(snapshot)
        referenced_paths = {
            path
            for recent in self._recent
            for name in recent.datasets
            for path in recent.folders(name)
        }
        owned_folders = self._own + snapshot.written
        self._own = [
            folder for folder in owned_folders if folder.path in referenced_paths
        ]
        for folder in owned_folders:
            if folder.path not in referenced_paths:
                folder.remove()
