"""Atomic publishing of multiple tables.

Parquet has no transactions, so a job writes to new folders and then commits a small manifest that lists the
folders of every table. Readers use the latest manifest, so they never see files from a failed or running job,
and a rerun replaces earlier output without deleting anything.

    <root>/_versions/0000000001.json
    <root>/<table>/<version>-<random suffix>/part-*.parquet
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtside.sources.filesystem import Folder, literal_path
from courtside.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_FOLDERS_PER_MERGE = 8


class Snapshot:
    """One version of a store: its tables and the job progress metadata in `notes`."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    @property
    def version(self) -> int:
        """The number of times the store has been published; 0 for a new store."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        return self._manifest["notes"]

    def folders(self, name: str) -> list[str]:
        """Return a table's folders, oldest first, or an empty list if the table does not exist."""
        parts = self._manifest["tables"][name]["parts"] if name in self else []
        return [f"{self.root}/{name}/{part}" for part in parts]

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a Parquet table, optionally restricted to the given folders."""
        if name not in self:
            raise LookupError(f"no table {name!r} has been published in {self.root}")
        schema = StructType.fromJson(self._manifest["tables"][name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *map(literal_path, folders or self.folders(name))
        )


class Draft(Snapshot):
    """The next, uncommitted version of a store. Unmodified tables carry over."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the written rows."""
        return self.append(name, df, superseding=self.folders(name))

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists, without deleting its files."""
        self._manifest["tables"].pop(name, None)
        self.notes.get("batches", {}).pop(name, None)

    def append(
        self, name: str, df: DataFrame, superseding: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to a table without rewriting its existing folders, and return the written rows."""
        folder = self.add_folder(name, df.schema, superseding)
        df.write.parquet(folder)
        return self.read(name, [folder])

    def append_batch(
        self,
        name: str,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append a batch to an unbounded table, periodically compacting older folders through `condense`.

        Compaction is tiered: a full tier is merged into one folder of the next. Both the folder count and the number
        of times a row is rewritten therefore grow logarithmically with the number of batches.
        """
        batch_counts = self.notes.setdefault("batches", {})
        batch_count = batch_counts.get(name, 0)
        full_tiers = 0
        while batch_count and batch_count % _FOLDERS_PER_MERGE ** (full_tiers + 1) == 0:
            full_tiers += 1
        if full_tiers:
            folders_to_compact = self.folders(name)[
                -1 - full_tiers * (_FOLDERS_PER_MERGE - 1) :
            ]
            self.append(
                name,
                condense(self.read(name, folders_to_compact)),
                superseding=folders_to_compact,
            )
        batch_counts[name] = batch_count + 1
        return self.append(name, df)

    def add_folder(
        self, name: str, schema: StructType, superseding: Sequence[str] = ()
    ) -> str:
        """Register a new table folder in place of `superseding` and return its path for the caller to write to."""
        retained_parts = [
            folder.rpartition("/")[2]
            for folder in self.folders(name)
            if folder not in superseding
        ]
        new_part = f"{self.version}-{uuid.uuid4().hex[:12]}"
        self._manifest["tables"][name] = {
            "schema": schema.jsonValue(),
            "parts": [*retained_parts, new_part],
        }
        return self.folders(name)[-1]


class Store(Snapshot):
    """The latest published version under `root`, or a new store in scratch space if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = str(root).rstrip("/") if root else create_scratch_folder(spark)
        self._versions = Folder(spark, f"{root}/_versions")
        latest_file = self._versions.last_name("*.json")
        empty = {"version": 0, "tables": {}, "notes": {}}
        super().__init__(
            spark,
            root,
            json.loads(self._versions.read_text(latest_file)) if latest_file else empty,
        )

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an error.

        Raises FileExistsError, and publishes nothing, if another job has published in the meantime. This conflict
        check is best-effort and not a lock (see `Folder.creating`), so use only one writer per store at a time.
        """
        manifest = copy.deepcopy(self._manifest) | {"version": self.version + 1}
        yield Draft(self.spark, self.root, manifest)
        self._versions.create_text(
            f"{manifest['version']:010d}.json", json.dumps(manifest)
        )
        self._manifest = manifest
        log.info(
            "published version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(sorted(manifest["tables"])),
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by older versions and interrupted jobs, for use by a retention policy."""
        unreferenced = []
        for name, table in self._manifest["tables"].items():
            for part in Folder(self.spark, f"{self.root}/{name}").names("[0-9]*-*"):
                if (
                    part not in table["parts"]
                    and int(part.partition("-")[0]) <= self.version
                ):
                    unreferenced.append(f"{self.root}/{name}/{part}")
        return unreferenced
