"""Stored tables that support upserts by key, at a cost proportional to the changes rather than the table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ranking import get_latest_records
from courtside.sources.store import Draft, Snapshot

# The store version in which a row was last written.
WRITE_VERSION_COLUMN = "_written_in"
# Optional boolean column on a change record; true deletes the key.
TOMBSTONE_COLUMN = "_withdrawn"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key. Changes are appended as new folders.

    Conflicts are last-write-wins unless `precedence` is set. In that case the row with the highest values in those
    columns is kept regardless of write order, so writers do not need to read the existing rows.
    """

    name: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    def upsert(self, draft: Draft, changes: DataFrame) -> None:
        """Upsert `changes`, which must have one row per key."""
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False)
        )
        df = changes.withColumns(
            {
                TOMBSTONE_COLUMN: is_deleted,
                WRITE_VERSION_COLUMN: F.lit(draft.version).cast("bigint"),
            }
        )
        draft.append_batch(self.name, df, condense=self._winners)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.read_versioned(snapshot).drop(WRITE_VERSION_COLUMN)

    def read_versioned(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key, with the version that wrote it."""
        folders = snapshot.folders(self.name)
        df = snapshot.read(self.name, folders[:1])
        if len(folders) > 1 and self.precedence:
            df = self._winners(snapshot.read(self.name))
        elif len(folders) > 1:
            # The oldest folder holds the large base data; the anti join avoids shuffling it while changes are small.
            changes = self._winners(snapshot.read(self.name, folders[1:]))
            df = (
                df.join(changes, list(self.key), "left_anti")
                .unionByName(changes)
                .select(*df.columns)
            )
        return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, *self.precedence, WRITE_VERSION_COLUMN)
