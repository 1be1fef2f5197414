"""Inserts, upserts and deletes on plain Parquet, for deployments without a transactional table format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.operators.relational import semi_join
from patronmap.sources.files import list_committed_folders, write_committed_folder
from patronmap.workspace import materialise

# Tiered compaction: every 16th write merges the previous 15 versions, every 256th the previous 255, and so on.
FOLDERS_PER_MERGE = 16

# A batch's keys are binned into KEY_CELLS buckets, then merged into at most KEY_RANGES range predicates.
KEY_CELLS = 1024
KEY_RANGES = 64


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, versioned from 0. Each folder stores the changes for a range of versions.

    Readers see only committed versions, and rewriting a version replaces it, so replaying a batch after
    a failure is idempotent. Folders that have been compacted into a later one can be expired.

    Each folder is range-partitioned and sorted by key, so Parquet statistics enable data skipping.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folders())

    def upsert(self, rows: DataFrame, version: int, delete_if: str = "false") -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `delete_if` delete their key instead."""
        changes = rows.selectExpr(
            "*", f"{version}L AS version", f"{delete_if} AS is_deleted"
        )
        version_span = 1
        while (version + 1) % (version_span * FOLDERS_PER_MERGE) == 0:
            version_span *= FOLDERS_PER_MERGE
        first_version = version + 1 - version_span
        if folders_to_compact := self._folders(before=version, since=first_version):
            changes = self._latest(
                self.spark.read.parquet(*folders_to_compact).unionByName(changes)
            )
        sorted_changes = changes.repartitionByRange(*self.key).sortWithinPartitions(
            *self.key
        )
        write_committed_folder(
            sorted_changes, f"{self.path}/{version:012d}-from-{first_version}"
        )

    def insert_new(self, rows: DataFrame, version: int) -> DataFrame:
        """Deduplicate, insert and return the rows with new keys. Rows sharing a key must be identical.

        Each task deduplicates locally before the shuffle, so heavily duplicated keys do not cause skew.
        """
        new_rows = materialise(rows.distinct())
        existing_rows = self.read(before=version, keys_of=new_rows)
        if existing_rows is not None:
            new_rows = materialise(
                new_rows.join(existing_rows, list(self.key), "left_anti").select(
                    new_rows.columns
                )
            )
        self.upsert(new_rows, version)
        return new_rows

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the latest snapshot, or the one preceding version `before`; None if there is no such snapshot.

        `keys_of` restricts the result to the keys of a materialised DataFrame. Files, row groups and pages
        outside its key ranges are skipped, and the remaining rows are filtered before any shuffle.
        """
        folders = self._folders(before)
        if not folders:
            return None
        changes = self.spark.read.parquet(*folders)
        if keys_of is not None:
            in_range = changes.filter(_build_key_range_filter(keys_of, self.key[0]))
            changes = semi_join(in_range, keys_of.select(*self.key))
        current = self._latest(changes) if len(folders) > 1 else changes
        return current.filter("NOT is_deleted").drop("version", "is_deleted")

    def _latest(self, changes: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC) AS age"
        return changes.selectExpr("*", row_number_expr).filter("age = 1").drop("age")

    def _folders(self, before: int | None = None, since: int = 0) -> list[str]:
        """Return the minimal set of committed folders covering the version range [`since`, `before`)."""
        folders = []
        for name in reversed(list_committed_folders(self.spark, self.path)):
            last_version, first_version = map(int, name.split("-from-"))
            if since <= last_version and (before is None or last_version < before):
                folders.append(f"{self.path}/{name}")
                before = first_version
        return folders


def _build_key_range_filter(keys: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate from a few ranges that cover all keys and exclude the largest gaps."""
    key = F.col(name)
    min_key, max_key = keys.select(F.min(key), F.max(key)).first()
    if not isinstance(min_key, int):
        return key.between(min_key, max_key)
    bucket = F.expr(f"{name} DIV {(max_key - min_key) // KEY_CELLS + 1}")
    lows, highs = zip(
        *sorted(
            row[1:]
            for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
    )
    gaps = {
        index: low - high
        for index, (low, high) in enumerate(zip(lows[1:], highs), 1)
        if low > high + 1
    }
    starts = [0, *sorted(sorted(gaps, key=gaps.get, reverse=True)[: KEY_RANGES - 1])]
    predicates = (
        f"{name} BETWEEN {lows[start]} AND {highs[stop - 1]}"
        for start, stop in zip(starts, [*starts[1:], 0])
    )
    return F.expr(" OR ".join(predicates))
