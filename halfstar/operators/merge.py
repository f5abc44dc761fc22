"""Deduplication by key and upserts into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from halfstar.operators.joins import fits_broadcast, lookup
from halfstar.sources.outputs import Output, Snapshot, read_from_snapshots

_FULL = "full"
_CHANGES = "changes"


def newest_rows(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], **merged: Column
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, with nulls sorting lowest.

    Columns named in ``merged`` are instead aggregated over all rows of the key. Uses an
    aggregation rather than a window so that hot keys are reduced before the shuffle.
    """
    return _deduplicate_by_key(F.max, rows, keys, version, merged)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by the ``version`` columns."""
    return _deduplicate_by_key(F.min, rows, keys, version, {})


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    merged: dict[str, Column],
) -> DataFrame:
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *version, *merged)
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*version, *payload_cols)).alias("_winner"),
        *(expr.alias(name) for name, expr in merged.items()),
    )
    return deduplicated.select("*", "_winner.*").select(rows.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus later changes.

    Each merge writes only the incoming rows. The table is compacted every ``compact_after`` merges.

    ``resolve`` deduplicates rows to one per key. Its result must not depend on row order, on
    duplicates, or on whether some rows were already resolved. This makes merges idempotent and
    safe to apply out of order. Keys must not be null.
    """

    output: Output
    name: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def exists(self) -> bool:
        return self.output.latest(self.name) is not None

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, creating the table if it does not exist."""
        base, changes = self._parts()
        tag = _FULL if base is None else _CHANGES
        self.output.publish(self.name, {"rows": self.resolve(rows)}, tag)
        if len(changes) + 1 >= self.compact_after:
            self.compact()

    def compact(self) -> DataFrame:
        """Compact pending changes into a full snapshot and return its rows."""
        base, changes = self._parts()
        if changes or base is None:
            base = self.output.publish(self.name, {"rows": self.read()}, _FULL)
        return base["rows"]

    def read(self) -> DataFrame:
        """Return the current rows, resolving only the changed keys if they can be broadcast."""
        base, changes = self._parts()
        if base is None:
            raise FileNotFoundError(
                f"Nothing has been merged into {self.output.path}/{self.name}"
            )
        base_rows = base["rows"]
        if not changes:
            return base_rows
        changed_rows = read_from_snapshots(changes, "rows")
        changed_keys = changed_rows.select(*self.keys)
        n_changed = changed_rows.count()
        if not fits_broadcast(changed_keys, n_changed):
            # Resolving all keys shuffles the base rows once; the anti and semi joins do it twice.
            return self.resolve(base_rows.unionByName(changed_rows))
        unchanged = lookup(
            base_rows, changed_keys, self.keys, "left_anti", max_rows=n_changed
        )
        matched = lookup(
            base_rows, changed_keys, self.keys, "left_semi", max_rows=n_changed
        )
        return unchanged.unionByName(self.resolve(matched.unionByName(changed_rows)))

    def _parts(self) -> tuple[Snapshot | None, list[Snapshot]]:
        changes = []
        for snapshot in self.output.snapshots(self.name):
            if snapshot.tag == _FULL:
                return snapshot, changes
            changes.append(snapshot)
        return None, changes
