"""Merge-on-read tables, stored as a folder of numbered, immutable Parquet parts.

An upsert only adds a part, so its cost scales with the size of the change rather than the table,
and an interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.lookup import is_broadcastable
from panelwise.sources.storage import exists, list_names, publish

# Matches `part-N`, `snapshot-N` (parts 0 to N) and `snapshot-N-from-M` (parts M to N).
_PART_NAME_PATTERN = re.compile(r"(part|snapshot)-(\d+)(?:-from-(\d+))?")


@dataclass(frozen=True)
class MergeSpec:
    """Reduces rows to one per `key`, keeping the columns. Keys must be small and fixed-width."""

    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.reduce(df)

    def into(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert changes into a table that has one row per key.

        If the changed keys are small enough to broadcast, unchanged rows are not shuffled.
        """
        if not is_broadcastable(changes.count(), len(self.key)):
            return self(base.unionByName(changes))
        changed_keys = F.broadcast(
            changes.select(*(F.col(k).alias(f"_changed_{k}") for k in self.key))
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _changed_{name}" for name in self.key)
        )
        merged = self(
            base.join(changed_keys, join_condition, "left_semi").unionByName(changes)
        )
        return base.join(changed_keys, join_condition, "left_anti").unionByName(merged)


@dataclass(frozen=True)
class PartTable:
    """A table of parts numbered from 0.

    With `merge`, each part holds one row per key. Without it, the table is append-only.
    """

    spark: SparkSession
    folder: str
    merge: MergeSpec | None = None

    def has(self, part_number: int) -> bool:
        """Return whether a part has been published, in constant time regardless of part count."""
        return exists(self.spark, self._path("part", part_number))

    def next_number(self) -> int:
        """Return the number following that of the last published part."""
        return max(self._widest(), default=-1) + 1

    def add(self, part_number: int, df: DataFrame) -> None:
        """Publish a DataFrame as a part. Does nothing if that part has already been published."""
        if not self.has(part_number):
            publish(df, self._path("part", part_number))

    def read(self, first: int = 0) -> DataFrame:
        """Read the current table, using only the parts numbered `first` or higher."""
        part_ranges, paths = self._widest(first), []
        last = max(part_ranges, default=-1)
        while last >= first:
            start, name = part_ranges[last]
            paths.append(f"{self.folder}/{name}")
            last = start - 1
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        *delta_paths, base_path = paths
        if self.merge and delta_paths:
            return self.merge.into(
                self.spark.read.parquet(base_path),
                self.spark.read.parquet(*delta_paths),
            )
        return self.spark.read.parquet(*paths)

    def compact(self, first: int = 0) -> None:
        """Compact the parts from `first` onward into one snapshot, which later reads use instead.

        The original parts are not deleted; retention is left to the folder's owner.
        """
        path = self._path("snapshot", self.next_number() - 1) + (
            f"-from-{first}" if first else ""
        )
        if not exists(self.spark, path):
            publish(self.read(first), path)

    def _path(self, kind: str, part_number: int) -> str:
        return f"{self.folder}/{kind}-{part_number:09d}"

    def _widest(self, first: int = 0) -> dict[int, tuple[int, str]]:
        """Map each part number to the `(start, name)` of the widest stored range ending there.

        Ranges that start before `first` are ignored.
        """
        part_ranges = []
        for match in filter(
            None, map(_PART_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder))
        ):
            kind, last, start = match.groups("0")
            part_ranges.append(
                (int(last if kind == "part" else start), match[0], int(last))
            )
        return {
            last: (begin, name)
            for begin, name, last in sorted(part_ranges, reverse=True)
            if begin >= first
        }


def latest_per_key(
    key_columns: Sequence[str], version_columns: Sequence[str], **aggregations: str
) -> MergeSpec:
    """Build a merge that keeps each key's entire highest-version row, regardless of arrival order.

    Columns in `aggregations`, such as `n="sum"`, are instead aggregated over all versions.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in df.columns
            if name not in (*key_columns, *version_columns, *aggregations)
        ]
        merged = df.groupBy(*key_columns).agg(
            F.max(F.struct(*version_columns, *value_columns)).alias("_latest"),
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in aggregations.items()
            ),
        )
        return merged.select("*", "_latest.*").select(*df.columns)

    return MergeSpec(key_columns, merge_versions)
