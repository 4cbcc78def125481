"""The distance metric for neighbour searches, and conversion of rows to points."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import quoted
from panelwise.operators.boxes import LABELS


@dataclass(frozen=True)
class DistanceMetric:
    """Squared Euclidean distance that ignores missing values.

    Sums the squared differences over the `coordinates` present in both rows or, if `averaged`,
    takes their mean, which requires at least one. Only rows in the same `by` group are compared.

    With `by_bulk`, a few outliers do not cause a split on an otherwise narrow coordinate. This
    affects the cost of an exact search and the results of an approximate one.
    """

    coordinates: Sequence[str]
    averaged: bool
    by: Sequence[str] = ()
    by_bulk: bool = False

    @property
    def axes(self) -> list[str]:
        """The column names of a point: its group hashes, followed by its coordinates."""
        return [f"_axis_{i}" for i in range(LABELS + len(self.coordinates))]

    def place(self, df: DataFrame, view_sql: str, *extra_cols: Column) -> DataFrame:
        """Select `extra_cols`, the axes, and `_view`, a bitmask of the masked coordinates."""
        group_sql = "".join(
            f"isnull({name}), {name}, " for name in map(quoted, self.by)
        )
        # Two 52-bit hashes, each exact as a double, encode the view and a group key of any type.
        hashes = [
            f"shiftright(xxhash64({seed}, {group_sql}_view), 12)"
            for seed in range(LABELS)
        ]
        values = [f"double({quoted(name)})" for name in self.coordinates]
        axes = (
            F.expr(f"{value} AS {axis}")
            for value, axis in zip(hashes + values, self.axes)
        )
        return df.withColumn("_view", F.expr(view_sql)).select(
            *extra_cols, "_view", *axes
        )

    def fingerprints(self) -> list[str]:
        """Build SQL for two hashes (128 bits in total) shared by points identical in their view."""
        masked_sql = ", ".join(
            f"nvl({axis} * (1 - bit_get(_view, {min(bit, 63)})), double('NaN'))"
            for bit, axis in enumerate(self.axes[LABELS:])
        )
        return [
            f"xxhash64({group_hash}, {masked_sql})" for group_hash in self.axes[:LABELS]
        ]

    def values(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the axes as one row of doubles per record, with NaN for null."""
        columns = [batch[axis].to_numpy(zero_copy_only=False) for axis in self.axes]
        return np.column_stack(columns).astype(float, copy=False)

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return `values` with masked coordinates set to zero, preserving NaN."""
        points = self.values(batch)
        mask = (
            batch["_view"].to_numpy()[:, None] >> np.arange(len(self.coordinates)) & 1
        )
        points[:, LABELS:] *= 1 - mask
        return points
