"""Clipping and robust scaling, fitted on one DataFrame and applicable to any other.

The fitted state is one or two numbers per column, so each transform is a simple projection.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import round_to
from panelwise.functions.names import named
from panelwise.operators.columns import available_columns, feature_columns
from panelwise.operators.quantiles import QUARTILES, exact_quantiles
from panelwise.schema import KEY, LAB_VALUES

log = logging.getLogger(__name__)

CLIP_LEVEL = 0.995


@dataclass(frozen=True)
class UpperCaps:
    """Upper clipping thresholds for the columns that had non-missing values during fitting."""

    caps: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = LAB_VALUES,
        level: float = CLIP_LEVEL,
    ) -> Self:
        """Compute each column's exact quantile, skipping absent columns with a warning."""
        available_cols = available_columns(df, columns, "clipping")
        rows = (
            exact_quantiles(df, available_cols, {"cap": level}).collect()
            if available_cols
            else []
        )
        return cls({row.column_name: row.cap for row in rows})

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip each column to its cap, preserving missing values."""
        return df.withColumns(
            {
                name: F.when(named(name) > cap, cap).otherwise(named(name))
                for name, cap in self.caps.items()
            }
        )

    def count_clipped(self, df: DataFrame) -> dict[str, int]:
        """Count the values that `transform` would clip in each column."""
        counts = [
            F.count_if(named(name) > cap).alias(name) for name, cap in self.caps.items()
        ]
        return df.agg(*counts).first().asDict() if counts else {}


@dataclass(frozen=True)
class RobustScaler:
    """A scaler using each column's median and interquartile range (`None` if it has no values).

    MLlib's scaler of the same name neither interpolates nor computes exact quartiles.
    """

    statistics: Mapping[str, tuple[float, float] | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute exact quartiles. An IQR of 0 becomes 1, so a constant column scales to zeros."""
        rows = exact_quantiles(df, columns, QUARTILES).collect() if columns else []
        stats = {
            row.column_name: (row.median, (row.q3 - row.q1) or 1.0) for row in rows
        }
        return cls({name: stats.get(name) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with `(x - median) / IQR`, rounded to nine decimals."""
        scaled = {}
        for name, stats in self.statistics.items():
            median, iqr = stats or (None, 1.0)
            scaled[name] = round_to((named(name) - F.lit(median)) / iqr, 9)
        return df.withColumns(scaled)


def scale_features(panels: DataFrame, key: str = KEY) -> DataFrame:
    """Fit and apply a robust scaler to a labelled DataFrame's measures and ratios.

    Gender and the label are not scaled. Input without a label is not training data and must not
    be scaled by its own statistics, so an error is logged and it is returned unchanged.
    """
    if "label" not in panels.columns:
        log.error("scaling needs a label column; the table is left unscaled")
        return panels
    columns = [name for name in feature_columns(panels, key) if name != "gender"]
    return RobustScaler.fit(panels, columns).transform(panels)
