"""Row-level feature engineering for panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import count_missing, safe_ratio
from panelwise.functions.names import named
from panelwise.operators.columns import available_columns, feature_columns
from panelwise.schema import LONG_TAILED


def add_ratios(panels: DataFrame) -> DataFrame:
    """Add the AST/ALT (De Ritis) and albumin/globulin ratios.

    Globulin is total protein minus albumin. A ratio is skipped, with a warning, if one of its
    input columns is missing.
    """
    ratios = {}
    if len(available_columns(panels, ["sgot", "sgpt"], "de_ritis_ratio")) == 2:
        ratios["de_ritis_ratio"] = safe_ratio(F.col("sgot"), F.col("sgpt"))
    if len(available_columns(panels, ["alb", "tp"], "ag_ratio_calculated")) == 2:
        ratios["ag_ratio_calculated"] = safe_ratio(
            F.col("alb"), F.col("tp") - F.col("alb")
        )
    return panels.withColumns(ratios)


def take_logs(panels: DataFrame, columns: Sequence[str] = LONG_TAILED) -> DataFrame:
    """Replace long-tailed columns with `ln(1 + x)`, skipping missing columns with a warning."""
    present = available_columns(panels, columns, "the log transform")
    return panels.withColumns({name: F.log1p(named(name)) for name in present})


def pack_features(panels: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace the feature columns with a `features` array and its null count, `n_missing`."""
    columns = columns or feature_columns(panels)
    features = F.array(*(named(name).cast("double") for name in columns))
    packed = panels.withColumns(
        {"features": features, "n_missing": count_missing(columns)}
    )
    return packed.drop(*columns)
