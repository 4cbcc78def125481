"""Preprocessing pipeline that turns raw panels into the model-ready table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelwise.functions.names import quoted
from panelwise.operators.cleaning import clean_inputs, clean_labelled
from panelwise.operators.columns import feature_columns, measure_columns
from panelwise.operators.features import add_ratios, take_logs
from panelwise.operators.imputation import MAX_LEVELS, FoldImputer, Imputer
from panelwise.operators.scaling import RobustScaler, UpperCaps, scale_features
from panelwise.operators.splitting import OUTER_FOLDS
from panelwise.plans.ingest import log_dropped
from panelwise.schema import KEY, LAB_VALUES, MEASURES, NON_FEATURE_COLUMNS
from panelwise.sources.storage import checkpoint, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Options:
    """Optional stages: outlier clipping, log transform of skewed columns, and robust scaling."""

    clip: bool = False
    logs: bool = False
    scale: bool = False


DEFAULT_OPTIONS = Options()


def prepare(
    panels: DataFrame, options: Options = DEFAULT_OPTIONS, key: str = KEY
) -> DataFrame:
    """Clean, drop unlabelled panels, fill every gap from the table itself and add the ratios.

    Further numeric columns, of any number and name, are treated like the laboratory values.
    Clipping comes before filling, so donors give capped values. Logs and scaling come after the
    ratios, which keep their clinical meaning only on the original scale.
    """
    cleaned = select_model_columns(clean_labelled(panels, key), key)
    if options.clip:
        cleaned = _clip(cleaned, key)
    imputer = build_cohort_imputer(cleaned, key=key)
    n_numeric = len(imputer.numeric_columns())
    n_categorical = len(feature_columns(cleaned, key)) - n_numeric
    log.info("filling %d numeric and %d categorical columns", n_numeric, n_categorical)
    imputed = imputer.transform(cleaned, [key])
    return rescale(select_model_columns(add_ratios(imputed), key), options, key)


def rescale(prepared: DataFrame, options: Options, key: str = KEY) -> DataFrame:
    """Apply the optional log transform and robust scaling, once the ratios have been added."""
    if options.logs:
        prepared = take_logs(prepared)
    return scale_features(checkpoint(prepared), key) if options.scale else prepared


def write_prepared(
    panels: DataFrame, path: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the prepared panels as a new table, and log how many were dropped."""
    prepared = publish(prepare(panels, options), path)
    log_dropped(panels, prepared)
    return prepared


def select_model_columns(panels: DataFrame, key: str = KEY) -> DataFrame:
    """Select the key, features and label, and warn about columns that cannot be features."""
    model_columns = [key, *feature_columns(panels, key), "label"]
    if non_numeric := [
        name
        for name in panels.columns
        if name not in (*model_columns, *NON_FEATURE_COLUMNS)
    ]:
        log.warning(
            "leaving out the columns that are not numeric: %s", ", ".join(non_numeric)
        )
    return panels.select(*map(quoted, model_columns))


def build_cohort_imputer(
    cleaned: DataFrame, by: Sequence[str] = (), key: str = KEY
) -> Imputer:
    """Build an imputer that infers from donor values which measures are categorical or numeric."""
    measures = measure_columns(cleaned.drop(*by), key)
    return Imputer(cleaned, measures, ["gender"], by=by, max_levels=MAX_LEVELS, key=key)


def build_scoring_imputer(cleaned_study: DataFrame, lasting: bool = False) -> Imputer:
    """Build an imputer for patients outside the study, treating every measure as numeric."""
    return Imputer(
        cleaned_study, measure_columns(cleaned_study), ["gender"], lasting=lasting
    )


def prepare_for_scoring(
    panels: DataFrame, imputer: Imputer, key: str = KEY
) -> DataFrame:
    """Prepare raw panels for scoring. Each output row depends only on its panel and the study."""
    return add_ratios(imputer.transform(clean_inputs(panels, key), [key]))


def scale_with_study_stats(cleaned: DataFrame, cleaned_study: DataFrame) -> DataFrame:
    """Clip, log-transform and scale the measures using only statistics fitted on the study."""
    caps = UpperCaps.fit(cleaned_study)
    scaler = RobustScaler.fit(take_logs(caps.transform(cleaned_study)), MEASURES)
    return scaler.transform(take_logs(caps.transform(cleaned)))


def compute_fold_imputations(
    panels_with_folds: DataFrame, n_folds: int = OUTER_FOLDS
) -> DataFrame:
    """Impute every missing measure for each `fold`, using only that fold's training split."""
    imputer = FoldImputer(
        checkpoint(panels_with_folds.select(KEY, "fold", *MEASURES)), MEASURES, n_folds
    )
    return imputer.fill_cells(imputer.sides, ["fold", KEY, "side"])


def _clip(cleaned: DataFrame, key: str) -> DataFrame:
    extra_measures = [
        name for name in measure_columns(cleaned, key) if name not in MEASURES
    ]
    caps = UpperCaps.fit(cleaned, [*LAB_VALUES, *extra_measures])
    for name, n_clipped in caps.count_clipped(cleaned).items():
        log.info("capping %s at %g clips %d values", name, caps.caps[name], n_clipped)
    return caps.transform(cleaned)
