"""Queries that derive, clip and scale features, and build model-ready tables."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import quality
from panelwise.operators.features import add_ratios, pack_features, take_logs
from panelwise.operators.quantiles import upper_tails
from panelwise.operators.scaling import CLIP_LEVEL, UpperCaps, scale_features
from panelwise.plans import preparation
from panelwise.queries.inputs import read_labelled_panels, measures
from panelwise.schema import FEATURES, KEY, LAB_VALUES, MEASURES, RATIOS
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_table


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each panel's AST/ALT and albumin/globulin ratios, avoiding division by zero."""
    return add_ratios(measures(spark, folder)).select(KEY, *RATIOS)


def log_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measures with the five long-tailed columns log-transformed."""
    return take_logs(measures(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each labelled panel's twelve features into an array, preserving nulls."""
    assembled = pack_features(add_ratios(read_labelled_panels(spark, folder)))
    return assembled.select(KEY, "features", "n_missing", "label")


def clip_upper_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measures with each laboratory column clipped at its 99.5th percentile."""
    panels = read_labelled_panels(spark, folder).select(KEY, *MEASURES)
    return UpperCaps.fit(panels).transform(panels)


def clip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each laboratory column's cap and the number of values that would be clipped."""
    tail_stats = upper_tails(
        read_labelled_panels(spark, folder), LAB_VALUES, CLIP_LEVEL
    )
    return tail_stats.withColumnRenamed("n_above", "n_clipped")


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre each measure on its median and divide by its interquartile range."""
    return scale_features(read_labelled_panels(spark, folder)).select(
        KEY, *MEASURES, "gender", "label"
    )


def scale_screening_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Clip, log-transform and scale screening measures using statistics fitted on the study."""
    screening = measures(spark, folder, "screening_panels")
    return preparation.scale_with_study_stats(
        screening, read_labelled_panels(spark, folder, "study_panels")
    )


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model-ready study cohort: cleaned, labelled and imputed, with both ratios."""
    study = read_table(spark, folder, "study_panels")
    return preparation.write_prepared(study, new_scratch_path(spark, "prepared"))


def prepare_features_all_options(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model-ready study cohort with clipping, log transforms and scaling enabled."""
    study = read_table(spark, folder, "study_panels")
    options = preparation.Options(clip=True, logs=True, scale=True)
    return preparation.write_prepared(
        study, new_scratch_path(spark, "prepared"), options
    )


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per feature in the prepared study, which should have none."""
    prepared = preparation.prepare(read_table(spark, folder, "study_panels"))
    return quality.null_counts(prepared, FEATURES)


def prepare_screening_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for screening panels, imputing missing values from the study only."""
    imputer = preparation.build_scoring_imputer(
        read_labelled_panels(spark, folder, "study_panels")
    )
    screening = read_table(spark, folder, "screening_panels")
    return preparation.prepare_for_scoring(screening, imputer).select(KEY, *FEATURES)
