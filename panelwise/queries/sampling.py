"""Queries that split panels for validation and balance their classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.cells import round_to
from panelwise.operators import balancing, splitting
from panelwise.operators.neighbours import APPROXIMATE
from panelwise.queries.inputs import read_labelled_panels, load_prepared_study
from panelwise.schema import FEATURES, INPUTS, KEY
from panelwise.sources.storage import publish, new_scratch_path


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign labelled panels to an exact 75/25 train/holdout split."""
    return splitting.with_holdout_side(
        read_labelled_panels(spark, folder).select(KEY, "label")
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled panels to ten shuffled, stratified folds of equal size."""
    return splitting.with_stratified_fold(
        read_labelled_panels(spark, folder).select(KEY, "label")
    )


def ordered_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled panels to three stratified, unshuffled folds, as used by grid search."""
    return splitting.with_ordered_fold(
        read_labelled_panels(spark, folder).select(KEY, "label")
    )


def nested_fold_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study patient's outer and inner fold assignments for nested cross-validation."""
    folds = splitting.nested_folds(
        read_labelled_panels(spark, folder, "study_panels").select(KEY, "label")
    )
    return folds.select("outer_fold", KEY, "label", "side", "inner_fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each labelled panel so that both classes have the same total weight."""
    panels = read_labelled_panels(spark, folder)
    weight = balancing.class_weight(balancing.ClassSizes.of(panels).positive_weight)
    return panels.select(KEY, "label", weight.alias("weight"))


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority row in the prepared study."""
    neighbours = balancing.minority_neighbours(
        load_prepared_study(spark, folder), FEATURES
    )
    return neighbours.withColumn("distance", round_to(F.col("distance"), 9))


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SMOTE-balanced study and return the synthetic rows with their provenance."""
    prepared = load_prepared_study(spark, folder)
    output_path = new_scratch_path(spark, "oversampled")
    synthetic = publish(
        balancing.synthetic_rows(prepared, FEATURES), f"{output_path}/synthetic"
    )
    publish(balancing.with_synthetic(prepared, synthetic), f"{output_path}/balanced")
    return synthetic


def approx_smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate SMOTE rows for complete-case routine panels, using approximate neighbours."""
    complete_cases = read_labelled_panels(spark, folder).dropna(subset=INPUTS)
    return balancing.synthetic_rows(complete_cases, INPUTS, reach=APPROXIMATE)
