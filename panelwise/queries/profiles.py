"""Queries that describe distributions and relationships in the panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import profiling, quantiles
from panelwise.operators.cleaning import nullify_invalid_values
from panelwise.operators.scaling import CLIP_LEVEL
from panelwise.plans.profiles import explore, write_profile
from panelwise.queries.inputs import read_labelled_panels, measures, load_prepared_study
from panelwise.schema import INPUTS, KEY, MEASURES
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_table


def explore_raw_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return gender counts and total bilirubin box plot statistics; log head and tail rows."""
    return explore(read_table(spark, folder, "lab_panels"))


def profile_prepared_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared study's correlations, gender counts and histograms; return their union."""
    profile = write_profile(
        load_prepared_study(spark, folder), new_scratch_path(spark, "profile")
    )
    return profile.as_one_table()


def class_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class histograms of every column, using 30 equal-width bins."""
    return profiling.class_histograms(
        read_labelled_panels(spark, folder), [*INPUTS, "label"]
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between all inputs and the label, before imputation."""
    return profiling.correlation_matrix(
        read_labelled_panels(spark, folder), [*INPUTS, "label"]
    )


def gender_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by gender and class, after imputing missing genders."""
    return profiling.category_by_class(read_labelled_panels(spark, folder), "gender")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics per measure: quartiles, whiskers and outlier counts."""
    return quantiles.box_plots(measures(spark, folder), MEASURES)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every measurement that is an outlier under the 1.5 * IQR rule."""
    return quantiles.find_outliers(measures(spark, folder), MEASURES, KEY)


def site_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box plot statistics per measure and site, for comparing laboratories."""
    panels = nullify_invalid_values(read_table(spark, folder, "lab_panels"))
    return quantiles.box_plots(panels, MEASURES, by=["site_id"])


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles for scaling and the caps for clipping in a single scan."""
    probabilities = [*quantiles.QUARTILES.values(), CLIP_LEVEL]
    estimates = quantiles.sketched_quantiles(
        read_labelled_panels(spark, folder), MEASURES, probabilities
    )
    permille = F.round(1000 * F.col("level")).cast("int").alias("permille")
    return estimates.select("column_name", permille, "n", "estimate")
