"""Shared readers for query input tables and commonly used derived DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators.cleaning import nullify_invalid_values, clean_labelled
from panelwise.plans.preparation import prepare
from panelwise.schema import KEY, MEASURES
from panelwise.sources.storage import checkpoint
from panelwise.sources.tables import read_table


def read_labelled_panels(
    spark: SparkSession, folder: str, table: str = "lab_panels"
) -> DataFrame:
    """Read and clean a table, keeping only panels that have a diagnosis."""
    return clean_labelled(read_table(spark, folder, table))


def measures(spark: SparkSession, folder: str, table: str = "lab_panels") -> DataFrame:
    """Return the key and cleaned measures of every panel in a table, labelled or not."""
    return nullify_invalid_values(read_table(spark, folder, table)).select(
        KEY, *MEASURES
    )


def load_prepared_study(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the study cohort and checkpoint it so later passes do not recompute it."""
    return checkpoint(prepare(read_table(spark, folder, "study_panels")))
