"""Queries that clean the routine panels, apply corrections and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.cells import within
from panelwise.operators import quality
from panelwise.operators.cleaning import clean_for_exploration
from panelwise.plans.corrections import PanelStore
from panelwise.plans.ingest import write_cleaned
from panelwise.queries.inputs import read_labelled_panels
from panelwise.schema import INPUTS, KEY, MEASURES
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_table


def clean_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled panels with label and gender recoded and invalid values set to null."""
    panels = read_table(spark, folder, "lab_panels").drop("drawn_at")
    return write_cleaned(panels, new_scratch_path(spark, "cleaned"))


def preview_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last five raw panels and the row count, with non-finite values nulled."""
    head_and_tail = quality.preview(
        read_table(spark, folder, "lab_panels").select(KEY, *INPUTS, "selector")
    )
    return head_and_tail.withColumns({name: within(F.col(name)) for name in MEASURES})


def explore_working_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lightly cleaned copy that keeps unmapped genders, high ages and raw diagnoses."""
    return clean_for_exploration(read_table(spark, folder, "lab_panels")).select(
        KEY, *INPUTS, "selector"
    )


def unlabelled_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, dropped and remaining panels when unlabelled ones are filtered out."""
    return quality.label_audit(read_table(spark, folder, "lab_panels"))


def missing_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each column's missing values by cause."""
    return quality.missing_by_cause(read_table(spark, folder, "lab_panels"))


def gap_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each combination of columns is missing, by class."""
    return quality.missing_patterns(read_labelled_panels(spark, folder))


def site_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the panels that cleaning would drop and the values needing imputation, per site."""
    panels, sites = (
        read_table(spark, folder, name) for name in ("lab_panels", "lab_sites")
    )
    return quality.site_quality(panels, sites)


def merge_panel_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned panels, upsert the feed's new and corrected ones, and read the store."""
    store = PanelStore(spark, new_scratch_path(spark, "store"))
    store.create(read_table(spark, folder, "lab_panels"))
    store.upsert(read_table(spark, folder, "panel_feed"))
    return store.read()
