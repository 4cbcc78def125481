"""Queries on the CSV exports in `panel_lines`."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.plans.ingest import load_lines
from panelwise.schema import CSV_HEADERS
from panelwise.sources.exports import check_headers, infer_types
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_table


def load_panel_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a typed table and return every data line, accepted or rejected."""
    lines = read_table(spark, folder, "panel_lines")
    loaded = load_lines(lines, new_scratch_path(spark, "load"))
    return loaded.select("line_id", "file_id", "status", *CSV_HEADERS)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types, showing which columns contain non-numeric text."""
    return infer_types(read_table(spark, folder, "panel_lines"))


def check_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check each file's header and report which stages would run, skip columns or fail."""
    return check_headers(read_table(spark, folder, "panel_lines"))
