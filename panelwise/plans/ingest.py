"""Panel ingestion: load CSV exports and write the cleaned table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators.cleaning import clean_labelled
from panelwise.sources.exports import UNQUOTED, Dialect, parse_lines, read_lines
from panelwise.sources.storage import claim_folder, exists, publish

log = logging.getLogger(__name__)


def load_files(
    spark: SparkSession, path: str, folder: str, dialect: Dialect = UNQUOTED
) -> DataFrame:
    """Run `load_lines` on a CSV file or a folder of CSV files. Raises if the path is missing."""
    return load_lines(read_lines(spark, path), folder, dialect)


def load_lines(lines: DataFrame, folder: str, dialect: Dialect = UNQUOTED) -> DataFrame:
    """Parse the data lines in one pass into `folder/lines`, partitioned by `status`.

    `status=ok` holds the typed rows, keyed by `line_id`. The other partitions quarantine rejected
    lines with their raw text. The load is idempotent: reruns never duplicate a line.
    """
    spark = lines.sparkSession
    path = f"{folder}/lines"
    claim_folder(folder, lines, f"load {dialect}")
    parsed = parse_lines(lines, dialect)
    if exists(spark, path):
        return spark.read.schema(parsed.schema).parquet(path)
    return publish(parsed, path, partition_by=["status"])


def write_cleaned(panels: DataFrame, path: str) -> DataFrame:
    """Write the cleaned, labelled panels as a new table, and log how many were dropped."""
    cleaned = publish(clean_labelled(panels), path)
    log_dropped(panels, cleaned)
    return cleaned


def log_dropped(raw: DataFrame, labelled: DataFrame) -> None:
    """Log how many unlabelled panels were dropped."""
    n_raw, n_labelled = raw.count(), labelled.count()
    log.info("removed %d unlabelled panels; %d remain", n_raw - n_labelled, n_labelled)
