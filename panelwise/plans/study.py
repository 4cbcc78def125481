"""End-to-end study pipeline, from raw CSV files to cross-validated metrics.

Output folder layout:

    load/lines                   typed rows and rejected lines, partitioned by status
    label_audit                  counts of rows dropped for a missing or invalid label
    prepared                     the model-ready table
    profile/                     correlations, genders, histograms
    evaluation/                  fold_report, summary, importances, ranking

Rerunning with the same folder skips completed tables and folds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.quality import label_audit
from panelwise.plans.ingest import load_lines
from panelwise.plans.nested import FULL_PROTOCOL, Protocol, weighted_nested_cv
from panelwise.plans.preparation import prepare
from panelwise.plans.profiles import write_profile
from panelwise.schema import KEY
from panelwise.sources.exports import UNQUOTED, Dialect, read_lines
from panelwise.sources.storage import publish_if_absent


def run_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    protocol: Protocol = FULL_PROTOCOL,
    dialect: Dialect = UNQUOTED,
) -> DataFrame:
    """Run or resume the study on a folder of CSV files. `protocol` holds the grid and the seed."""
    return run_study_on_lines(
        read_lines(spark, input_folder), output_folder, protocol, dialect
    )


def run_study_on_lines(
    lines: DataFrame,
    folder: str,
    protocol: Protocol = FULL_PROTOCOL,
    dialect: Dialect = UNQUOTED,
) -> DataFrame:
    """Return each metric's mean and standard deviation across folds, with the cohort size."""
    spark = lines.sparkSession
    valid_lines = load_lines(lines, f"{folder}/load", dialect).filter(
        F.col("status") == "ok"
    )
    panels = valid_lines.drop("status", "line").withColumnRenamed("line_id", KEY)
    audit = publish_if_absent(
        spark, f"{folder}/label_audit", lambda: label_audit(panels)
    ).first()
    prepared = publish_if_absent(spark, f"{folder}/prepared", lambda: prepare(panels))
    write_profile(prepared, f"{folder}/profile")
    return weighted_nested_cv(
        prepared, f"{folder}/evaluation", protocol
    ).summary.select(
        "metric",
        "mean",
        "std",
        "n_folds",
        F.lit(audit.n_after).cast("long").alias("n_rows"),
        F.lit(audit.n_label_1).cast("long").alias("n_positive"),
    )
