"""Exploratory analysis of raw panels and profiling of a prepared cohort."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.cleaning import clean_for_exploration
from panelwise.operators.columns import union_by_name
from panelwise.operators.profiling import class_histograms, correlation_matrix
from panelwise.operators.quality import preview
from panelwise.operators.quantiles import box_plots
from panelwise.schema import KEY
from panelwise.sources.storage import checkpoint, publish_if_absent

log = logging.getLogger(__name__)


def explore(panels: DataFrame, measure: str = "tb") -> DataFrame:
    """Compute gender counts and one measure's box plot statistics on a lightly cleaned copy.

    Logs the first and last rows of both the raw table and the copy.
    """
    head_and_tail = checkpoint(preview(panels))
    for name, df in {
        "raw table": head_and_tail,
        "working copy": clean_for_exploration(head_and_tail),
    }.items():
        log.info(
            "ends of the %s:\n%s", name, df.toArrow().to_pandas().to_string(index=False)
        )
    cleaned = clean_for_exploration(panels)
    gender_counts = cleaned.groupBy(F.col("gender").alias("item")).agg(
        F.count("*").alias("figure")
    )
    stat_columns = [
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ]
    box_stats = (
        box_plots(cleaned, [measure])
        .withColumn("n_outliers", F.col("n_low") + F.col("n_high"))
        .unpivot([], stat_columns, "item", "figure")
    )
    return _union_sections({"gender": gender_counts, measure: box_stats})


@dataclass(frozen=True)
class Profile:
    """Source tables for a correlation heat map, a gender chart and per-class histograms."""

    correlations: DataFrame
    genders: DataFrame
    histograms: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union the three tables in long format, with nulls in the columns a section lacks."""
        return _union_sections(
            {
                "correlation": self.correlations.selectExpr(
                    "column_a AS column_name", "column_b AS other_column", "r AS figure"
                ),
                "gender": self.genders.selectExpr(
                    "'gender' AS column_name", "gender AS bin", "label", "n AS figure"
                ),
                "histogram": self.histograms.selectExpr(
                    "column_name", "bin", "label", "n AS figure"
                ),
            }
        ).select("section", "column_name", "other_column", "bin", "label", "figure")


def write_profile(prepared: DataFrame, folder: str) -> Profile:
    """Write the three profile tables to `folder`, skipping any that already exist."""
    spark = prepared.sparkSession
    columns = prepared.drop(KEY).columns
    builders = {
        "correlations": lambda: correlation_matrix(prepared, columns),
        "genders": lambda: prepared.groupBy("gender", "label").agg(
            F.count("*").alias("n")
        ),
        "histograms": lambda: class_histograms(prepared, columns),
    }
    return Profile(
        **{
            name: publish_if_absent(spark, f"{folder}/{name}", build)
            for name, build in builders.items()
        }
    )


def _union_sections(tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        table.select(F.lit(name).alias("section"), "*")
        for name, table in tables.items()
    )
