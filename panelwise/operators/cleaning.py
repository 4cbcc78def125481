"""Cleaning of raw panels: categorical encoding and replacement of invalid values with null.

Every operation is a projection or a filter, so it runs in the same stage as the scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import MAX_DOUBLE, encode, replace_text, within
from panelwise.functions.names import named
from panelwise.operators.columns import measure_columns, require_columns
from panelwise.schema import GENDER_CODES, KEY, LABEL_CODES, MAX_AGE, REQUIRED_COLUMNS


def recode_label(
    panels: DataFrame, codes: Mapping[int, int] = LABEL_CODES
) -> DataFrame:
    """Replace `selector` with the binary `label`, which is null for an unknown diagnosis."""
    require_columns(panels, ["selector"], "recoding the label")
    return panels.withColumn("label", encode(F.col("selector"), codes)).drop("selector")


def drop_unlabelled(
    panels: DataFrame, codes: Mapping[int, int] = LABEL_CODES
) -> DataFrame:
    """Keep raw panels with a known diagnosis, using a filter that supports predicate pushdown."""
    require_columns(panels, ["selector"], "dropping unlabelled panels")
    return panels.filter(F.col("selector").isin(*codes))


def encode_gender(
    panels: DataFrame, codes: Mapping[str, int] = GENDER_CODES
) -> DataFrame:
    """Replace `gender` with its numeric code. Unrecognised values become null."""
    return panels.withColumn("gender", encode(F.col("gender"), codes))


def nullify_invalid_values(
    panels: DataFrame, max_age: float = MAX_AGE, key: str = KEY
) -> DataFrame:
    """Set negative or non-finite measures and ages above `max_age` to null, keeping all rows."""
    return panels.withColumns(
        {
            name: within(named(name), 0, max_age if name == "age" else MAX_DOUBLE)
            for name in measure_columns(panels, key)
        }
    )


def clean_inputs(panels: DataFrame, key: str = KEY) -> DataFrame:
    """Encode gender and nullify invalid measures in labelled or unlabelled panels."""
    require_columns(panels, ["age", "gender"], "cleaning")
    return nullify_invalid_values(encode_gender(panels), key=key)


def clean_all(panels: DataFrame, key: str = KEY) -> DataFrame:
    """Clean the inputs and recode the label, keeping unlabelled panels."""
    require_columns(panels, REQUIRED_COLUMNS, "cleaning")
    return recode_label(clean_inputs(panels, key))


def clean_labelled(panels: DataFrame, key: str = KEY) -> DataFrame:
    """Clean the inputs and recode the label, dropping unlabelled panels."""
    return clean_all(drop_unlabelled(panels), key)


def clean_for_exploration(panels: DataFrame) -> DataFrame:
    """Apply minimal cleaning for EDA, keeping unrecognised genders, high ages and raw diagnoses."""
    return nullify_invalid_values(panels, max_age=MAX_DOUBLE).withColumns(
        {
            "gender": replace_text(F.col("gender"), GENDER_CODES),
            "selector": within(F.col("selector"), 0),
        }
    )
