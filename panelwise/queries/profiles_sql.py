"""DuckDB SQL equivalents of the exact queries in `profiles`."""

from collections.abc import Sequence

from panelwise.queries.cleaning_sql import EXPLORE_WORKING_COPY
from panelwise.queries.features_sql import PREPARE_FEATURES
from panelwise.queries.imputation_sql import MODE_IMPUTE
from panelwise.queries.inputs_sql import (
    cells,
    cleaned,
    correlations,
    histograms,
    labelled,
)
from panelwise.schema import FEATURES, INPUTS, MEASURES

_LABELLED_CTE = f"WITH kept AS {labelled('lab_panels')}"


def _iqr_bounds_sql(partition_keys: str) -> str:
    return f"""(
        WITH panels AS {cleaned("lab_panels")}
        SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
        FROM (
            SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
                quantile_cont(value, 0.5) OVER box AS median,
                quantile_cont(value, 0.75) OVER box AS q3
            FROM {cells("panels", MEASURES)} WHERE value IS NOT NULL
            WINDOW box AS (PARTITION BY {partition_keys})))"""


_BOX_AGGREGATES = """count(value) AS n, q1, median, q3,
    min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
    max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (value < low) AS n_low, count(*) FILTER (value > high) AS n_high"""


def _box_stats_sql(columns: Sequence[str]) -> str:
    return f"""SELECT column_name, {_BOX_AGGREGATES} FROM (SELECT unnest({list(columns)}) AS column_name)
        LEFT JOIN {_iqr_bounds_sql("column_name")} USING (column_name) GROUP BY ALL"""


BOX_STATS = _box_stats_sql(MEASURES)

SITE_BOX_STATS = f"""
    SELECT site_id, column_name, {_BOX_AGGREGATES} FROM {_iqr_bounds_sql("site_id, column_name")} GROUP BY ALL"""

BOX_OUTLIERS = f"""
    SELECT panel_id, column_name, value AS reading, if(value < low, 'low', 'high') AS direction,
        if(value < low, low, high) AS fence
    FROM {_iqr_bounds_sql("column_name")} WHERE value < low OR value > high"""

EXPLORE_RAW_PANELS = f"""
    SELECT 'gender' AS section, gender AS item, count(*)::DOUBLE AS figure
    FROM ({EXPLORE_WORKING_COPY}) GROUP BY gender
    UNION ALL
    SELECT 'tb', unnest(['n', 'q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'n_outliers']),
        unnest([n, q1, median, q3, whisker_low, whisker_high, n_low + n_high])
    FROM ({_box_stats_sql(["tb"])})"""

CLASS_HISTOGRAMS = (
    f"{_LABELLED_CTE} FROM {histograms('kept', 'kept', (*INPUTS, 'label'))}"
)

CORRELATION_MATRIX = f"{_LABELLED_CTE} FROM {correlations('kept', (*INPUTS, 'label'))}"

GENDER_BY_CLASS = f"""{_LABELLED_CTE}
    SELECT m.gender, label, count(*) AS n, count(*) FILTER (was_missing) AS n_filled
    FROM ({MODE_IMPUTE}) m JOIN kept USING (panel_id) GROUP BY ALL"""

PROFILE_PREPARED_PANELS = f"""
    WITH prepared AS MATERIALIZED ({PREPARE_FEATURES})
    SELECT 'correlation' AS section, column_a AS column_name, column_b AS other_column,
        NULL::INT AS bin, NULL::INT AS label, r AS figure
    FROM {correlations("prepared", (*FEATURES, "label"))}
    UNION ALL
    SELECT 'gender', 'gender', NULL, gender, label, count(*) FROM prepared GROUP BY gender, label
    UNION ALL
    SELECT 'histogram', column_name, NULL, bin, label, n
    FROM {histograms("prepared", "prepared", (*FEATURES, "label"))}"""
