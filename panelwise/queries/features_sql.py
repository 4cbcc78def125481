"""DuckDB SQL equivalents of the queries in `features`."""

from panelwise.queries.inputs_sql import (
    cells,
    cleaned,
    clipped,
    filling,
    labelled,
    log_transformed,
    scaled,
    with_ratios,
)
from panelwise.schema import FEATURES, LAB_VALUES, MEASURES, RATIOS

_MEASURES = ", ".join(MEASURES)
_FEATURES = ", ".join(FEATURES)
_LABELLED_CTE = f"WITH kept AS {labelled('lab_panels')}"
_STUDY = labelled("study_panels")
_CLIPPED_STUDY = clipped(_STUDY, _STUDY)

RATIO_FEATURES = (
    f"SELECT panel_id, {', '.join(RATIOS)} FROM {with_ratios(cleaned('lab_panels'))}"
)

LOG_TRANSFORM = (
    f"SELECT panel_id, {_MEASURES} FROM {log_transformed(cleaned('lab_panels'))}"
)

ASSEMBLE_FEATURES = f"""{_LABELLED_CTE}
    SELECT panel_id, [{_FEATURES}] AS features, (12 - list_count(features))::INT AS n_missing, label
    FROM {with_ratios("kept")}"""

CLIP_UPPER_QUANTILE = (
    f"{_LABELLED_CTE} SELECT panel_id, {_MEASURES} FROM {clipped('kept', 'kept')}"
)

CLIP_REPORT = f"""{_LABELLED_CTE},
    sorted AS (
        SELECT column_name, count(value) AS n_values, 0.995::DOUBLE * (n_values - 1) AS spot,
            list(value ORDER BY value) FILTER (value IS NOT NULL) AS ascending
        FROM (SELECT unnest({list(LAB_VALUES)}) AS column_name)
        LEFT JOIN {cells("kept", LAB_VALUES)} USING (column_name) GROUP BY column_name),
    capped AS (
        SELECT *, ascending[floor(spot)::BIGINT + 1] AS below,
            below + (ascending[ceil(spot)::BIGINT + 1] - below) * (spot - floor(spot)) AS cap
        FROM sorted)
    SELECT column_name, n_values, cap,
        ifnull(len([v FOR v IN ascending IF v > cap]), 0) AS n_clipped
    FROM capped"""

ROBUST_SCALE = f"""{_LABELLED_CTE}
    SELECT panel_id, {_MEASURES}, gender, label FROM {scaled("kept", "kept", MEASURES)}"""

SCALE_SCREENING_PANELS = f"""
    WITH study AS {log_transformed(_CLIPPED_STUDY)},
    screening AS {log_transformed(clipped(cleaned("screening_panels"), _STUDY))}
    SELECT panel_id, {_MEASURES} FROM {scaled("screening", "study", MEASURES)}"""

PREPARE_FEATURES = f"""{filling(_STUDY, _STUDY, max_levels=5)}
    SELECT panel_id, {_FEATURES}, label FROM {with_ratios("filled")}"""

PREPARE_FEATURES_ALL_OPTIONS = f"""{filling(_CLIPPED_STUDY, _CLIPPED_STUDY, max_levels=5)},
    unscaled AS {log_transformed(with_ratios("filled"))}
    SELECT panel_id, {_FEATURES}, label
    FROM {scaled("unscaled", "unscaled", (*MEASURES, *RATIOS))}"""

NULL_COUNTS = f"""
    WITH prepared AS MATERIALIZED ({PREPARE_FEATURES})
    SELECT column_name, count(panel_id) AS n_rows, n_rows - count(value) AS n_missing
    FROM (SELECT unnest({list(FEATURES)}) AS column_name)
    LEFT JOIN {cells("prepared", FEATURES)} USING (column_name) GROUP BY column_name"""

PREPARE_SCREENING_PANELS = f"""{filling(cleaned("screening_panels"), _STUDY)}
    SELECT panel_id, {_FEATURES} FROM {with_ratios("filled")}"""
