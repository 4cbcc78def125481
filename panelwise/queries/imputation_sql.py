"""DuckDB SQL equivalents of the exact queries in `imputation`."""

from panelwise.queries.inputs_sql import cells, cleaned, filling, labelled
from panelwise.schema import INPUTS

_STUDY = cleaned("study_panels")
_PANELS = cleaned("lab_panels")

COLUMN_ROLES = f"""
    WITH kept AS {labelled("lab_panels")}
    SELECT column_name, count(DISTINCT value) AS n_distinct,
        if(n_distinct <= 5, 'categorical', 'numeric') AS role
    FROM (SELECT unnest({list(INPUTS)}) AS column_name)
    LEFT JOIN {cells("kept", INPUTS)} USING (column_name) GROUP BY column_name"""

MODE_IMPUTE = f"""
    SELECT panel_id, ifnull(k.gender, (avg(k.gender) OVER () > 0.5)::INT) AS gender,
        k.gender IS NULL AS was_missing
    FROM {labelled("lab_panels")} k"""

NEAREST_DONORS = f"""{filling(_STUDY, _STUDY)}
    SELECT id AS panel_id, column_name, place, donor_id, donor_value, n_shared,
        sqrt(9 * nearness) AS distance
    FROM nearest"""

KNN_IMPUTE = f"""{filling(_STUDY, _STUDY)}
    SELECT id AS panel_id, column_name, filled, n_donors FROM fills WHERE column_name <> 'gender'"""

IMPUTE_BY_SITE = f"""{filling(_PANELS, _PANELS, group="site_id", max_levels=5)}
    SELECT panel_id, site_id, {", ".join(INPUTS)}, selector FROM filled"""

_FOLD_SPLITS = f"""(
    SELECT *, if(fold = own_fold, 'val', 'train') AS side
    FROM (SELECT *, (row_number() OVER (ORDER BY selector, panel_id) - 1) % 10 AS own_fold
        FROM {labelled("study_panels")}), range(10) folds(fold))"""

IMPUTE_WITHIN_FOLDS = f"""{filling(_FOLD_SPLITS, f"(FROM {_FOLD_SPLITS} WHERE side = 'train')", group="fold")}
    SELECT fold::INT AS fold, panel_id, column_name, side, filled
    FROM fills JOIN recipients USING (grp, id) WHERE column_name <> 'gender'"""
