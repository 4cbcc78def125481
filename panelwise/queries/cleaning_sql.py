"""DuckDB reference SQL for the queries in `cleaning`."""

from panelwise.queries.inputs_sql import (
    format_each,
    missing_counts_sql,
    labelled,
    with_label,
)
from panelwise.schema import INPUTS, MEASURES

_INPUTS = ", ".join(INPUTS)

CLEAN_PANELS = (
    f"SELECT panel_id, site_id, {_INPUTS}, label FROM {labelled('lab_panels')}"
)

PREVIEW_PANELS = f"""
    SELECT * REPLACE ({format_each("if(isfinite({0}), {0}, NULL) AS {0}", MEASURES)}) FROM (
        SELECT panel_id, row_number() OVER (ORDER BY panel_id) - 1 AS place,
            count(*) OVER () AS n_rows, {_INPUTS}, selector
        FROM lab_panels)
    WHERE place < 5 OR place >= n_rows - 5"""

EXPLORE_WORKING_COPY = f"""
    SELECT * EXCLUDE (site_id, drawn_at) REPLACE (
        {format_each("if(isfinite({0}) AND {0} >= 0, {0}, NULL) AS {0}", MEASURES)},
        CASE gender WHEN 'Male' THEN '0' WHEN 'Female' THEN '1' ELSE gender END AS gender,
        if(selector >= 0, selector, NULL) AS selector)
    FROM lab_panels"""

UNLABELLED_AUDIT = """
    SELECT count(*) AS n_before, count(*) FILTER (selector IS NULL) AS n_null,
        count(*) FILTER (selector NOT IN (1, 2)) AS n_invalid, n_null + n_invalid AS n_removed,
        n_before - n_removed AS n_after, count(*) FILTER (selector = 1) AS n_label_0,
        count(*) FILTER (selector = 2) AS n_label_1
    FROM lab_panels"""

_MISSING_CAUSES_TEMPLATE = """
    SELECT '{0}', count(*), count(*) FILTER ({0} IS NULL OR NOT isfinite({0})),
        count(*) FILTER (isfinite({0}) AND {0} < 0),
        count(*) FILTER ('{0}' = 'age' AND isfinite({0}) AND {0} > 110), 0
    FROM lab_panels"""

MISSING_CELL_COUNTS = f"""
    SELECT *, n_absent + n_negative + n_too_old + n_unmapped AS n_missing FROM (
        {format_each(_MISSING_CAUSES_TEMPLATE, MEASURES, " UNION ALL ")}
        UNION ALL SELECT 'gender', count(*), count(*) - count(gender), 0, 0,
            count(*) FILTER (gender NOT IN ('Male', 'Female')) FROM lab_panels
        UNION ALL SELECT 'selector', count(*), count(*) - count(selector), 0, 0,
            count(*) FILTER (selector NOT IN (1, 2)) FROM lab_panels
    ) causes(column_name, n_rows, n_absent, n_negative, n_too_old, n_unmapped)"""

GAP_PATTERNS = f"""
    SELECT concat_ws(',', {format_each("if({0} IS NULL, '{0}', NULL)", INPUTS)}) AS pattern,
        {format_each("({0} IS NULL)::INT", INPUTS, " + ")} AS n_gaps, count(*) AS n_rows,
        count(*) FILTER (label = 1) AS n_label_1, count(*) / sum(count(*)) OVER () AS share
    FROM {labelled("lab_panels")} GROUP BY pattern, n_gaps"""

_SITE_COUNTS = ("n_panels", "n_unlabelled", "n_incomplete", "n_missing_cells")

SITE_QUALITY_REPORT = f"""
    SELECT site_id, site_name, district, {format_each("ifnull(c.{0}, 0) AS {0}", _SITE_COUNTS)},
        c.n_missing_cells / (10 * c.n_panels) AS missing_share
    FROM lab_sites FULL JOIN (
        SELECT site_id, {missing_counts_sql("n_panels")} FROM {with_label("lab_panels")} GROUP BY site_id
    ) c USING (site_id)"""

MERGE_PANEL_CORRECTIONS = f"""
    WITH winners AS (FROM panel_feed
        QUALIFY row_number() OVER (
            PARTITION BY panel_id ORDER BY sent_at DESC, message_id DESC) = 1),
    merged AS (
        SELECT *, if(panel_id IN (SELECT panel_id FROM lab_panels), 'updated', 'inserted') AS action
        FROM winners
        UNION ALL BY NAME
        SELECT *, 'kept' AS action FROM lab_panels ANTI JOIN winners USING (panel_id))
    SELECT panel_id, action, message_id, site_id, {_INPUTS}, label FROM {with_label("merged")}"""
