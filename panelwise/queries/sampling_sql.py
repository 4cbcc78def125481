"""DuckDB SQL equivalents of the non-random queries in `sampling`."""

from panelwise.queries.features_sql import PREPARE_FEATURES
from panelwise.queries.inputs_sql import format_each, labelled
from panelwise.schema import FEATURES

ORDERED_FOLDS = f"""
    WITH dealt AS (
        SELECT panel_id, label, (row_number() OVER (ORDER BY label, panel_id) - 1) % 3 AS fold
        FROM {labelled("lab_panels")}),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY label, panel_id) AS by_id,
            row_number() OVER (ORDER BY label, fold, panel_id) AS by_fold
        FROM dealt)
    SELECT panel.panel_id, panel.label, seat.fold::INT AS fold
    FROM placed panel JOIN placed seat ON panel.by_id = seat.by_fold"""

CLASS_WEIGHTS = f"""
    SELECT panel_id, label, if(label = 1, sum(1 - label) OVER () / sum(label) OVER (), 1) AS weight
    FROM {labelled("lab_panels")}"""

MINORITY_NEIGHBOURS = f"""
    WITH prepared AS MATERIALIZED ({PREPARE_FEATURES}),
    minority AS (FROM prepared WHERE label = (SELECT (avg(label) <= 0.5)::INT FROM prepared)),
    pairs AS (
        SELECT a.panel_id, b.panel_id AS neighbour_id,
            {format_each("ifnull((a.{0} - b.{0}) * (a.{0} - b.{0}), 0)", FEATURES, " + ")} AS squared
        FROM minority a JOIN minority b ON a.panel_id <> b.panel_id)
    SELECT panel_id,
        row_number() OVER (PARTITION BY panel_id ORDER BY round(squared, 8), neighbour_id)::INT
            AS place,
        neighbour_id, round(sqrt(squared), 9) AS distance
    FROM pairs QUALIFY place <= 5"""
