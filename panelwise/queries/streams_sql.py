"""DuckDB SQL for the final results of the queries in `streams` that do not use a model."""

from panelwise.queries.evaluation_sql import (
    COUNTS_AT_THRESHOLD,
    VALID_SCORES_CTE,
    tuned_thresholds_sql,
)
from panelwise.queries.inputs_sql import (
    correlations,
    filling,
    missing_counts_sql,
    histograms,
    labelled,
    with_label,
    with_ratios,
)
from panelwise.schema import FEATURES, INPUTS, MEASURES

_CONTENT = f"site_id, {', '.join(INPUTS)}, label"
_MESSAGES = with_label("(SELECT DISTINCT * FROM panel_feed)")
_FEED_CTE = f"""WITH
    messages AS {_MESSAGES},
    kept AS (FROM messages WHERE label IS NOT NULL),
    study AS {labelled("study_panels")},
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY panel_id) AS n_versions FROM messages
        QUALIFY row_number() OVER (
            PARTITION BY panel_id ORDER BY sent_at DESC, message_id DESC) = 1)
    """

STREAM_CLEAN_PANELS = f"{_FEED_CTE} SELECT message_id, panel_id, {_CONTENT} FROM kept"

STREAM_UPSERT_PANELS = (
    f"{_FEED_CTE} SELECT panel_id, message_id, n_versions, {_CONTENT} FROM latest"
)

STREAM_PREPARE_PANELS = f"""{filling(_MESSAGES, labelled("study_panels"), key="message_id")}
    SELECT message_id, panel_id, {", ".join(FEATURES)} FROM {with_ratios("filled")}"""

STREAM_DAILY_GAPS = f"""{_FEED_CTE}
    SELECT site_id, drawn_at::DATE AS draw_day, {missing_counts_sql("n_messages")}
    FROM messages GROUP BY ALL"""

STREAM_GENDER_BY_CLASS = (
    f"{_FEED_CTE} SELECT gender, label, count(*) AS n FROM latest GROUP BY ALL"
)

STREAM_CLASS_HISTOGRAMS = f"""{_FEED_CTE}
    SELECT column_name, bin, label, n FROM {histograms("kept", "study", MEASURES)}"""

STREAM_CORRELATION = (
    f"{_FEED_CTE} FROM {correlations('kept', (*INPUTS, 'label'), 'message_id')}"
)

STREAM_BEST_THRESHOLD = f"""{VALID_SCORES_CTE}
    SELECT run_id, threshold, {COUNTS_AT_THRESHOLD}
    FROM held_out JOIN {tuned_thresholds_sql("held_out", "run_id")} USING (run_id) GROUP BY run_id, threshold"""
