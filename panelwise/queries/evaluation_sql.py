"""DuckDB reference SQL for the exact queries in `evaluation`."""

COUNTS_AT_THRESHOLD = """
    count(*) FILTER (label = 1 AND score > threshold) AS true_pos,
    count(*) FILTER (label = 0 AND score > threshold) AS false_pos,
    count(*) FILTER (label = 1 AND score <= threshold) AS false_neg,
    count(*) FILTER (label = 0 AND score <= threshold) AS true_neg,
    (true_pos + true_neg) / count(*) AS accuracy,
    ifnull((true_pos * true_neg - false_pos * false_neg) / nullif(sqrt(
        (true_pos + false_pos)::DOUBLE * (true_pos + false_neg)
        * (true_neg + false_pos) * (true_neg + false_neg)), 0), 0) AS mcc"""

VALID_SCORES_CTE = """WITH
    judged AS (FROM cv_scores WHERE label IN (0, 1) AND isfinite(score)),
    held_out AS (FROM judged WHERE side = 'val'),
    thresholds AS (
        SELECT i::INT AS threshold_no, if(i = 49, 0.9, 0.1 + i * 0.8::DOUBLE / 49) AS threshold
        FROM range(50) steps(i))"""


def _threshold_sweep_sql(relation: str, keys: str) -> str:
    return f"""(SELECT {keys}, threshold_no, threshold, {COUNTS_AT_THRESHOLD}
        FROM {relation}, thresholds GROUP BY {keys}, threshold_no, threshold)"""


def tuned_thresholds_sql(relation: str, keys: str) -> str:
    """Build a subquery that selects each group's best `threshold` and its candidate index."""
    return f"""(
        SELECT {keys}, if(round(mcc, 12) = -1, NULL, s.threshold_no) AS threshold_no,
            if(round(mcc, 12) = -1, 0.5, s.threshold) AS threshold
        FROM {_threshold_sweep_sql(relation, keys)} s
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY -round(mcc, 12), s.threshold) = 1)"""


_FOLDS_CTE = f"""{VALID_SCORES_CTE},
    tuned AS {tuned_thresholds_sql("held_out", "run_id, fold")},
    at_tuned AS (
        SELECT run_id, fold, side, threshold_no, threshold, count(*) AS n, {COUNTS_AT_THRESHOLD}
        FROM judged JOIN tuned USING (run_id, fold)
        GROUP BY run_id, fold, side, threshold_no, threshold),
    aucs AS (
        SELECT run_id, fold, side, avg((sign(p.score - n.score) + 1) / 2) AS auc
        FROM (FROM judged WHERE label = 1) p JOIN (FROM judged WHERE label = 0) n
        USING (run_id, fold, side) GROUP BY ALL)"""

APPLY_THRESHOLD = f"""{_FOLDS_CTE}
    SELECT score_id, ifnull(t.threshold, 0.5) AS threshold,
        if(isfinite(score), (score > ifnull(t.threshold, 0.5))::INT, NULL) AS prediction,
        if(isfinite(score), (score > 0.5)::INT, NULL) AS default_prediction
    FROM cv_scores LEFT JOIN tuned t USING (run_id, fold)"""

CONFUSION_METRICS = f"""{VALID_SCORES_CTE}
    SELECT run_id, fold, side, {COUNTS_AT_THRESHOLD}
    FROM (SELECT *, 0.5 AS threshold FROM judged) GROUP BY run_id, fold, side"""

ROC_AUC = f"""{_FOLDS_CTE}
    SELECT run_id, fold, side, count(*) FILTER (label = 1) AS n_pos,
        count(*) FILTER (label = 0) AS n_neg, auc
    FROM judged LEFT JOIN aucs USING (run_id, fold, side) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""{VALID_SCORES_CTE}
    SELECT * EXCLUDE (accuracy) FROM {_threshold_sweep_sql("held_out", "run_id, fold")}"""

BEST_THRESHOLD = f"""{_FOLDS_CTE}
    SELECT run_id, fold, n, threshold_no, threshold, mcc FROM at_tuned WHERE side = 'val'"""

FOLD_REPORT = f"""{_FOLDS_CTE}
    SELECT run_id, fold, v.threshold, v.accuracy AS val_accuracy, v.mcc AS val_mcc,
        t.mcc AS train_mcc, auc AS train_auc
    FROM (FROM at_tuned WHERE side = 'val') v
    LEFT JOIN (FROM at_tuned WHERE side = 'train') t USING (run_id, fold)
    LEFT JOIN (FROM aucs WHERE side = 'train') USING (run_id, fold)"""

FOLD_SUMMARY = f"""
    SELECT run_id, metric, count(figure)::INT AS n_folds, round(avg(figure), 10) AS mean,
        round(stddev_pop(figure), 10) AS std
    FROM ({FOLD_REPORT}) UNPIVOT INCLUDE NULLS (
        figure FOR metric IN (val_accuracy, val_mcc, threshold, train_mcc, train_auc))
    GROUP BY ALL"""

POOLED_CONFUSION_MATRIX = f"""{_FOLDS_CTE}
    SELECT run_id, cell.label, prediction,
        count(*) FILTER (h.label = cell.label AND (score > threshold)::INT = prediction) AS n,
        n / nullif(count(*) FILTER (h.label = cell.label), 0) AS label_share
    FROM held_out h JOIN tuned USING (run_id, fold),
        (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, prediction)
    GROUP BY run_id, cell.label, prediction"""

CROSS_FOLD_THRESHOLD = f"""{_FOLDS_CTE},
    others AS (
        SELECT t.run_id, t.fold, label, score
        FROM tuned t JOIN held_out h ON t.run_id = h.run_id AND t.fold <> h.fold),
    crossed AS (
        SELECT run_id, fold, threshold, {COUNTS_AT_THRESHOLD}
        FROM (SELECT * REPLACE (ifnull(threshold, 0.5) AS threshold)
            FROM held_out LEFT JOIN {tuned_thresholds_sql("others", "run_id, fold")} USING (run_id, fold))
        GROUP BY run_id, fold, threshold)
    SELECT run_id, fold, own.mcc AS own_mcc, c.threshold, c.mcc AS cross_mcc,
        c.accuracy AS cross_accuracy
    FROM crossed c JOIN (FROM at_tuned WHERE side = 'val') own USING (run_id, fold)"""

BEST_CANDIDATES = """
    WITH counted AS (
        FROM cv_trials WHERE inner_fold IN (0, 1, 2)
        QUALIFY trial_id = max(trial_id) OVER (PARTITION BY run_id, fold, candidate, inner_fold)),
    complete AS (
        SELECT run_id, fold, candidate, avg(auc) AS inner_auc
        FROM counted WHERE isfinite(auc) GROUP BY ALL HAVING count(*) = 3),
    winners AS (
        SELECT *, count(*) OVER (PARTITION BY run_id, fold) AS n_complete
        FROM complete JOIN (FROM counted WHERE inner_fold = 0) USING (run_id, fold, candidate)
        QUALIFY row_number() OVER (
            PARTITION BY run_id, fold ORDER BY round(inner_auc, 12) DESC, candidate) = 1),
    searches AS (
        SELECT run_id, fold,
            (count(DISTINCT candidate) FILTER (inner_fold IN (0, 1, 2)))::INT AS n_candidates
        FROM cv_trials GROUP BY ALL)
    SELECT run_id, fold, n_candidates, ifnull(w.n_complete, 0)::INT AS n_complete, candidate,
        trees, depth, rate, row_share, feature_share, inner_auc
    FROM searches LEFT JOIN winners w USING (run_id, fold)"""

OVERFIT_REPORT = f"""
    SELECT run_id, fold, val_mcc, train_mcc, round(train_mcc - val_mcc, 10) AS mcc_gap, candidate,
        inner_auc, train_auc, round(train_auc - inner_auc, 10) AS auc_gap
    FROM ({FOLD_REPORT}) LEFT JOIN ({BEST_CANDIDATES}) USING (run_id, fold)"""

IMPORTANCE_RANKING = """
    WITH shares AS (
        SELECT *, ifnull(gain / nullif(sum(gain) OVER (PARTITION BY run_id, fold), 0), 0) AS share
        FROM (SELECT DISTINCT * FROM cv_gains WHERE isfinite(gain) AND gain >= 0))
    SELECT run_id, feature, count(*)::INT AS n_folds, round(avg(share), 12) AS mean_importance,
        round(stddev_samp(share), 12) AS std_importance,
        row_number() OVER (PARTITION BY run_id ORDER BY mean_importance DESC, feature)::INT AS place
    FROM shares GROUP BY run_id, feature"""
