"""DuckDB SQL fragments shared by the `*_sql` modules.

These are brute-force reference implementations and are not designed to scale.
"""

from collections.abc import Iterable

from panelwise.schema import INPUTS, LAB_VALUES, LONG_TAILED, MEASURES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def cleaned(table: str) -> str:
    """Build a subquery that encodes gender and replaces invalid measures with null."""
    return f"""(SELECT * REPLACE (
        CASE WHEN isfinite(age) AND age BETWEEN 0 AND 110 THEN age END AS age,
        CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END AS gender,
        {format_each("CASE WHEN isfinite({0}) AND {0} >= 0 THEN {0} END AS {0}", LAB_VALUES)}
    ) FROM {table})"""


def with_label(table: str) -> str:
    """Build a subquery that cleans a table and adds a nullable `label` column."""
    label_expr = "CASE selector WHEN 1 THEN 0 WHEN 2 THEN 1 END"
    return f"(SELECT *, {label_expr} AS label FROM {cleaned(table)})"


def labelled(table: str) -> str:
    """Build a subquery that cleans a table and keeps only labelled rows."""
    return f"(FROM {with_label(table)} WHERE label IS NOT NULL)"


def cells(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots `columns`, adding `column_name` and a nullable `value`."""
    select_template = (
        f"SELECT *, '{{0}}' AS column_name, {{0}}::DOUBLE AS value FROM {table}"
    )
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


def with_ratios(table: str) -> str:
    """Build a subquery that adds the AST/ALT and albumin/globulin ratios."""
    return f"""(SELECT *,
        sgot / nullif(if(sgpt = 0, 1e-6, sgpt) + 1e-6, 0) AS de_ritis_ratio,
        alb / nullif(if(tp - alb = 0, 1e-6, tp - alb) + 1e-6, 0) AS ag_ratio_calculated
    FROM {table})"""


def clipped(table: str, fit_table: str) -> str:
    """Build a subquery that clips laboratory values at the 99.5th percentiles of `fit_table`."""
    cap_exprs = format_each("quantile_cont({0}, 0.995) AS cap_{0}", LAB_VALUES)
    clip_exprs = format_each("if({0} > cap_{0}, cap_{0}, {0}) AS {0}", LAB_VALUES)
    return f"(SELECT t.* REPLACE ({clip_exprs}) FROM {table} t, (SELECT {cap_exprs} FROM {fit_table}))"


def log_transformed(table: str) -> str:
    """Build a subquery that applies log1p to the long-tailed columns."""
    return f"(SELECT * REPLACE ({format_each('ln(1 + {0}) AS {0}', LONG_TAILED)}) FROM {table})"


def scaled(table: str, fit_table: str, columns: Iterable[str]) -> str:
    """Build a subquery that applies robust scaling, fitted on `fit_table`, to `columns`."""
    quartiles = format_each("quantile_cont({0}, [0.25, 0.5, 0.75]) AS q_{0}", columns)
    template = (
        "round(({0} - q_{0}[2]) / ifnull(nullif(q_{0}[3] - q_{0}[1], 0), 1), 9) AS {0}"
    )
    scale_exprs = format_each(template, columns)
    return f"(SELECT t.* REPLACE ({scale_exprs}) FROM {table} t, (SELECT {quartiles} FROM {fit_table}))"


def filling(
    recipients: str, donors: str, key="panel_id", group="0", max_levels=0
) -> str:
    """Build the KNN imputation CTEs: `nearest` (donors), `fills` (values) and `filled` (rows)."""
    masked = format_each(
        "if(list_contains(numeric_columns, '{0}'), {0}, NULL) AS {0}", MEASURES
    )
    return f"""WITH
    recipients AS (SELECT *, {key} AS id, ifnull({group}::VARCHAR, '') AS grp FROM {recipients}),
    donors AS (SELECT *, ifnull({group}::VARCHAR, '') AS grp FROM {donors}),
    gaps AS (FROM {cells("recipients", INPUTS)} WHERE value IS NULL),
    offers AS (FROM {cells("donors", INPUTS)} WHERE value IS NOT NULL),
    rules AS (
        SELECT grp, column_name,
            column_name <> 'gender' AND count(DISTINCT value) > {max_levels} AS is_numeric,
            if(is_numeric, avg(value), first(value ORDER BY copies DESC, value)) AS fallback
        FROM (SELECT *, count(*) OVER (PARTITION BY grp, column_name, value) AS copies FROM offers)
        GROUP BY grp, column_name),
    spaces AS (
        SELECT grp, list(column_name) AS numeric_columns FROM rules WHERE is_numeric GROUP BY grp),
    nearest AS (
        SELECT r.grp, r.id, r.column_name, d.panel_id AS donor_id, d.value AS donor_value,
            {format_each("((r.{0} - d.{0}) IS NOT NULL)::INT", MEASURES, " + ")} AS n_shared,
            ({format_each("ifnull((r.{0} - d.{0}) * (r.{0} - d.{0}), 0)", MEASURES, " + ")}) / n_shared
                AS nearness,
            row_number() OVER (PARTITION BY r.grp, r.id, r.column_name
                ORDER BY round(nearness, 8), d.panel_id)::INT AS place
        FROM (SELECT * REPLACE ({masked}) FROM gaps JOIN spaces USING (grp)) r
        JOIN offers d ON r.grp = d.grp AND r.column_name = d.column_name
        WHERE list_contains(numeric_columns, r.column_name) AND n_shared > 0
        QUALIFY place <= 5),
    fills AS (
        SELECT grp, id, column_name, ifnull(avg(donor_value), any_value(fallback)) AS filled,
            count(donor_id)::INT AS n_donors
        FROM gaps LEFT JOIN rules USING (grp, column_name)
        LEFT JOIN nearest USING (grp, id, column_name)
        GROUP BY ALL),
    filled AS (
        SELECT r.* REPLACE (
            ifnull(gender, fill['gender'])::INT AS gender,
            {format_each("ifnull({0}, fill['{0}']) AS {0}", MEASURES)})
        FROM recipients r LEFT JOIN (
            SELECT grp, id, map_from_entries(list((column_name, filled))) AS fill
            FROM fills GROUP BY ALL) USING (grp, id))
    """


def correlations(table: str, columns: Iterable[str], key: str = "panel_id") -> str:
    """Build a subquery with the count `n` and Pearson `r` for every ordered pair of `columns`."""
    column_names_sql = (
        f"(SELECT unnest([{format_each("'{0}'", columns)}]) AS column_name)"
    )
    return f"""(
        WITH observed AS (FROM {cells(table, columns)} WHERE value IS NOT NULL)
        SELECT column_a, column_b, count(x) AS n,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
        FROM {column_names_sql} a(column_a) CROSS JOIN {column_names_sql} b(column_b) LEFT JOIN (
            SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
            FROM observed a JOIN observed b USING ({key})) USING (column_a, column_b)
        GROUP BY ALL)"""


def histograms(table: str, fit_table: str, columns: Iterable[str]) -> str:
    """Build a subquery of counts per column, bin and label, with bin edges from `fit_table`."""
    return f"""(
        SELECT column_name, bin, label, lo + bin * (hi - lo) / 30 AS bin_low,
            lo + (bin + 1) * (hi - lo) / 30 AS bin_high, count(*) AS n
        FROM (
            SELECT *, CASE WHEN value < lo THEN -1 WHEN value > hi THEN 30
                ELSE least(floor(round(30 * (value - lo) / (hi - lo), 9)), 29) END::INT AS bin
            FROM {cells(table, columns)} JOIN (
                SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad,
                    min(value) - pad AS lo, max(value) + pad AS hi
                FROM {cells(fit_table, columns)} GROUP BY column_name) USING (column_name)
            WHERE value IS NOT NULL AND lo IS NOT NULL)
        GROUP BY ALL)"""


def missing_counts_sql(count_alias: str) -> str:
    """Build aggregates counting total, unlabelled and incomplete rows, and missing values."""
    null_count_expr = format_each("({0} IS NULL)::INT", INPUTS, " + ")
    return f"""count(*) AS {count_alias}, count(*) FILTER (label IS NULL) AS n_unlabelled,
        count(*) FILTER ({null_count_expr} > 0) AS n_incomplete, sum({null_count_expr})::BIGINT AS n_missing_cells"""
