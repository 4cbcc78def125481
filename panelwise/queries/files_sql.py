"""DuckDB SQL equivalents of the queries in `files`."""

from panelwise.queries.inputs_sql import format_each
from panelwise.schema import CSV_HEADERS

_FIELDS_CTE = r"""WITH
    lines AS (
        SELECT *, string_split(text, ',') AS fields,
            row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) = 1 AS is_header
        FROM (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
            FROM panel_lines)
        WHERE text <> ''),
    headers AS (SELECT file_id, fields AS names FROM lines WHERE is_header),
    header_fields AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS place, unnest(names) AS column_name
        FROM headers),
    data_lines AS (FROM lines JOIN headers USING (file_id) WHERE NOT is_header),
    cells AS (
        SELECT *,
            if(fields[place] IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, fields[place]) AS field,
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
        FROM data_lines JOIN header_fields USING (file_id))
"""

_VALUES = ", ".join(
    f"any_value({'field' if name == 'gender' else 'number'}) FILTER (column_name = '{header}')"
    f" AS {name}"
    for name, header in CSV_HEADERS.items()
)
_NUMERIC_HEADERS = [header for header in CSV_HEADERS.values() if header != "Gender"]

LOAD_PANEL_FILES = f"""{_FIELDS_CTE},
    parsed AS (
        SELECT line_id, file_id, {_VALUES}, CASE
            WHEN NOT list_has_all(names, ['Age', 'Gender', 'Selector']) THEN 'missing_column'
            WHEN len(fields) > len(names) THEN 'extra_fields'
            WHEN bool_or(column_name IN {_NUMERIC_HEADERS} AND field IS NOT NULL AND number IS NULL)
                THEN 'bad_number'
            ELSE 'ok' END AS status
        FROM (FROM cells QUALIFY place = min(place) OVER (PARTITION BY line_id, column_name))
        GROUP BY line_id, file_id, names, fields)
    SELECT line_id, file_id, status, {format_each("if(status = 'ok', {0}, NULL) AS {0}", CSV_HEADERS)}
    FROM parsed"""

INFER_COLUMN_TYPES = f"""{_FIELDS_CTE}
    SELECT file_id, place, column_name, count(line_id) - count(field) AS n_missing,
        count(number) AS n_numbers, count(field) - count(number) AS n_text,
        CASE WHEN n_text > 0 OR count(line_id) = 0 THEN 'string'
            WHEN n_missing = 0 AND NOT bool_or(regexp_matches(field, '[.eE]')) THEN 'integer'
            ELSE 'double' END AS inferred_type
    FROM header_fields
    LEFT JOIN (FROM cells WHERE len(fields) <= len(names)) USING (file_id, place, column_name)
    GROUP BY file_id, place, column_name"""

CHECK_FILE_COLUMNS = f"""{_FIELDS_CTE},
    stages(stage, needs) AS (VALUES
        ('clean', ['Age', 'Gender', 'Selector']),
        ('clip', ['TB', 'DB', 'Alkphos', 'Sgpt', 'Sgot', 'TP', 'ALB', 'A/G Ratio']),
        ('de_ritis', ['Sgpt', 'Sgot']),
        ('ag_calculated', ['TP', 'ALB']),
        ('log', ['TB', 'DB', 'Alkphos', 'Sgpt', 'Sgot']),
        ('scale', ['Selector']),
        ('evaluate', ['Selector']))
    SELECT file_id, stage, ifnull(array_to_string(lacking, ','), '') AS absent, CASE
        WHEN len(lacking) = 0 THEN 'run'
        WHEN stage = 'clean' THEN 'fail'
        WHEN stage IN ('clip', 'log') AND len(lacking) < len(needs) THEN 'partial'
        ELSE 'skip' END AS outcome
    FROM (SELECT *, [n FOR n IN needs IF NOT list_contains(names, n)] AS lacking
        FROM headers, stages)"""
