"""DuckDB reference SQL for the file queries."""

from collections.abc import Mapping

from kinetrace.queries.shared_sql import (
    ACTIVITY,
    CELLS,
    RECORDING,
    expand_template,
    append_cell_sql,
)
from kinetrace.schema import (
    CLEAN_SAMPLE_COLUMNS,
    EXPORT_HEADERS,
    READINGS,
    WINDOW_FEATURES,
    get_file_column_name,
)


def _parse_number(cell: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({cell} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cell}, '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def _cell_by_header(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _parse_numeric_columns(headers: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_parse_number(_cell_by_header(header))} AS {name}"
        for name, header in headers.items()
    )


def _body_lines(table: str, header_expr: str = "cells") -> str:
    return f"""(
    SELECT *, first_value({header_expr}) OVER file AS header
    FROM (SELECT *, {CELLS} AS cells FROM {table} WHERE file_name LIKE '%.csv')
    WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND line_text != ''
)"""


def _json_field(column: str) -> str:
    json_type, text = (
        f"{func}(object, '$.{get_file_column_name(column)}')"
        for func in ("json_type", "json_extract_string")
    )
    if column in ("filename", "activity"):
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {column}"
    if column == "window_index":
        return f"CASE WHEN {json_type} LIKE '%BIGINT' THEN try_cast({text} AS BIGINT) END AS {column}"
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite({number}) THEN {number} END AS {column}"


SCAN_SENSOR_CSV = f"""
SELECT line_id, recording, row_number() OVER (PARTITION BY recording ORDER BY line_id) AS row_index,
    {ACTIVITY} AS activity,
    {", ".join(f"{_parse_number(f'cells[{index}]')} AS {name}" for index, name in enumerate(READINGS, start=1))}
FROM (SELECT *, {RECORDING} AS recording, {CELLS} AS cells FROM recording_lines WHERE trim(line_text, ' ') != '')
"""

SCAN_LABELLED_CSV = f"""
SELECT line_id, folder, file_name, {_parse_numeric_columns(EXPORT_HEADERS)}, nullif({_cell_by_header("label")}, '') AS label
FROM {_body_lines("export_lines")}
"""

SCAN_FEATURE_CSV = f"""
SELECT line_id, folder, file_name AS source_file, nullif({_cell_by_header("filename")}, '') AS filename,
    {_parse_numeric_columns({name: name for name in WINDOW_FEATURES})}, nullif({_cell_by_header("activity")}, '') AS activity
FROM {_body_lines("archive_lines", "list_transform(cells, lambda name: lower(name))")}
"""

SCAN_JSONL = f"""
SELECT line_id, {", ".join(map(_json_field, CLEAN_SAMPLE_COLUMNS))}
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS object FROM archive_lines)
WHERE file_name LIKE '%.json' AND json_type(object) = 'OBJECT'
"""

AUDIT_RECORDING_FILES = f"""
WITH classified AS (
    SELECT file_name, cells, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN line_id = min(line_id) OVER (PARTITION BY file_name) AND line_text LIKE 'time%' THEN 'header'
        WHEN len(cells) < 13 THEN 'short'
        WHEN len(list_filter(cells[14:], lambda extra: extra != '')) > 0 THEN 'long'
        WHEN len(list_filter(cells[:13], lambda one: trim(one, ' ') != '' AND {_parse_number("one")} IS NULL)) > 0
            THEN 'bad_cell'
        ELSE 'good' END AS class
    FROM (SELECT *, {CELLS} AS cells FROM recording_lines)
)
SELECT file_name, count(*) AS n_lines,
    {expand_template("count(*) FILTER (class = '@') AS n_@", ("blank", "header", "short", "long", "bad_cell", "good"))},
    bool_or(class = 'header' AND cells[11] IS DISTINCT FROM 'Latitude') AS wrong_layout
FROM classified GROUP BY file_name
"""

LABEL_CSV_FOLDER = f"""
SELECT folder, file_name, line_no, {append_cell_sql("CASE WHEN line_no = 1 THEN 'label' ELSE folder END")} AS line_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no
    FROM export_lines WHERE file_name LIKE '%.csv'
)
"""
