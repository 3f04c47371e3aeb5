"""DuckDB reference SQL for the training data used by the classifier queries."""

from kinetrace.queries.files_sql import LABEL_CSV_FOLDER, SCAN_LABELLED_CSV
from kinetrace.queries.inspection_sql import DROP_INCOMPLETE_ROWS

USABLE_LABELLED_EXPORTS = f"""
WITH sources AS (
    SELECT * EXCLUDE (line_text), row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no
    FROM export_lines
),
copies AS (SELECT * FROM ({LABEL_CSV_FOLDER}) JOIN sources USING (folder, file_name, line_no)),
labelled_samples AS (WITH export_lines AS (SELECT * FROM copies) {SCAN_LABELLED_CSV})
SELECT line_id, label FROM ({DROP_INCOMPLETE_ROWS}) WHERE label = folder
"""
