"""DuckDB reference queries for the batch jobs. The tests compare each job's output against them."""

from civiclake.operators.sql import (
    CLOSED,
    CURRENT_ROWS_CTE,
    DETAIL_COLUMNS_SQL,
    FITS_COLUMN_WIDTHS,
    SILVER_COLUMNS_SQL,
    STORED_FILES_CTE,
    file_records_cte,
    latest_versions_sql,
    normalization_ctes,
    json_objects_cte,
)
from civiclake.schemas import SILVER_COLUMNS

_STORED_SILVER_CTES = f"{STORED_FILES_CTE}, {file_records_cte('stored_files')}, {normalization_ctes('records')}"

_FILE_OUTCOMES_CTE = """outcomes AS (
    SELECT source_file AS filename, if(count(*) > count(reason), 'loaded', 'failed') AS status, count(*) AS read_rows,
           count(*) - count(reason) AS rows_written, count(reason) AS bad_records,
           nullif(concat_ws('; ', 'malformed_json: ' || nullif(count(*) FILTER (reason = 'malformed_json'), 0),
                            'missing_id: ' || nullif(count(*) FILTER (reason = 'missing_id'), 0)), '') AS error_message
    FROM classified GROUP BY source_file
)"""

BRONZE_LANDING = f"""
WITH {STORED_FILES_CTE}
SELECT upload_id, u.filename, u.run_date,
       CASE WHEN u.file_text IS NULL THEN 'missing' WHEN s.file_text IS NULL THEN 'replaced'
            ELSE 'stored' END AS outcome,
       strlen(s.file_text) AS n_bytes, sha256(s.file_text) AS sha256
FROM landing_files u LEFT JOIN stored_files s USING (upload_id)
"""

RECORD_KINDS = f"""
WITH {file_records_cte("landing_files")}, {json_objects_cte("records")}
SELECT upload_id, record_no, object IS NOT NULL AS is_object FROM documents
"""

UNPACKED_RECORD_POSITIONS = f"""
WITH {STORED_FILES_CTE}, {file_records_cte("stored_files")}
SELECT filename AS source_file, run_date AS batch_date, record_no FROM records
"""

JSON_SCAN = f"""
WITH {file_records_cte("landing_files")}, {normalization_ctes("records")}
SELECT upload_id, record_no, {SILVER_COLUMNS_SQL}, reason FROM classified
"""

SILVER_FILE_LOAD = f"""
WITH {_STORED_SILVER_CTES}
SELECT 'cleaned_' || split_part(filename, '.', 1) || '_' || strftime(run_date, '%Y%m%d') AS snapshot_name, {SILVER_COLUMNS_SQL}
FROM silver
"""

DAILY_RUN = f"""
WITH {_STORED_SILVER_CTES}
SELECT run_date,
       (SELECT count(*) FROM stored_files s WHERE s.run_date = d.run_date) AS files_stored,
       (SELECT count(*) FROM landing_files u WHERE u.run_date = d.run_date AND file_text IS NULL) AS files_missing,
       count(record_id) AS read_rows, count(request_id) AS rows_written, count(reason) AS bad_records,
       count(DISTINCT request_id) AS distinct_requests
FROM (SELECT DISTINCT run_date FROM landing_files) d LEFT JOIN classified USING (run_date) GROUP BY d.run_date
"""

RAW_TO_GOLD = f"""
WITH {_STORED_SILVER_CTES} SELECT commune, category AS service, count(*) AS total_requests FROM silver GROUP BY ALL
"""

SILVER_NORMALIZE = (
    f"WITH {normalization_ctes()} SELECT {SILVER_COLUMNS_SQL} FROM silver"
)

BRONZE_BACKFILL = f"WITH {normalization_ctes(edition='proposed')} SELECT record_id, batch_date, {SILVER_COLUMNS_SQL} FROM silver"

QUARANTINE_REJECTS = f"""
WITH {normalization_ctes()} SELECT record_id, source_file, batch_date, reason, doc FROM classified WHERE reason IS NOT NULL
"""

QUARANTINE_REPLAY = f"""
SELECT record_id, coalesce(reason, 'released') AS outcome,
       {", ".join(f"if(reason IS NULL, {column}, NULL) AS {column}" for column in SILVER_COLUMNS)}
FROM (WITH {normalization_ctes(edition="proposed")} SELECT * FROM classified)
WHERE record_id NOT IN (WITH {normalization_ctes()} SELECT record_id FROM silver)
"""

LOAD_AUDIT = f"WITH {normalization_ctes()}, {_FILE_OUTCOMES_CTE} SELECT * FROM outcomes"

MERGED_LOG_WITHOUT_IDS = f"""
WITH {normalization_ctes()}, {_FILE_OUTCOMES_CTE},
processed AS (SELECT * FROM outcomes WHERE filename NOT IN (SELECT filename FROM load_log WHERE status = 'loaded'))
SELECT filename, status, read_rows, rows_written, bad_records, true AS processed_now FROM processed
UNION ALL
SELECT filename, status, read_rows, rows_written, bad_records, false FROM load_log ANTI JOIN processed USING (filename)
"""

PENDING_FILES = """
SELECT source_file, filename IS NOT NULL AS is_logged, status AS logged_status, count(*) AS n_documents,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM bronze_documents LEFT JOIN load_log ON source_file = filename
WHERE status IS DISTINCT FROM 'loaded' GROUP BY ALL
"""

GOLD_REQUEST_COUNTS = """
SELECT commune, category AS service, count(*) AS total_requests FROM silver_requests GROUP BY ALL
"""

GOLD_INCREMENTAL_REFRESH = """
WITH totals AS (
    SELECT commune, category AS service, count(*) FILTER (is_old) AS previous_total,
           count(*) FILTER (NOT is_old) AS total_requests
    FROM (SELECT *, true AS is_old FROM silver_previous UNION ALL SELECT *, false FROM silver_requests) GROUP BY ALL
)
SELECT *, bool_or(previous_total != total_requests) OVER (PARTITION BY commune) AS commune_changed FROM totals
"""

PRIORITY_RANKING = f"""
WITH {normalization_ctes()}
SELECT commune, category AS service, count(*) AS total_requests,
       row_number() OVER (ORDER BY count(*) DESC, commune NULLS FIRST, category NULLS FIRST) AS priority_rank
FROM silver GROUP BY commune, category
"""

WIDTH_VIOLATIONS = """
SELECT request_id, column_name, bad_value, length(bad_value)::INT AS value_length, max_length
FROM (
    SELECT request_id, unnest(['request_id', 'category', 'status', 'commune', 'neighborhood']) AS column_name,
           unnest([request_id, category, status, commune, neighborhood]) AS bad_value,
           unnest([50, 100, 50, 100, 100]) AS max_length
    FROM silver_requests
)
WHERE length(bad_value) > max_length
"""

APPENDED_ROWS_WITHOUT_IDS = f"""
SELECT *, TIMESTAMP '2026-01-15 01:00:00' AS ingested_at FROM silver_requests WHERE {FITS_COLUMN_WIDTHS}
"""

DATABASE_APPEND = f"SELECT * FROM (FROM silver_previous UNION ALL FROM silver_requests) WHERE {FITS_COLUMN_WIDTHS}"

UPSERTED_ROWS_WITHOUT_IDS = f"""
WITH {CURRENT_ROWS_CTE},
fitting AS (SELECT * FROM silver_requests WHERE {FITS_COLUMN_WIDTHS}),
source AS (SELECT request_id, struct_pack({DETAIL_COLUMNS_SQL}) AS new FROM ({latest_versions_sql("fitting")})),
target AS (SELECT request_id, struct_pack({DETAIL_COLUMNS_SQL}) AS old, ingested_at FROM current_rows),
merged AS (
    SELECT *, CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                   WHEN new IS NOT DISTINCT FROM old THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM source FULL JOIN target USING (request_id)
)
SELECT request_id, unnest(coalesce(new, old)),
       if(outcome IN ('inserted', 'updated'), TIMESTAMP '2026-01-15 01:00:00', ingested_at) AS ingested_at, outcome
FROM merged
"""

SERVING_COMPACTION = f"""
WITH marked AS (
    SELECT *, row({DETAIL_COLUMNS_SQL}) IS DISTINCT FROM lag(row({DETAIL_COLUMNS_SQL}))
        OVER (PARTITION BY request_id ORDER BY id) AS is_change
    FROM served_requests
),
runs AS (SELECT *, max(if(is_change, id, NULL)) OVER (PARTITION BY request_id ORDER BY id) AS run FROM marked)
SELECT id, {SILVER_COLUMNS_SQL}, ingested_at, count(*) OVER (PARTITION BY run) AS n_rows,
       max(ingested_at) OVER (PARTITION BY run) AS last_ingested_at
FROM runs QUALIFY is_change
"""

CORRECTED_COORDINATES = """
WITH winners AS (
    SELECT * FROM coordinate_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT id, request_id, if(row_id IS NULL, s.latitude, w.latitude) AS latitude,
       if(row_id IS NULL, s.longitude, w.longitude) AS longitude, row_id IS NOT NULL AS was_updated
FROM served_requests s LEFT JOIN winners w ON id = row_id
"""

DAILY_DATABASE_LOAD = f"""
WITH {_STORED_SILVER_CTES},
counts AS (
    SELECT run_date, filename, count(record_id) AS read_rows,
           count(*) FILTER (reason IS NULL AND {FITS_COLUMN_WIDTHS}) AS rows_written,
           count(*) FILTER (reason = 'malformed_json') AS n_malformed,
           count(*) FILTER (reason = 'missing_id') AS n_missing_id
    FROM (SELECT DISTINCT run_date, filename FROM landing_files) LEFT JOIN classified USING (run_date, filename)
    GROUP BY run_date, filename
)
SELECT run_date, filename,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN rows_written > 0 THEN 'loaded' ELSE 'failed' END AS status,
       read_rows, rows_written, read_rows - rows_written AS bad_records, n_malformed, n_missing_id,
       bad_records - n_malformed - n_missing_id AS n_too_long
FROM counts LEFT JOIN stored_files USING (run_date, filename)
"""

REQUEST_LIFE_CYCLES = f"""
WITH {CURRENT_ROWS_CTE},
steps AS (
    SELECT *, status IN {CLOSED} AS is_closed,
           lag(status IN {CLOSED} IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY id) AS was_closed
    FROM served_requests
),
histories AS (
    SELECT request_id, min(ingested_at) AS first_loaded_at, min(ingested_at) FILTER (is_closed) AS first_closed_at,
           count(*) FILTER (was_closed AND NOT is_closed) AS n_reopenings
    FROM steps GROUP BY request_id
)
SELECT request_id, commune, neighborhood, category, status, request_timestamp,
       first_loaded_at, first_closed_at, n_reopenings
FROM current_rows JOIN histories USING (request_id)
"""
