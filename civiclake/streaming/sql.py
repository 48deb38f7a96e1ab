"""DuckDB reference queries for each stream's sink contents after all input is processed. Used as test oracles."""

from civiclake.operators.sql import (
    SILVER_COLUMNS_SQL,
    file_records_cte,
    normalization_ctes,
)

STREAM_FILE_INGEST = f"""
WITH {file_records_cte("landing_files")}, {normalization_ctes("records")}
SELECT upload_id, u.filename, count(record_id) AS read_rows, count(request_id) AS rows_written,
       count(reason) AS bad_records
FROM landing_files u LEFT JOIN classified USING (upload_id) WHERE file_text IS NOT NULL GROUP BY ALL
"""

STREAM_SILVER = f"WITH {normalization_ctes()} SELECT record_id, batch_date, {SILVER_COLUMNS_SQL} FROM silver"

STREAM_GOLD_COUNTS = f"""
WITH {normalization_ctes()}
SELECT commune, category AS service, count(*) AS total_requests, max(batch_date) AS last_batch FROM silver GROUP BY ALL
"""

STREAM_DROP_REDELIVERIES = (
    f"WITH {normalization_ctes()} SELECT DISTINCT {SILVER_COLUMNS_SQL} FROM silver"
)

STREAM_CURRENT_REQUESTS = f"""
SELECT {SILVER_COLUMNS_SQL}, id, ingested_at, count(*) OVER (PARTITION BY request_id) AS n_rows FROM served_requests
QUALIFY id = max(id) OVER (PARTITION BY request_id)
"""

STREAM_DAILY_COUNTS = """
SELECT request_timestamp::DATE AS request_date, category,
       count(*) FILTER (ingested_at <= request_timestamp + INTERVAL 168 HOURS) AS n_on_time,
       count(*) FILTER (ingested_at > request_timestamp + INTERVAL 168 HOURS) AS n_late
FROM served_requests WHERE request_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_REPORT_BURSTS = """
WITH marked AS (
    SELECT *, request_timestamp > lag(request_timestamp) OVER in_time + INTERVAL 6 HOURS AS follows_a_gap
    FROM silver_requests WHERE commune || neighborhood || category || request_timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY commune, neighborhood, category ORDER BY request_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_a_gap)
        OVER (PARTITION BY commune, neighborhood, category ORDER BY request_timestamp) AS burst_no
    FROM marked
)
SELECT commune, neighborhood, category, min(request_timestamp) AS burst_start, max(request_timestamp) AS burst_end,
       count(DISTINCT request_id) AS n_requests, count(*) AS n_rows
FROM numbered GROUP BY commune, neighborhood, category, burst_no HAVING n_requests >= 2
"""
