"""DuckDB reference queries for the rows each model scores and their ground truth, used to test the models."""

from civiclake.operators.sql import (
    CLOSED,
    CURRENT_ROWS_CTE,
    HAS_VALID_COORDINATES,
    normalization_ctes,
)


def _split_sql(label: str, key: str) -> str:
    return f"CASE WHEN coalesce({label}, '') = '' THEN 'unlabelled' WHEN {key} % 5 = 0 THEN 'test' ELSE 'train' END"


DESCRIBED_REQUESTS = f"""
WITH {normalization_ctes()} SELECT record_id, {_split_sql("category", "record_id")} AS split, category FROM silver
WHERE json_type(object, '/description') = 'VARCHAR' AND (object ->> '/description') != ''
"""

LOCATED_REQUESTS = f"""
WITH {CURRENT_ROWS_CTE}
SELECT request_id, {_split_sql("commune", "id")} AS split, commune FROM current_rows WHERE {HAS_VALID_COORDINATES}
"""

ZONED_REQUESTS = f"""
WITH {CURRENT_ROWS_CTE}
SELECT request_id, commune, latitude, longitude FROM current_rows WHERE commune != '' AND {HAS_VALID_COORDINATES}
"""

FIRST_SEEN_UNCLOSED = f"""
SELECT request_id,
       CASE WHEN ingested_at < '2025-09-01' THEN 'train' WHEN ingested_at < '2025-12-01' THEN 'test'
            ELSE 'recent' END AS split,
       if(split = 'recent', NULL, NOT EXISTS (FROM served_requests c WHERE c.request_id = f.request_id
          AND c.status IN {CLOSED} AND c.ingested_at::DATE <= f.ingested_at::DATE + 30)) AS is_slow
FROM (FROM served_requests QUALIFY id = min(id) OVER (PARTITION BY request_id)) f WHERE status NOT IN {CLOSED}
"""

VOLUME_WITH_RECENT_MEAN = f"""
WITH {CURRENT_ROWS_CTE}
SELECT commune, forecast_date, count(*) FILTER (day = forecast_date) AS actual_requests,
       count(*) FILTER (day BETWEEN '2025-11-03' AND '2025-11-30') / 28 AS recent_mean
FROM (SELECT commune, request_timestamp::DATE AS day, DATE '2025-12-01' + unnest(range(14))::INT AS forecast_date
      FROM current_rows WHERE commune IS NOT NULL)
GROUP BY ALL HAVING bool_or(day BETWEEN '2025-01-01' AND '2025-11-30')
"""

ACTUAL_VOLUME = f"SELECT * EXCLUDE (recent_mean) FROM ({VOLUME_WITH_RECENT_MEAN})"
