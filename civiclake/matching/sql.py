"""DuckDB reference queries that the tests use as the expected output of the matching jobs."""

from civiclake.operators.sql import (
    CURRENT_ROWS_CTE,
    HAS_VALID_COORDINATES,
    components_cte,
    latest_versions_sql,
    distance_metres_sql,
)
from civiclake.schemas import DETAIL_COLUMNS

DEDUPE_LATEST = latest_versions_sql("silver_requests")

MERGE_DUPLICATES = """
SELECT request_id, arg_max(nullif(category, ''), id) AS category, arg_max(nullif(status, ''), id) AS status,
       arg_max(nullif(commune, ''), id) AS commune, arg_max(nullif(neighborhood, ''), id) AS neighborhood,
       arg_max(request_timestamp, id) AS request_timestamp,
       arg_max(s.latitude, id) FILTER (s.longitude IS NOT NULL) AS latitude,
       arg_max(s.longitude, id) FILTER (s.latitude IS NOT NULL) AS longitude,
       count(*) AS n_rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM served_requests s GROUP BY request_id
"""

ID_COLLISIONS = """
SELECT request_id, count(*) AS n_rows, count(DISTINCT nullif(lower(trim(category, ' ')), '')) AS n_categories,
       count(DISTINCT nullif(lower(trim(commune, ' ')), '')) AS n_communes,
       min(request_timestamp) AS first_time, max(request_timestamp) AS last_time
FROM silver_requests GROUP BY request_id HAVING n_categories > 1 OR n_communes > 1
"""

_DIFFERENCES = ", ".join(
    f"if(old.{column} IS DISTINCT FROM new.{column}, '{column}', NULL)"
    for column in DETAIL_COLUMNS
)

SNAPSHOT_DIFF = f"""
WITH old AS ({latest_versions_sql("silver_previous")}), new AS ({latest_versions_sql("silver_requests")})
SELECT request_id,
       CASE WHEN old.n_rows IS NULL THEN 'added' WHEN new.n_rows IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_DIFFERENCES}), NULL) AS changed_columns,
       old.status AS old_status, new.status AS new_status
FROM old FULL JOIN new USING (request_id) WHERE changed_columns IS DISTINCT FROM ''
"""

_REPORT_LINKS_CTES = f"""{CURRENT_ROWS_CTE},
reports AS MATERIALIZED (SELECT *, epoch_us(request_timestamp) AS t FROM current_rows WHERE {HAS_VALID_COORDINATES}),
links AS (
    SELECT p.request_id AS a, q.request_id AS b, p.category,
           {distance_metres_sql("p.latitude", "p.longitude", "q.latitude", "q.longitude")} AS distance_m,
           abs(p.t - q.t) / 3600000000 AS hours_apart
    FROM reports p JOIN reports q ON p.category = q.category AND q.t BETWEEN p.t - 172800000000 AND p.t + 172800000000
    WHERE distance_m <= 50
)"""

DUPLICATE_REPORT_PAIRS = f"""
WITH {_REPORT_LINKS_CTES}
SELECT a AS request_id_a, b AS request_id_b, category, distance_m, hours_apart FROM links WHERE a < b
"""

INCIDENT_CLUSTERS = f"""
WITH RECURSIVE {_REPORT_LINKS_CTES},
requests AS (SELECT request_id AS node, request_timestamp FROM current_rows),
{components_cte("requests", "links")}
SELECT node AS request_id, component AS incident_id, count(*) OVER incident AS incident_size,
       min(request_timestamp) OVER incident AS first_reported
FROM requests JOIN components USING (node) WINDOW incident AS (PARTITION BY component)
"""

COMMUNE_SPELLINGS = """
WITH spellings AS (
    SELECT commune, count(*) AS n_rows, lower(trim(strip_accents(commune), ' ')) AS plain FROM silver_requests
    WHERE commune IS NOT NULL GROUP BY commune
)
SELECT commune, n_rows, first(commune) OVER (PARTITION BY plain ORDER BY n_rows DESC, commune) AS usual_spelling,
       (sum(n_rows) OVER (PARTITION BY plain))::BIGINT AS group_rows
FROM spellings
"""

NEIGHBORHOOD_TYPO_CLUSTERS = f"""
WITH RECURSIVE spellings AS (
    SELECT commune, neighborhood, count(*) AS n_rows, lower(trim(neighborhood, ' ')) AS name,
           [commune, neighborhood] AS node
    FROM silver_requests WHERE commune != '' AND neighborhood != '' GROUP BY commune, neighborhood
),
links AS (
    SELECT p.node AS a, q.node AS b FROM spellings p JOIN spellings q USING (commune)
    WHERE abs(length(p.name) - length(q.name)) <= 1 AND list_bool_or([
        left(p.name, same) = left(q.name, same)
            AND (p.name[same + 2:] IN (q.name[same + 1:], q.name[same + 2:]) OR p.name[same + 1:] = q.name[same + 2:])
        FOR same IN range(length(p.name) + 1)])
),
{components_cte("spellings", "links")}
SELECT commune, neighborhood, n_rows,
       first(neighborhood) OVER (PARTITION BY component ORDER BY n_rows DESC, neighborhood) AS usual_spelling,
       count(*) OVER (PARTITION BY component) AS n_spellings
FROM spellings JOIN components USING (node)
"""
