"""DuckDB reference queries that define the expected output of each report for the tests."""

from civiclake.operators.sql import (
    CLOSED,
    CURRENT_ROWS_CTE,
    HAS_VALID_COORDINATES,
    components_cte,
    distance_metres_sql,
)

LOOKUP_TIME_RANGE = """
SELECT * FROM served_requests WHERE request_timestamp >= '2025-06-01' AND request_timestamp < '2025-07-01'
"""

LOOKUP_BBOX = """
SELECT * FROM served_requests WHERE longitude BETWEEN 1.22 AND 1.28 AND latitude BETWEEN 6.17 AND 6.23
"""

LOOKUP_LABELS = """
SELECT 'status' AS lookup_name, * FROM served_requests WHERE status IN ('open', 'ouvert')
UNION ALL SELECT 'category', * FROM served_requests WHERE category IN ('lighting', 'éclairage')
UNION ALL SELECT 'both', * FROM served_requests
          WHERE status IN ('open', 'ouvert') AND category IN ('lighting', 'éclairage')
"""

LOOKUP_RADIUS = f"""
SELECT id, request_id, category, status, latitude, longitude,
       CASE WHEN {HAS_VALID_COORDINATES} THEN {distance_metres_sql("6.2", "1.25", "latitude", "longitude")} END AS distance_m
FROM served_requests WHERE distance_m <= 3000
"""

_DAILY_COUNTS_CTES = f"""{CURRENT_ROWS_CTE},
days AS (
    SELECT commune, request_timestamp::DATE AS request_date, count(*) AS n_requests FROM current_rows
    WHERE request_timestamp IS NOT NULL GROUP BY ALL
)"""

DAILY_REQUEST_VOLUME = f"""
WITH {_DAILY_COUNTS_CTES}
SELECT *, (sum(n_requests) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS last_7_days,
       (sum(n_requests) OVER calendar)::BIGINT AS running_total
FROM days WINDOW calendar AS (PARTITION BY commune ORDER BY request_date)
"""

VOLUME_SPIKES = f"""
WITH {_DAILY_COUNTS_CTES},
compared AS (
    SELECT *, (SELECT coalesce(sum(n_requests), 0)::BIGINT FROM days p
               WHERE p.commune = d.commune AND d.request_date - p.request_date BETWEEN 1 AND 28) AS prior_28_days
    FROM days d WHERE commune IS NOT NULL AND n_requests >= 3
)
SELECT *, 28 * n_requests / nullif(prior_28_days, 0) AS times_usual
FROM compared WHERE 28 * n_requests > 3 * prior_28_days
"""

MONTHLY_SERVICE_TREND = f"""
WITH {CURRENT_ROWS_CTE},
months AS (
    SELECT category, date_trunc('month', request_timestamp)::DATE AS month_start, count(*) AS n_requests
    FROM current_rows WHERE request_timestamp IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.n_requests / sum(m.n_requests) OVER (PARTITION BY m.month_start) AS month_share,
       coalesce(p.n_requests, 0) AS previous_month, (m.n_requests - p.n_requests) / p.n_requests AS growth
FROM months m LEFT JOIN months p
     ON p.category IS NOT DISTINCT FROM m.category AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

_TOP_CATEGORY = "first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category"

TOP_NEIGHBORHOODS = f"""
WITH {CURRENT_ROWS_CTE},
places AS (
    SELECT commune, neighborhood, sum(n)::BIGINT AS n_requests, {_TOP_CATEGORY}
    FROM (SELECT commune, neighborhood, category, count(*) AS n FROM current_rows GROUP BY ALL)
    WHERE commune IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL
)
SELECT commune, neighborhood,
       (row_number() OVER (PARTITION BY commune ORDER BY n_requests DESC, neighborhood))::INT AS place_rank,
       n_requests, n_requests / sum(n_requests) OVER (PARTITION BY commune) AS commune_share, top_category
FROM places QUALIFY place_rank <= 5
"""

AREA_SERVICE_ROLLUP = """
SELECT grain, commune, neighborhood, service, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM (
    SELECT 'neighborhood_service' AS grain, commune, neighborhood, category AS service, request_id FROM served_requests
    UNION ALL SELECT 'neighborhood', commune, neighborhood, NULL, request_id FROM served_requests
    UNION ALL SELECT 'commune_service', commune, NULL, category, request_id FROM served_requests
    UNION ALL SELECT 'commune', commune, NULL, NULL, request_id FROM served_requests
    UNION ALL SELECT 'service', NULL, NULL, category, request_id FROM served_requests
    UNION ALL SELECT 'all', NULL, NULL, NULL, request_id FROM served_requests
)
GROUP BY ALL
"""

STATUS_BREAKDOWN = f"""
WITH {CURRENT_ROWS_CTE}
SELECT commune, category, status, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY commune, category) AS status_share
FROM current_rows GROUP BY commune, category, status
"""

STATUS_HISTORY = """
WITH marked AS (
    SELECT *, lag(status) OVER history AS previous_status, row_number() OVER history AS place,
           count(*) OVER (PARTITION BY request_id) AS n_places
    FROM served_requests WHERE status IS NOT NULL WINDOW history AS (PARTITION BY request_id ORDER BY id)
)
SELECT request_id, row_number() OVER periods AS period_no, status, previous_status, ingested_at AS valid_from,
       lead(ingested_at) OVER periods AS valid_to, coalesce(lead(place) OVER periods, n_places + 1) - place AS n_rows
FROM marked WHERE status IS DISTINCT FROM previous_status WINDOW periods AS (PARTITION BY request_id ORDER BY id)
"""

STATUS_TRANSITIONS = f"""
SELECT previous_status, status, count(*) AS n_periods, count(valid_to) AS n_ended,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 86400000000) AS mean_days
FROM ({STATUS_HISTORY}) GROUP BY ALL
"""

OPEN_BACKLOG_AGE = f"""
WITH {CURRENT_ROWS_CTE},
waiting AS (
    SELECT *, if(request_timestamp::DATE <= '2026-01-01', DATE '2026-01-01' - request_timestamp::DATE, NULL) AS age
    FROM current_rows WHERE status NOT IN {CLOSED}
)
SELECT commune, category, count(*) AS n_open, count(*) FILTER (age BETWEEN 0 AND 7) AS n_0_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS n_8_30, count(*) FILTER (age BETWEEN 31 AND 90) AS n_31_90,
       count(*) FILTER (age > 90) AS n_over_90, count(*) - count(age) AS n_unknown, median(age) AS median_age_days
FROM waiting GROUP BY ALL
"""

BACKLOG_OVER_TIME = f"""
WITH dates AS (SELECT DISTINCT ingested_at::DATE AS load_date FROM served_requests),
spans AS (
    SELECT *, lead(ingested_at::DATE) OVER (PARTITION BY request_id ORDER BY ingested_at, id) AS superseded_on
    FROM served_requests
),
open_counts AS (
    SELECT commune, load_date, count(*) AS n
    FROM spans JOIN dates ON load_date >= ingested_at::DATE AND load_date < coalesce(superseded_on, 'infinity'::DATE)
    WHERE status NOT IN {CLOSED} GROUP BY ALL
),
grid AS (
    SELECT commune, unnest((SELECT list(load_date) FROM dates)) AS load_date
    FROM (SELECT DISTINCT commune FROM served_requests)
)
SELECT g.*, coalesce(n, 0) AS n_open,
       coalesce(n, 0) - coalesce(lag(n) OVER (PARTITION BY g.commune ORDER BY g.load_date), 0) AS net_change
FROM grid g LEFT JOIN open_counts o ON o.commune IS NOT DISTINCT FROM g.commune AND o.load_date = g.load_date
"""

RESOLUTION_TIMES = f"""
WITH closings AS (
    SELECT *, (epoch_us(ingested_at) - epoch_us(request_timestamp)) / 86400000000 AS duration FROM served_requests
    WHERE status IN {CLOSED} QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
)
SELECT commune, category, count(*) AS n_closed, avg(duration) AS mean_days, median(duration) AS median_days,
       quantile_cont(duration, 0.9) AS p90_days
FROM closings WHERE duration >= 0 GROUP BY ALL
"""

_LOCATED_CTES = f"{CURRENT_ROWS_CTE}, located AS MATERIALIZED (SELECT * FROM current_rows WHERE {HAS_VALID_COORDINATES})"

REQUEST_HEAT_GRID = f"""
WITH {_LOCATED_CTES},
counts AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
           floor(longitude * cells_per_degree)::BIGINT AS cell_x, category, count(*) AS n
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM located) GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS n_requests, {_TOP_CATEGORY} FROM counts GROUP BY ALL
"""

RECURRING_FAULT_SITES = f"""
WITH {_LOCATED_CTES},
sites AS (
    SELECT floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x, category,
           count(DISTINCT date_trunc('month', request_timestamp)) AS n_months, count(*) AS n_requests,
           min(request_timestamp) AS first_time, max(request_timestamp) AS last_time
    FROM located WHERE category IS NOT NULL AND request_timestamp IS NOT NULL GROUP BY ALL
)
SELECT cell_y, cell_x, category,
       (row_number() OVER (ORDER BY n_months DESC, n_requests DESC, cell_y, cell_x, category))::INT AS site_rank,
       n_months, n_requests, first_time, last_time
FROM sites QUALIFY site_rank <= 100
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {_LOCATED_CTES},
cells AS (
    SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x, count(*) AS n_requests
    FROM located GROUP BY ALL
),
busy AS (SELECT *, [cell_y, cell_x] AS node FROM cells
         QUALIFY n_requests * count(*) OVER () >= 2 * sum(n_requests) OVER ()),
links AS (
    SELECT p.node AS a, q.node AS b FROM busy p
    JOIN busy q ON abs(p.cell_y - q.cell_y) <= 1 AND abs(p.cell_x - q.cell_x) <= 1
),
{components_cte("busy", "links")}
SELECT cell_y, cell_x, n_requests, component[1] AS region_y, component[2] AS region_x,
       count(*) OVER region AS region_cells, (sum(n_requests) OVER region)::BIGINT AS region_requests
FROM busy JOIN components USING (node) WINDOW region AS (PARTITION BY component)
"""

COORDINATE_OUTLIERS = f"""
WITH centred AS MATERIALIZED (
    SELECT *, median(latitude) OVER (PARTITION BY commune) AS y, median(longitude) OVER (PARTITION BY commune) AS x
    FROM served_requests WHERE commune != '' AND {HAS_VALID_COORDINATES}
)
SELECT id, commune, latitude, longitude, {distance_metres_sql("latitude", "longitude", "y", "x")} / 1000 AS distance_km,
       abs(longitude) <= 90 AND {distance_metres_sql("longitude", "latitude", "y", "x")} <= 25000 AS looks_swapped
FROM centred WHERE distance_km > 25
"""

EXACT_DISTINCT_REQUESTS = """
SELECT commune, load_month, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM (SELECT *, unnest([strftime(ingested_at, '%Y-%m'), 'all']) AS load_month FROM served_requests) GROUP BY ALL
"""

SORTED_LOAD_DELAYS = """
SELECT category, list_sort(list((epoch_us(ingested_at) - epoch_us(request_timestamp)) / 3600000000)) AS delays
FROM (SELECT * FROM served_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1)
WHERE request_timestamp IS NOT NULL GROUP BY category
"""
