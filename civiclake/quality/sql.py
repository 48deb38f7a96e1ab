"""DuckDB reference queries that the tests use to verify the results of the quality checks."""

from civiclake.operators.sql import (
    DETAIL_COLUMNS_SQL,
    FIELDS_CTE,
    SILVER_COLUMNS_SQL,
    normalization_ctes,
    json_objects_cte,
)
from civiclake.schemas import SILVER_COLUMNS

SPLIT_LOCATION = f"""
WITH {normalization_ctes()}
SELECT record_id, object ->> '/localisation' AS location_text, trim(pieces[1], ' ') AS neighborhood,
       trim(pieces[2], ' ') AS commune
FROM documents LEFT JOIN locations USING (record_id)
WHERE json_type(object, '/localisation') NOT IN ('NULL', 'OBJECT', 'ARRAY')
"""

NULL_FILL_MISSING = f"WITH {normalization_ctes(edition='minimal')} SELECT record_id, {SILVER_COLUMNS_SQL} FROM silver"

DATE_FORMAT_USAGE = f"""
WITH {normalization_ctes()}
SELECT reading, count(time) AS n_docs, min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'epoch' AS reading UNION SELECT entry FROM patterns) LEFT JOIN times USING (reading) GROUP BY reading
"""

ALIAS_MAPPING = f"WITH {normalization_ctes()} SELECT * FROM mapped"

REQUEST_TIME_PARSING = f"""
WITH {normalization_ctes()}
SELECT record_id, time AS request_timestamp, entry AS source_path, reading
FROM mapped LEFT JOIN times USING (record_id)
     LEFT JOIN rules ON target_field = 'request_timestamp' AND rules.priority = times.priority
"""

COORDINATE_PARSING = f"""
WITH {normalization_ctes()}
SELECT record_id, latitude, longitude,
       CASE WHEN positions.record_id IS NULL THEN 'absent' WHEN latitude + longitude IS NOT NULL THEN 'both'
            WHEN coalesce(latitude, longitude) IS NOT NULL THEN 'one_axis' ELSE 'unusable' END AS verdict
FROM mapped LEFT JOIN positions USING (record_id)
"""

_IS_MAPPED = """path = 'localisation'
    OR path IN (SELECT entry FROM mapping_catalog WHERE edition = 'current' AND target_field != 'date_format')"""

SCHEMA_PROFILE = f"""
WITH RECURSIVE {json_objects_cte()}, {FIELDS_CTE}
SELECT *, {_IS_MAPPED} AS is_mapped
FROM (SELECT path, count(*) AS n_docs, count(*) FILTER (kind = 'null') AS n_null FROM typed_fields
      WHERE depth <= 3 GROUP BY path)
"""

SCHEMA_INFERENCE = rf"""
WITH RECURSIVE {json_objects_cte()}, {FIELDS_CTE},
paths AS (
    SELECT path, count(DISTINCT nullif(kind, 'null')) AS n_kinds, min(nullif(kind, 'null')) AS only_kind,
           bool_and(regexp_full_match(value, '-?\d+') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL)
               FILTER (kind = 'number') AS is_integer
    FROM typed_fields GROUP BY path
),
merged AS (
    SELECT path, CASE WHEN n_kinds = 0 THEN 'null' WHEN n_kinds > 1 THEN 'string'
                      WHEN only_kind = 'object' THEN 'struct'
                      WHEN only_kind = 'number' THEN if(is_integer, 'bigint', 'double')
                      ELSE only_kind END AS merged_type,
           n_kinds > 1 AS is_mixed
    FROM paths
)
SELECT * FROM merged m
WHERE NOT EXISTS (FROM merged above WHERE starts_with(m.path, above.path || '.') AND above.merged_type != 'struct')
"""

SCHEMA_DRIFT = f"""
WITH RECURSIVE {json_objects_cte()}, {FIELDS_CTE}
SELECT path, kind AS value_kind, count(*) AS n_docs, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT batch_date) AS n_batches,
       first_batch > (SELECT min(batch_date) FROM bronze_documents) AS appeared,
       last_batch < (SELECT max(batch_date) FROM bronze_documents) AS vanished
FROM typed_fields JOIN bronze_documents USING (record_id) WHERE depth <= 3 AND kind != 'null' GROUP BY path, kind
"""

EXACT_FIELD_CARDINALITY = f"""
WITH RECURSIVE {json_objects_cte()}, {FIELDS_CTE}
SELECT path, count(*) AS n_values, count(DISTINCT value ->> '$') AS n_distinct, max(length(value ->> '$')) AS max_length
FROM typed_fields WHERE depth <= 3 AND kind = 'string' GROUP BY path
"""

RECORD_LAYOUTS = f"""
WITH {normalization_ctes()}
SELECT coalesce(array_to_string(list_sort(list_distinct(json_keys(object))), ','), '') AS layout, count(*) AS n_docs,
       count(DISTINCT source_file) AS n_files, count(request_id) AS n_kept,
       count(request_id || category || commune || request_timestamp) AS n_complete, min(record_id) AS example_record_id
FROM classified WHERE object IS NOT NULL GROUP BY ALL
"""

ALIAS_USAGE = f"""
WITH {normalization_ctes()}
SELECT r.target_field, r.priority, r.entry AS path, count(p.value) AS n_present,
       count(*) FILTER (p.priority = w.priority) AS n_won, count(*) FILTER (p.value != w.value) AS n_conflicting
FROM rules r LEFT JOIN present p ON (p.target_field, p.priority) = (r.target_field, r.priority)
     LEFT JOIN winners w ON w.record_id = p.record_id AND w.target_field = p.target_field
WHERE r.target_field IN ('request_id', 'category', 'status', 'commune', 'neighborhood') GROUP BY ALL
"""

ALIAS_CANDIDATES = f"""
WITH RECURSIVE {normalization_ctes()}, {FIELDS_CTE},
targets AS (
    SELECT record_id, unnest(['category', 'status', 'commune', 'neighborhood']) AS target_field,
           lower(trim(unnest([category, status, commune, neighborhood]), ' ')) AS known
    FROM mapped
),
candidates AS (
    SELECT record_id, path, lower(trim(value ->> '$', ' ')) AS word FROM typed_fields
    WHERE depth <= 3 AND kind = 'string' AND word != '' AND NOT ({_IS_MAPPED})
),
vocabulary AS (SELECT DISTINCT target_field, known AS word, true AS matches FROM targets)
SELECT path, target_field, count(*) AS n_values, count(matches) AS n_matching,
       count(matches) FILTER (known IS NULL) AS n_would_fill
FROM candidates JOIN targets USING (record_id) LEFT JOIN vocabulary USING (target_field, word)
GROUP BY ALL HAVING 2 * n_matching >= n_values
"""

_COLUMN_IMPACT = """
SELECT '{0}' AS column_name, count(*) FILTER (old.{0} IS NULL AND new.{0} IS NOT NULL) AS n_gained,
       count(*) FILTER (old.{0} IS NOT NULL AND new.{0} IS NULL) AS n_lost,
       count(*) FILTER (old.{0} != new.{0}) AS n_changed,
       count(*) FILTER (old.{0} IS NOT DISTINCT FROM new.{0}) AS n_same
FROM bronze_documents LEFT JOIN old USING (record_id) LEFT JOIN new USING (record_id)
"""

CATALOG_CHANGE_IMPACT = f"""
WITH old AS (WITH {normalization_ctes()} SELECT record_id, {SILVER_COLUMNS_SQL} FROM silver),
new AS (WITH {normalization_ctes(edition="proposed")} SELECT record_id, {SILVER_COLUMNS_SQL} FROM silver)
{"UNION ALL".join(map(_COLUMN_IMPACT.format, SILVER_COLUMNS))}
"""

CATALOG_COVERAGE = " UNION ALL ".join(f"""(WITH {normalization_ctes(edition=edition)}
SELECT '{edition}' AS edition, count(*) AS n_kept, count(category) AS n_category, count(status) AS n_status,
       count(commune) AS n_commune, count(neighborhood) AS n_neighborhood, count(request_timestamp) AS n_timestamp,
       count(latitude) AS n_latitude, count(longitude) AS n_longitude
FROM silver)""" for edition in ("current", "proposed", "minimal"))

UNREADABLE_DATE_SHAPES = f"""
WITH {normalization_ctes()}
SELECT entry AS path, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(DISTINCT record_id) AS n_docs,
       count(DISTINCT record_id) FILTER (record_id NOT IN (SELECT record_id FROM times)) AS n_without_time,
       min(value) AS example
FROM present ANTI JOIN readings USING (record_id, priority) WHERE target_field = 'request_timestamp' GROUP BY 1, 2
"""

BATCH_QUALITY = f"""
WITH {normalization_ctes()}
SELECT batch_date, count(*) AS n_read, count(*) FILTER (reason = 'malformed_json') AS n_malformed,
       count(*) FILTER (reason = 'missing_id') AS n_missing_id, count(*) FILTER (reason IS NULL) AS n_kept,
       n_kept - count(DISTINCT request_id) AS n_repeated_ids,
       avg(if(category != '', 1, 0)) FILTER (reason IS NULL) AS category_share,
       avg(if(status != '', 1, 0)) FILTER (reason IS NULL) AS status_share,
       avg(if(commune != '', 1, 0)) FILTER (reason IS NULL) AS commune_share,
       avg(if(request_timestamp IS NULL, 0, 1)) FILTER (reason IS NULL) AS time_share,
       avg(if(latitude + longitude IS NULL, 0, 1)) FILTER (reason IS NULL) AS located_share
FROM classified GROUP BY batch_date
"""

LATE_ARRIVALS = f"""
WITH {normalization_ctes()},
delays AS (SELECT split_part(source_file, '.', 1) AS feed, batch_date - request_timestamp::DATE AS delay FROM silver),
bands AS (
    SELECT feed, CASE WHEN delay > 30 THEN 'over_30' WHEN delay > 7 THEN '8-30' WHEN delay > 1 THEN '2-7'
                      WHEN delay >= 0 THEN '0-1' WHEN delay < 0 THEN 'future' ELSE 'unknown' END AS delay_band,
           count(*) AS n_docs
    FROM delays GROUP BY ALL
)
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY feed) AS feed_share FROM bands
"""

ROWS_PER_ID = f"WITH {normalization_ctes()} SELECT request_id, count(*) AS n_rows FROM silver GROUP BY request_id"

LOAD_MONITORING = """
SELECT bucket, ingested_at::DATE AS load_date, count(*) AS n_files, count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'failed') AS n_failed, n_files - n_loaded - n_failed AS n_other,
       coalesce(sum(l.read_rows), 0)::BIGINT AS read_rows, coalesce(sum(l.rows_written), 0)::BIGINT AS rows_written,
       coalesce(sum(l.bad_records), 0)::BIGINT AS bad_records,
       count(*) FILTER (l.read_rows != l.rows_written::BIGINT + l.bad_records) AS n_unbalanced,
       coalesce(sum(l.bad_records), 0) / nullif(sum(l.read_rows), 0) AS bad_share
FROM load_log l GROUP BY 1, 2
"""

FEED_SILENCES = """
WITH deliveries AS (
    SELECT split_part(source_file, '.', 1) AS feed, batch_date, count(*) AS n FROM bronze_documents GROUP BY ALL
),
days AS (SELECT min(batch_date) + unnest(range(max(batch_date) - min(batch_date) + 1))::INT AS day FROM deliveries),
silent AS (
    SELECT feed, day, max(batch_date) FILTER (batch_date <= day) AS since, day > max(batch_date) AS is_ongoing,
           median(n) AS usual_docs
    FROM deliveries, days GROUP BY feed, day HAVING since < day
)
SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, is_ongoing, usual_docs
FROM silent GROUP BY feed, since, is_ongoing, usual_docs
"""

LOAD_COMPOSITION = f"""
WITH marked AS (
    SELECT ingested_at, lag(id) OVER history IS NULL AS is_new,
           row({DETAIL_COLUMNS_SQL}) IS NOT DISTINCT FROM lag(row({DETAIL_COLUMNS_SQL})) OVER history AS is_copy
    FROM served_requests WINDOW history AS (PARTITION BY request_id ORDER BY id)
)
SELECT ingested_at, count(*) AS n_rows, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (NOT is_new AND NOT is_copy) AS n_changed, count(*) FILTER (is_copy) AS n_copies,
       n_copies / n_rows AS copy_share
FROM marked GROUP BY ingested_at
"""

_SAME_REQUEST_AND_GROUP = """a.request_id = b.request_id
        AND a.commune IS NOT DISTINCT FROM b.commune AND a.category IS NOT DISTINCT FROM b.category"""

SERVING_RECONCILIATION = f"""
WITH fates AS (
    SELECT commune, category, 'silver' AS side,
           EXISTS (FROM served_requests b WHERE {_SAME_REQUEST_AND_GROUP}) AS is_here,
           request_id IN (SELECT request_id FROM served_requests) AS is_known
    FROM silver_previous a
    UNION ALL
    SELECT commune, category, 'served', EXISTS (FROM silver_previous b WHERE {_SAME_REQUEST_AND_GROUP}),
           request_id IN (SELECT request_id FROM silver_previous)
    FROM served_requests a
)
SELECT commune, category AS service,
       count(*) FILTER (side = 'silver') AS silver_rows, count(*) FILTER (side = 'served') AS served_rows,
       count(*) FILTER (side = 'silver' AND NOT is_known) AS n_never_served,
       count(*) FILTER (side = 'silver' AND is_known AND NOT is_here) AS n_served_elsewhere,
       count(*) FILTER (side = 'served' AND NOT is_known) AS n_not_in_silver,
       count(*) FILTER (side = 'served' AND is_known AND NOT is_here) AS n_silver_elsewhere,
       count(*) FILTER (side = 'served' AND is_here) - count(*) FILTER (side = 'silver' AND is_here) AS n_surplus
FROM fates GROUP BY commune, category
"""
