"""Shared DuckDB SQL fragments for the reference queries that define each job's expected output.

Each package keeps its reference queries in its ``sql`` module, and the tests compare job output against
them. They favor readability over performance. Most fragments are lists of common table expressions (CTEs).
"""

from civiclake.schemas import DETAIL_COLUMNS, SILVER_COLUMNS

SILVER_COLUMNS_SQL = ", ".join(SILVER_COLUMNS)
DETAIL_COLUMNS_SQL = ", ".join(DETAIL_COLUMNS)
CLOSED = "('closed', 'resolved', 'fermé', 'résolu')"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
FITS_COLUMN_WIDTHS = """greatest(length(request_id), length(status)) <= 50
    AND greatest(length(category), length(commune), length(neighborhood), 0) <= 100"""

CURRENT_ROWS_CTE = """current_rows AS (
    SELECT * FROM served_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id DESC) = 1
)"""


def json_type_sql(json_expr: str) -> str:
    """Build SQL for a string's JSON type, or null if it is not strict JSON.

    The extra check is needed because DuckDB accepts ``[1,]`` and ``NaN``.
    """
    without_strings = rf"""regexp_replace({json_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[}}\]]|(?i:nan|inf)')"
    return f"CASE WHEN json_valid({json_expr}) AND NOT {is_nonstandard} THEN json_type({json_expr}) END"


def distance_metres_sql(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Build SQL for the great-circle (haversine) distance between two points, in metres."""
    return f"""2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
        * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)))))"""


def latest_versions_sql(table: str) -> str:
    """Build a query for the latest row of each request in a silver table."""
    return f"""SELECT {SILVER_COLUMNS_SQL}, count(*) OVER (PARTITION BY request_id) AS n_rows FROM {table}
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY request_timestamp DESC NULLS LAST, category, status, commune, neighborhood, latitude, longitude) = 1"""


def json_objects_cte(source_table: str = "bronze_documents") -> str:
    """Build the ``documents`` CTE, adding an ``object`` column: ``doc`` if it is a single JSON object, else null."""
    return f"documents AS (SELECT *, CASE WHEN {json_type_sql('doc')} = 'OBJECT' THEN doc END AS object FROM {source_table})"


def normalization_ctes(
    source_table: str = "bronze_documents", edition: str = "current"
) -> str:
    """Build the normalization CTEs, ending in ``classified`` and ``silver``.

    ``classified`` has every document's request columns and rejection ``reason``; ``silver`` has the accepted rows.
    """
    number_pattern = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
    return rf"""{json_objects_cte(source_table)},
rules AS (
    SELECT *, '/' || replace(replace(replace(entry, '~', '~0'), '/', '~1'), '.', '/') AS pointer
    FROM mapping_catalog WHERE edition = '{edition}'
),
present AS (
    SELECT record_id, target_field, priority, entry, axis_order, json_extract_string(object, pointer) AS value
    FROM documents JOIN rules ON json_type(object, pointer) NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
winners AS (
    SELECT * FROM present QUALIFY row_number() OVER (PARTITION BY record_id, target_field ORDER BY priority) = 1
),
patterns AS (
    SELECT priority, entry, replace(entry, '''', '') AS layout,
           regexp_replace(replace(regexp_escape(layout), 'SSSSSS', '[0-9]{{1,6}}'), '[yMdHms]', '[0-9]', 'g') AS shape
    FROM rules WHERE target_field = 'date_format'
),
dated AS (
    SELECT record_id, present.priority, patterns.priority AS step, patterns.entry AS reading,
           [if(contains(layout, piece), substr(value, strpos(layout, piece), length(piece)), '00')
            FOR piece IN ['yyyy', 'MM', 'dd', 'HH', 'mm', 'ss', 'SSSSSS']] AS p
    FROM present JOIN patterns ON target_field = 'request_timestamp' AND regexp_full_match(value, shape)
),
epochs AS (
    SELECT record_id, priority, try_cast(value AS DOUBLE) AS rounded,
           regexp_extract(value, '^\s*[+-]?(\d*)', 1) AS whole, regexp_extract(value, '\.(\d*)', 1) AS fraction,
           length(whole) + coalesce(try_cast(regexp_extract(value, '[eE]([+-]?\d+)', 1) AS SMALLINT), 0) AS point
    FROM present WHERE target_field = 'request_timestamp' AND regexp_full_match(value, {number_pattern})
),
attempts AS (
    SELECT record_id, priority, -2147483648 AS step, 'epoch' AS reading,
           try(make_timestamp(('0' || rpad(whole || fraction, point::INT, '0'))::BIGINT
                              * sign(rounded) * 1000000)) AS time
    FROM epochs
    UNION ALL
    SELECT record_id, priority, step, reading,
           try_cast(printf('%s-%s-%s %s:%s:%s.%s', p[1], p[2], p[3], p[4], p[5], p[6], p[7]) AS TIMESTAMP)
    FROM dated WHERE p[4] < '24'
),
readings AS (SELECT * FROM attempts WHERE year(time) BETWEEN 1 AND 9999),
times AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY priority, step) = 1),
axes AS (
    SELECT record_id, coalesce(axis_order = 'lon,lat', false)::INT AS flipped,
           [if(regexp_full_match(piece, {number_pattern}) AND contains(value, ','), try_cast(piece AS DOUBLE), NULL)
            FOR piece IN string_split(value, ',')] AS numbers
    FROM winners WHERE target_field = 'geo'
),
positions AS (
    SELECT record_id, if(abs(numbers[1 + flipped]) <= 90, numbers[1 + flipped], NULL) AS latitude,
           if(abs(numbers[2 - flipped]) <= 180, numbers[2 - flipped], NULL) AS longitude
    FROM axes
),
locations AS (
    SELECT record_id, string_split(json_extract_string(object, '/localisation'), ' - ') AS pieces FROM documents
    WHERE json_type(object, '/localisation') = 'VARCHAR' AND len(pieces) > 1
),
mapped AS (
    SELECT record_id,
           min(value) FILTER (target_field = 'request_id') AS request_id,
           min(value) FILTER (target_field = 'category') AS category,
           min(value) FILTER (target_field = 'status') AS status,
           coalesce(min(value) FILTER (target_field = 'commune'), min(trim(pieces[2], ' '))) AS commune,
           coalesce(min(value) FILTER (target_field = 'neighborhood'), min(trim(pieces[1], ' '))) AS neighborhood
    FROM documents LEFT JOIN winners USING (record_id) LEFT JOIN locations USING (record_id)
    WHERE object IS NOT NULL GROUP BY record_id
),
classified AS (
    SELECT documents.*, request_id, lower(category) AS category, lower(status) AS status, commune, neighborhood,
           time AS request_timestamp, latitude, longitude,
           CASE WHEN object IS NULL THEN 'malformed_json' WHEN request_id IS NULL THEN 'missing_id' END AS reason
    FROM documents LEFT JOIN mapped USING (record_id) LEFT JOIN times USING (record_id)
         LEFT JOIN positions USING (record_id)
),
silver AS (SELECT * FROM classified WHERE reason IS NULL)"""


def components_cte(nodes: str, edges: str) -> str:
    """Build the recursive CTEs that compute connected ``components``.

    Each ``node`` is labeled with the smallest node reachable through the bidirectional ``edges (a, b)``.
    """
    return f"""reached(node, other) AS (
    SELECT node, node FROM {nodes}
    UNION
    SELECT reached.node, {edges}.b FROM reached JOIN {edges} ON reached.other = {edges}.a
),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)"""


FIELDS_CTE = """fields(record_id, path, depth, value) AS (
    SELECT record_id, NULL::VARCHAR, 0, object::JSON FROM documents WHERE object IS NOT NULL
    UNION ALL
    SELECT record_id, concat_ws('.', path, key), depth + 1,
           json_extract(value, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(list_distinct(json_keys(value))) AS key FROM fields) WHERE NOT contains(key, '.')
),
typed_fields AS (
    SELECT *, CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                   ELSE 'number' END AS kind
    FROM fields WHERE depth > 0
)"""

STORED_FILES_CTE = """stored_files AS (
    SELECT * FROM landing_files WHERE file_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, filename ORDER BY upload_id DESC) = 1
)"""


def file_records_cte(uploads_table: str) -> str:
    """Build the ``records`` CTE, which splits each upload into numbered raw records."""
    return rf"""split_files AS (
    SELECT upload_id, filename, run_date,
           CASE WHEN NOT regexp_matches(file_text, '[^ \t\r\n]') THEN []
                WHEN ends_with(filename, '.jsonl')
                    THEN [line FOR line IN string_split_regex(file_text, '\r?\n') IF regexp_matches(line, '[^ \t\r\n]')]
                WHEN {json_type_sql("file_text")} = 'ARRAY'
                    THEN [coalesce(element::VARCHAR, 'null') FOR element IN json_extract(file_text, '$[*]')]
                ELSE [file_text] END AS docs
    FROM (SELECT * REPLACE (regexp_replace(file_text, '^\x{{FEFF}}', '') AS file_text) FROM {uploads_table})
    WHERE file_text IS NOT NULL
),
records AS (
    SELECT *, upload_id || ':' || record_no AS record_id
    FROM (SELECT * EXCLUDE (docs), unnest(docs) AS doc, generate_subscripts(docs, 1) AS record_no FROM split_files)
)"""
