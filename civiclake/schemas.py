"""Table schemas and column lists. All timestamps are ``timestamp_ntz`` values in UTC."""

TEXT_COLUMNS = ("request_id", "category", "status", "commune", "neighborhood")
SILVER_COLUMNS = (*TEXT_COLUMNS, "request_timestamp", "latitude", "longitude")
DETAIL_COLUMNS = SILVER_COLUMNS[1:]
SERVED_COLUMNS = ("id", *SILVER_COLUMNS, "ingested_at")
LINEAGE_COLUMNS = ("record_id", "source_file", "batch_date")

# Maximum length, in code points, of each text column in the serving table.
SERVING_WIDTHS = {
    "request_id": 50,
    "category": 100,
    "status": 50,
    "commune": 100,
    "neighborhood": 100,
}

# English and French status values that mark a request as closed.
CLOSED_STATUSES = ("closed", "resolved", "fermé", "résolu")

UPLOADS_SCHEMA = "upload_id bigint, filename string, run_date date, file_text string"
BRONZE_SCHEMA = "record_id bigint, source_file string, batch_date date, doc string"
CATALOG_RULES_SCHEMA = (
    "edition string, target_field string, priority int, entry string, axis_order string"
)
SILVER_SCHEMA = (
    "request_id string, category string, status string, commune string, neighborhood string, "
    "request_timestamp timestamp_ntz, latitude double, longitude double"
)
SILVER_WITH_LINEAGE_SCHEMA = (
    f"record_id bigint, source_file string, batch_date date, {SILVER_SCHEMA}"
)
QUARANTINE_SCHEMA = (
    "record_id bigint, source_file string, batch_date date, reason string, doc string"
)
SERVED_SCHEMA = f"id bigint, {SILVER_SCHEMA}, ingested_at timestamp_ntz"
SERVING_SCHEMA = f"id bigint, {SILVER_SCHEMA}, geom string, ingested_at timestamp_ntz"
COORDINATE_UPDATES_SCHEMA = "update_id bigint, row_id bigint, latitude double, longitude double, updated_at timestamp_ntz"
GOLD_SCHEMA = "commune string, service string, total_requests bigint"
LOAD_LOG_SCHEMA = (
    "id bigint, bucket string, filename string, status string, read_rows bigint, rows_written bigint, "
    "bad_records bigint, error_message string, ingested_at timestamp_ntz"
)

INPUT_TABLE_SCHEMAS = {
    "landing_files": UPLOADS_SCHEMA,
    "bronze_documents": BRONZE_SCHEMA,
    "mapping_catalog": CATALOG_RULES_SCHEMA,
    "silver_requests": SILVER_SCHEMA,
    "silver_previous": SILVER_SCHEMA,
    "served_requests": SERVED_SCHEMA,
    "coordinate_updates": COORDINATE_UPDATES_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
}
