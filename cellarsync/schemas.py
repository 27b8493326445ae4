"""Column sets, schemas and constants shared by all jobs."""

VECTOR_WIDTH = 384

# Column names for vectors stored with one column per dimension.
POSITION_COLUMNS = tuple(f"at_{position}" for position in range(VECTOR_WIDTH))

# Number of decimal places used to report and rank cosine distances.
DISTANCE_DECIMALS = 6

# Sentinel for a missing commit or bookmark. It sorts before every real commit time.
NO_COMMIT = "0"

KEY = "wine_id"
FIELDS = ("country", "variety", "points", "price")
WINE_COLUMNS = (KEY, *FIELDS, "description")
VERSION_COLUMNS = (*WINE_COLUMNS, "ts", "commit_time")
ENTRY_COLUMNS = (*WINE_COLUMNS, "vector")
ENTRY_SCHEMA = (
    "wine_id bigint, country string, variety string, points float, price float, "
    "description string, vector array<float>"
)

# Sort key for writes to the same wine; the greatest value takes precedence.
VERSION_ORDER = ("ts", "commit_time", "write_id")

TABLE_TYPES = {
    "wine_id": "bigint",
    "country": "string",
    "variety": "string",
    "points": "double",
    "price": "double",
    "description": "string",
    "ts": "bigint",
    "commit_time": "string",
    "write_id": "bigint",
}

INPUT_SCHEMAS = {
    "wine_writes": (
        "write_id bigint, commit_time string, wine_id bigint, country string, variety string, "
        "points double, price double, description string, ts bigint"
    ),
    "commit_timeline": (
        "commit_time string, commit_state string, write_kind string, bookmark string"
    ),
    "review_csv": "record_id bigint, file_name string, csv_text string",
    "index_entries": (
        "entry_id bigint, wine_id bigint, country string, variety string, points float, "
        "price float, description string, vector array<float>"
    ),
    "index_patches": (
        "patch_id bigint, wine_id bigint, patch_kind string, country string, variety string, "
        "points double, price double, description string, vector array<float>"
    ),
    "wine_edits": "edit_id bigint, wine_id bigint, new_description string, probe_text string",
    "search_probes": (
        "probe_id bigint, query_text string, query_vector array<float>, country string, "
        "variety string, min_points double, max_price double"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, query_text string, query_vector array<float>"
    ),
}
