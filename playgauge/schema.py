"""Schemas and key columns of the tables that the library reads and writes."""

# The fields of a usage record, in the column order of a headerless shard. The misspelling
# "frequecncy" matches the source files.
FIELD_NAMES = (
    "tdid",
    "pkgName",
    "is_active",
    "type",
    "type_code",
    "frequecncy",
    "appHash",
)

RECORD_SCHEMA = (
    "tdid string, pkgName string, is_active boolean, type string, type_code string, "
    "frequecncy string, appHash string"
)
USAGE_SCHEMA = f"seq bigint, {RECORD_SCHEMA}, date string"
LATE_USAGE_SCHEMA = f"{USAGE_SCHEMA}, received_at timestamp_ntz"
LOADED_USAGE_SCHEMA = f"{RECORD_SCHEMA}, date string, seq bigint, path string"
SHARD_LINES_SCHEMA = "path string, line_no bigint, line string"
MANIFEST_SCHEMA = "date string, path string, has_header boolean, position bigint"
QUARANTINE_SCHEMA = (
    "path string, file string, line_no bigint, line string, reason string, date string"
)

CATALOG_SCHEMA = (
    "type string, type_code string, pkgName string, appHash string, date string"
)
PERFORMANCE_SCHEMA = (
    "type_code string, pkgName string, active_num bigint, cover_num bigint, user_num bigint, "
    "mau double, coverage double, date string"
)
MAU_SCHEMA = "type_code string, pkgName string, active_num bigint, user_num bigint, mau double, date string"
COVERAGE_SCHEMA = (
    "type_code string, pkgName string, cover_num bigint, user_num bigint, coverage double, "
    "date string"
)

# Key columns of the monthly tables. A listing is one package under one category code.
USER_KEYS = ("date", "tdid")
GAME_KEYS = ("date", "pkgName")
CATEGORY_KEYS = ("date", "type_code")
LISTING_KEYS = ("date", "type_code", "pkgName")
