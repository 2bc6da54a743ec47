"""Column names and types shared by every layer."""

from collections.abc import Mapping

# One measurement in the lake. Results are stored as strings because their format varies by probe.
MEASUREMENT_SCHEMA = {
    "platform": "string",
    "date": "date",
    "autonomous_system_number": "string",
    "country": "string",
    "telecommunication_company": "string",
    "resolver_network": "string",
    "application": "string",
    "dns_blocking": "string",
    "tcp_blocking": "string",
    "failure": "string",
    "status": "string",
}
LAKE_COLUMNS = tuple(MEASUREMENT_SCHEMA)
NETWORK_COLUMN = "autonomous_system_number"

# Row lineage. Every load sets test_folder and doc_id. Loads that keep duplicates add upload_day
# so that a rerun can identify its own rows; merges add first_upload_day. A mapping upgrade
# records the version used to parse the line and the last version that changed a value.
LINEAGE_SCHEMA = {
    "test_folder": "string",
    "upload_day": "date",
    "doc_id": "string",
    "first_upload_day": "date",
    "mapping_version": "int",
    "changed_in_version": "int",
}

# Deduplication key: byte-identical raw lines in one test folder are the same measurement.
LINE_KEY = ("test_folder", "doc_id")

# Logical partition for lake reloads and dashboard aggregates, independent of the storage layout.
DAY_PARTITION = ("date", "country", "application")

# One object in a bucket listing.
LISTING_SCHEMA = {
    "object_key": "string",
    "size": "bigint",
    "last_modified": "timestamp",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
