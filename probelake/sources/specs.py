"""Source specs that define each test type's folder, raw schema and lake column mapping."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from probelake.schema import LAKE_COLUMNS, LINEAGE_SCHEMA

START_TIME_FIELD = "measurement_start_time"

# Lake columns mapped to the raw fields common to all test types.
COMMON_MAPPING = {
    "platform": "annotations.platform",
    "autonomous_system_number": "probe_asn",
    "country": "probe_cc",
    "telecommunication_company": "probe_network_name",
    "resolver_network": "resolver_network_name",
    "application": "test_name",
}

# These columns are derived or used internally during loads, so they cannot be mapping targets.
_RESERVED_COLUMNS = frozenset(
    [
        *LINEAGE_SCHEMA,
        "date",
        "month",
        "year",
        "start_time",
        "object_key",
        "line",
        "line_no",
        "reason",
    ]
)


@dataclass(frozen=True)
class SourceSpec:
    """Raw schema and column mapping for one test type.

    ``schema`` lists the raw fields as dotted paths; they are read as strings and others are skipped.
    ``mapping`` maps each column to its source field, or to None for a null column. Columns outside
    the standard lake schema are stored as extra columns. Use ``declare_source`` to include the
    fields common to all test types.
    """

    folder: str
    schema: tuple[str, ...]
    mapping: Mapping[str, str | None]
    version: int = 1

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.folder):
            raise ValueError(f"not a folder name: {self.folder!r}")
        if missing_fields := sorted(
            {START_TIME_FIELD, *self.mapping.values()} - {None, *self.schema}
        ):
            raise ValueError(
                f"{self.folder}: fields outside the schema: {missing_fields}"
            )
        if unmapped_columns := sorted(set(LAKE_COLUMNS) - {"date"} - set(self.mapping)):
            raise ValueError(
                f"{self.folder}: lake columns without a field: {unmapped_columns}"
            )
        for column in self.mapping:
            if column in _RESERVED_COLUMNS or not re.fullmatch(
                r"[a-z][a-z0-9_]*", column
            ):
                raise ValueError(f"{self.folder}: {column!r} cannot be a mapped column")
        for field in self.schema:
            if re.search("[`']", field) or "" in field.split("."):
                raise ValueError(f"{self.folder}: not a field path: {field!r}")
            if any(other.startswith(f"{field}.") for other in self.schema):
                raise ValueError(
                    f"{self.folder}: {field!r} is declared as text and as an object"
                )

    def with_columns(self, **mapping: str | None) -> Self:
        """Return a copy of this spec with the given column-to-field mappings added or replaced."""
        schema = dict.fromkeys([*self.schema, *filter(None, mapping.values())])
        return replace(self, schema=tuple(schema), mapping={**self.mapping, **mapping})

    def without_extra_columns(self) -> Self:
        """Return a copy of this spec that maps only the standard lake columns."""
        lake_mapping = {
            name: field for name, field in self.mapping.items() if name in LAKE_COLUMNS
        }
        return replace(self, mapping=lake_mapping)

    def revised(self, **mapping: str | None) -> Self:
        """Return the next version of this spec, with columns added or remapped."""
        return replace(self.with_columns(**mapping), version=self.version + 1)


def declare_source(
    folder: str,
    schema: Sequence[str],
    mapping: Mapping[str, str | None],
    version: int = 1,
) -> SourceSpec:
    """Build a source spec that extends the fields and columns common to all test types."""
    fields = dict.fromkeys([START_TIME_FIELD, *COMMON_MAPPING.values(), *schema])
    return SourceSpec(folder, tuple(fields), {**COMMON_MAPPING, **mapping}, version)


def extra_columns(sources: Sequence[SourceSpec]) -> tuple[str, ...]:
    """Return the mapped columns that are not part of the standard lake schema."""
    columns = dict.fromkeys(column for source in sources for column in source.mapping)
    return tuple(column for column in columns if column not in LAKE_COLUMNS)


def _declare_app_source(folder: str, **mapping: str) -> SourceSpec:
    return declare_source(folder, list(mapping.values()), mapping)


# Result field mappings for each app's test.
WHATSAPP = _declare_app_source(
    "whatsapp",
    dns_blocking="dns_blocking",
    tcp_blocking="tcp_blocking",
    failure="test_keys.whatsapp_web_failure",
    status="test_keys.whatsapp_web_status",
)
# Telegram has no DNS flag. Dashboards expect its HTTP flag in dns_blocking; it is also stored
# as http_blocking.
TELEGRAM = _declare_app_source(
    "telegram",
    dns_blocking="test_keys.telegram_http_blocking",
    tcp_blocking="test_keys.telegram_tcp_blocking",
    failure="test_keys.telegram_web_failure",
    status="test_keys.telegram_web_status",
    http_blocking="test_keys.telegram_http_blocking",
)
SIGNAL = _declare_app_source(
    "signal",
    dns_blocking="dns_blocking",
    tcp_blocking="tcp_blocking",
    failure="test_keys.signal_backend_failure",
    status="test_keys.signal_backend_status",
)
FACEBOOK = _declare_app_source(
    "facebookmessenger",
    dns_blocking="test_keys.facebook_dns_blocking",
    tcp_blocking="test_keys.facebook_tcp_blocking",
    failure="failure",
    status="status",
)

# Messaging apps, in the order the daily run processes them.
APPS = (TELEGRAM, WHATSAPP, SIGNAL, FACEBOOK)

# App specs keyed by the test name in their measurements, which can differ from the folder name.
APPS_BY_NAME = {
    "whatsapp": WHATSAPP,
    "telegram": TELEGRAM,
    "signal": SIGNAL,
    "facebook_messenger": FACEBOOK,
}

WEB_CONNECTIVITY = declare_source(
    folder="webconnectivity",
    schema=[
        "input",
        "test_keys.verdict.dns",
        "test_keys.verdict.tcp",
        "test_keys.page_failure",
        "test_keys.page_status",
    ],
    mapping={
        "dns_blocking": "test_keys.verdict.dns",
        "tcp_blocking": "test_keys.verdict.tcp",
        "failure": "test_keys.page_failure",
        "status": "test_keys.page_status",
        "url": "input",
    },
)

SOURCES = {source.folder: source for source in (*APPS, WEB_CONNECTIVITY)}
