"""Strict parsing of often malformed strings that should contain exactly one JSON object.

On its own, ``from_json`` ignores trailing content after the first value, and reports type
mismatches the same way as syntax errors. The input is therefore wrapped in an envelope that is
only valid if it contains exactly one value. The few records flagged as corrupt get a second,
untyped parse to distinguish the two kinds of error.

Results are single-element arrays, to be selected with ``explode`` or ``inline``. With a generator
the input is parsed once; with a plain projection, the optimizer would inline the parse expression
into every downstream filter.
"""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, when

_STRICT = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'fault')"""

# Uploads are untrusted, so the envelope keys are randomized to prevent spoofing.
_ITEMS, _CLOSED = (f"{name}_{secrets.token_hex(6)}" for name in ("items", "closed"))


def _parse_envelope_sql(column: str, object_type: str) -> str:
    wrapped = f"""concat('{{"{_ITEMS}":[', `{column}`, ',null],"{_CLOSED}":true}}')"""
    schema = f"{_ITEMS} array<{object_type}>, {_CLOSED} boolean, fault string"
    return f"array(from_json({wrapped}, r'{schema}', {_STRICT}))"


def _is_valid_envelope_sql(envelope: str) -> str:
    return f"{envelope}.fault IS NULL AND {envelope}.{_CLOSED} AND size({envelope}.{_ITEMS}) = 2"


def _parse_object_sql(column: str, object_type: str) -> str:
    return f"""transform({_parse_envelope_sql(column, object_type)}, typed -> CASE
        WHEN {_is_valid_envelope_sql("typed")} THEN get(typed.{_ITEMS}, 0)
        WHEN exists({_parse_envelope_sql(column, "struct<>")}, untyped -> {_is_valid_envelope_sql("untyped")})
            THEN get(typed.{_ITEMS}, 0)
        END)"""


def _struct_type(paths: Iterable[str]) -> str:
    """Build the DDL for a nested struct with a string field at each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    fields = (
        f"`{name}`:{_struct_type(subpaths) if subpaths else 'string'}"
        for name, subpaths in children.items()
    )
    return f"struct<{','.join(fields)}>"


def read_fields(column: str, fields: Mapping[str, str | None]) -> Column:
    """Extract dotted JSON paths into a struct of named string fields and an ``is_object`` flag.

    JSON strings are unquoted; other values are returned as JSON text. A field is null if it is
    missing, JSON null or under a non-object, if its path is None, or if the input is not an object.
    Duplicate keys use the last value, but a value of the wrong type never overwrites an object.
    """

    def field_sql(path: str | None) -> str:
        return (
            f"record.`{path.replace('.', '`.`')}`" if path else "CAST(NULL AS string)"
        )

    record = _parse_object_sql(column, _struct_type(filter(None, fields.values())))
    values = ", ".join(
        f"{field_sql(path)} AS `{name}`" for name, path in fields.items()
    )
    result = f"struct(isnotnull(record) AS is_object, {values})"
    return expr(f"transform({record}, record -> {result})")


def read_entries(column: str) -> Column:
    """Parse top-level fields into a string map, keeping duplicate keys; null for non-objects."""
    return expr(_parse_object_sql(column, "map<string,string>"))


def mark_strings(text: Column) -> Column:
    """Prefix string field values with a space so their type is detectable after parsing as text.

    If the pattern matches the end of a string instead, the space is harmless JSON whitespace.
    """
    return regexp_replace(text, r':[ \t\r\n]*+"', "$0 ")


def infer_json_type(first_char: Column) -> Column:
    """Infer a field's JSON type from the first character of its value after ``mark_strings``."""
    return (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
