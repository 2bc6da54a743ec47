"""Parsing and validation of raw lines into measurements.

A *lines* DataFrame has the columns ``object_key``, ``upload_day``, ``test_folder`` and ``line``,
plus ``line_no`` if the reader provides it. Each line is parsed once, and bad input never raises.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lower,
    sha2,
    unhex,
    when,
)

from probelake.functions.common import empty_to_null
from probelake.functions.json_text import read_fields
from probelake.functions.times import parse_utc_time, utc_day
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.specs import APPS, START_TIME_FIELD, SourceSpec, extra_columns


def is_blank() -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~col("line").startswith("{") & col("line").rlike(r"\A[ \t]*\z")


def is_valid() -> Column:
    """Check whether a parsed line is a JSON object with a valid start time."""
    return col("date").isNotNull()


def line_hash() -> Column:
    """Return a parsed line's ``doc_id`` as a 32-byte ``line_hash``, to shuffle instead of the text."""
    return unhex("doc_id").alias("line_hash")


def _with_parsed_fields(lines: DataFrame, parsed: Column) -> DataFrame:
    time_text = col("time_text")
    reason = (
        when(is_valid() | is_blank(), None)
        .when(~col("is_object"), "malformed")
        .when(time_text.isNull(), "missing_time")
        .otherwise("bad_time")
    )
    return (
        lines.select("*", inline(parsed))
        .select("*", explode(array(parse_utc_time(time_text))).alias("start_time"))
        .withColumn("date", utc_day("start_time"))
        .withColumns({"reason": reason, "doc_id": sha2("line", 256)})
        .drop("is_object", "time_text")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``start_time``, ``date``, ``doc_id`` and ``reason`` to all lines, including blank ones.

    ``doc_id`` is the SHA-256 of the line. ``reason`` is null for valid and blank lines, otherwise
    'malformed', 'missing_time' or 'bad_time'.
    """
    return _with_parsed_fields(
        lines, read_fields("line", {"time_text": START_TIME_FIELD})
    )


def normalize(
    lines: DataFrame, sources: Sequence[SourceSpec] = APPS, *, keep_blank: bool = False
) -> DataFrame:
    """Parse each non-blank line from the given sources using the schema for its test folder.

    Adds the lake columns, the sources' extra columns and the columns from ``validate_lines``.
    Invalid lines are kept with a null date, as are blank lines if ``keep_blank`` is set.
    """
    folder = col("test_folder")
    columns = [
        name for name in (*LAKE_COLUMNS, *extra_columns(sources)) if name != "date"
    ]

    def parse_fields(source: SourceSpec) -> Column:
        fields = {name: source.mapping.get(name) for name in columns}
        return read_fields("line", {**fields, "time_text": START_TIME_FIELD})

    parsed = coalesce(
        *[when(folder == source.folder, parse_fields(source)) for source in sources]
    )
    in_sources = folder.isin([source.folder for source in sources])
    measurements = _with_parsed_fields(
        lines.filter(in_sources if keep_blank else in_sources & ~is_blank()), parsed
    )
    return measurements.withColumns(
        {name: empty_to_null(name) for name in ("country", "application")}
    )


def valid_measurements(
    lines: DataFrame, sources: Sequence[SourceSpec] = APPS
) -> DataFrame:
    """Return the valid measurements from the given sources, including duplicates."""
    return normalize(lines, sources).filter(is_valid())


def parse_delivery(lines: DataFrame, sources: Sequence[SourceSpec] = APPS) -> DataFrame:
    """Parse all numbered lines into the columns loads need. Only rejected lines keep their raw text."""
    return normalize(lines, sources, keep_blank=True).select(
        *("object_key", "line_no", "upload_day", *LINE_KEY, "reason"),
        when(col("reason").isNotNull(), col("line")).alias("line"),
        *LAKE_COLUMNS,
        *extra_columns(sources),
    )


def prepare_for_merge(parsed: DataFrame) -> DataFrame:
    """Drop blank lines and null out the source location of valid ones, as a merge needs neither."""
    is_rejected = col("reason").isNotNull()
    location_columns = {
        name: when(is_rejected, col(name)) for name in ("object_key", "line_no")
    }
    return parsed.filter(is_rejected | is_valid()).withColumns(location_columns)


def select_load_columns(
    measurements: DataFrame, sources: Sequence[SourceSpec], *additional_columns: str
) -> DataFrame:
    """Select the value and origin columns stored by loads that do not deduplicate."""
    value_columns = [*LAKE_COLUMNS, *extra_columns(sources)]
    return measurements.select(
        *value_columns, *LINE_KEY, "upload_day", *additional_columns
    )


def distinct_measurements(
    measurements: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by test folder and line, keeping the earliest upload day as ``first_upload_day``.

    The line determines all other columns. Including them in the grouping key keeps this a hash
    aggregation, which combines duplicates map-side before the shuffle.
    """
    return (
        measurements.groupBy("test_folder", line_hash(), *LAKE_COLUMNS, *extra)
        .agg(F.min("upload_day").alias("first_upload_day"))
        .withColumn("doc_id", lower(F.hex("line_hash")))
        .drop("line_hash")
    )
