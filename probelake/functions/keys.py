"""Helpers for object keys of the form raw/<yyyyMMdd>/<hour>/<country>/<test>/<file>.jsonl.gz."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

# File suffix of a completed upload.
MEASUREMENT_SUFFIX = ".jsonl.gz"


def day_prefix(day: Column) -> Column:
    """Build the key prefix raw/<yyyyMMdd>/ for an upload date."""
    return concat(lit("raw/"), replace(day.cast("string"), lit("-")), lit("/"))


def key_day(key: Column) -> Column:
    """Parse the upload date from a key, or return null if it has no valid date prefix."""
    digits = regexp_extract(key, r"\Araw/((?!0000)[0-9]{8})/", 1)
    iso_date = regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3")
    return iso_date.try_cast("date")


def key_from_path(path: Column) -> Column:
    """Extract the object key from the full path of a file under a date prefix."""
    return regexp_extract(path, r"(?s)/(raw/[0-9]{8}/.*)", 1)


def has_expected_depth(key: Column) -> Column:
    """Check whether a key has exactly the five directory levels of the bucket layout."""
    return size(split(key, "/")) == 6


def parent_folder(key: Column) -> Column:
    """Return the parent directory name of a key or path."""
    return substring_index(substring_index(key, "/", -2), "/", 1)


def is_measurement_file(name: Column) -> Column:
    """Check whether a key or file name has the suffix of a completed upload."""
    return name.endswith(MEASUREMENT_SUFFIX)


def tests_named(key: Column, tests: Sequence[str]) -> Column:
    """Return one array element per test: its name if it is a directory in the key, else null."""
    return array(
        *[when(key.contains(f"/{test}/"), test) for test in dict.fromkeys(tests)]
    )


def innermost_test(path: Column, tests: Sequence[str]) -> Column:
    """Return the last path segment that matches one of the test names."""
    matches = F.filter(split(path, "/"), lambda segment: segment.isin(*tests))
    return try_element_at(matches, lit(-1))
