"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    exp,
    isnull,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    right,
    sequence,
    struct,
    transform,
    xxhash64,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate or null ids; nulls sort last."""
    text_hash = xxhash64("text").alias("text_hash")
    return struct(isnull("doc_id").alias("anonymous"), col("doc_id"), text_hash)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty when ``count`` is 0."""
    return F.slice(sequence(lit(0), count), 1, count)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact floor division of non-negative integers."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact ceiling division of non-negative integers."""
    return floor_div(dividend + divisor - 1, divisor)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def hex_digits(number: Column, width: int = 16) -> Column:
    """Return the last ``width`` lowercase hexadecimal digits of a number's two's complement."""
    return right(lpad(lower(F.hex(number)), 16, "0"), lit(width))
