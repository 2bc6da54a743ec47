"""Conversion between lake rows and search documents.

A document has an ``index_name``, a ``doc_id`` and a ``body``. The body is a JSON object with the
lake columns as strings and null fields omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lpad,
    sha2,
    struct,
    to_json,
    year,
)

from probelake.functions.common import sum_columns
from probelake.functions.json_text import read_fields
from probelake.functions.times import parse_day
from probelake.operators.copies import expand_copies
from probelake.schema import LAKE_COLUMNS

INDEX_PREFIX = "measurements-"

# Origin columns that distinguish identical measurements and are immutable once a row is stored.
_ORIGIN_KEY_COLUMNS = ("test_folder", "upload_day", "doc_id")


def index_name_for_date(day: Column | str = "date") -> Column:
    """Return the yearly index name for a date, or null if the date is null."""
    return concat(lit(INDEX_PREFIX), lpad(year(day).cast("string"), 4, "0"))


def document_body(extra: Sequence[str] = ()) -> Column:
    """Serialize a row's lake columns to JSON. Bodies are equal if and only if the rows are."""
    return to_json(struct(*LAKE_COLUMNS, *extra), {"ignoreNullFields": "true"})


def origin_columns(rows: DataFrame) -> list[str]:
    """Return the origin columns in ``rows``, which give identical measurements distinct IDs."""
    return [name for name in _ORIGIN_KEY_COLUMNS if name in rows.columns]


def with_document_metadata(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add the ``body``, ``index_name`` and ``fingerprint`` of each row's document."""
    origin_keys = origin_columns(rows)
    content = coalesce("doc_id", "body") if "doc_id" in origin_keys else col("body")
    load_keys = [name for name in origin_keys if name != "doc_id"]
    fingerprint = sha2(concat_ws("/", content, *load_keys), 256)
    return rows.withColumn("body", document_body(extra)).withColumns(
        {"index_name": index_name_for_date(), "fingerprint": fingerprint}
    )


def count_documents(
    rows: DataFrame, *, distinct: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct document with its ``copies`` count (step 1 of ``to_documents``)."""
    origin_keys = origin_columns(rows)
    if distinct:
        row_counts = rows.withColumn("copies", lit(1))
    else:
        row_counts = rows.groupBy(*LAKE_COLUMNS, *extra, *origin_keys).agg(
            count("*").alias("copies")
        )
    documents = with_document_metadata(row_counts, extra)
    return documents.select("index_name", "fingerprint", "date", "body", "copies")


def assign_document_ids(document_counts: DataFrame) -> DataFrame:
    """Expand to one row per ``copy`` and assign its ``doc_id`` (step 2 of ``to_documents``)."""
    doc_id = concat_ws("-", "date", "fingerprint", "copy")
    return expand_copies(document_counts).withColumn("doc_id", doc_id)


def to_documents(
    rows: DataFrame, *, distinct: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Build one document per lake row, routed to its yearly index (null for undated rows).

    The ID combines the row's date, a hash of its origin and raw line (or its values if there is no
    raw line), and its index among duplicates. It is independent of row order, the indexing job and
    the mapping, so reindexing is idempotent. Set ``distinct`` to skip the shuffle when the input is
    known to have no duplicates. ``extra`` columns are also included in the body.
    """
    document_counts = count_documents(rows, distinct=distinct, extra=extra)
    return assign_document_ids(document_counts).select("index_name", "doc_id", "body")


def with_fields(
    documents: DataFrame, columns: Sequence[str] = LAKE_COLUMNS
) -> DataFrame:
    """Parse the given lake columns from each document body. ``columns`` must include ``date``.

    Missing fields, invalid dates and all fields of a malformed body are null.
    """
    parsed = documents.select(
        "*", inline(read_fields("body", {name: name for name in columns}))
    )
    return parsed.withColumn("date", explode(array(parse_day(col("date")))))


def reconcile_row_counts(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the occurrences of each combination of lake values as ``in_lake`` and ``in_index``.

    Uses a union and a single aggregation instead of a join, so duplicates are pre-aggregated before
    the shuffle and the comparison is null-safe.
    """
    lake_side = rows.select(
        *LAKE_COLUMNS, lit(1).alias("in_lake"), lit(0).alias("in_index")
    )
    index_side = documents.select(*LAKE_COLUMNS, lit(0), lit(1))
    return (
        lake_side.union(index_side)
        .groupBy(*LAKE_COLUMNS)
        .agg(*sum_columns("in_lake", "in_index"))
    )
