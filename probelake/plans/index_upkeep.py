"""Index maintenance after failed loads, duplicate loads or writes to the wrong yearly index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from probelake.operators.checksums import content, find_first_mismatch
from probelake.operators.documents import (
    reconcile_row_counts,
    count_documents,
    with_document_metadata,
    document_body,
    index_name_for_date,
    assign_document_ids,
    origin_columns,
    with_fields,
)
from probelake.operators.joins import never_broadcast, salted_lookup
from probelake.operators.order_statistics import rank_within
from probelake.runtime import materialize, new_scratch_path
from probelake.schema import LAKE_COLUMNS
from probelake.sources.datasets import lake_rows, read_table
from probelake.sources.index import (
    DOCUMENT_KEY,
    STORED_DOCUMENT_SCHEMA,
    IndexFolder,
    IndexTarget,
)


class IndexMismatchError(RuntimeError):
    """Raised when the index contents do not match the lake."""


def _is_in_correct_index() -> Column:
    """Return whether a document has a date and is in the index for that year."""
    return col("index_name").eqNullSafe(index_name_for_date())


def reroute_documents(index: IndexFolder, quarantine: IndexTarget) -> DataFrame:
    """Move documents to the correct yearly index, quarantine undated ones and return the moves.

    Documents are written to the destination before they are deleted to prevent data loss.
    """
    index.table.recover()
    misplaced = with_fields(index.read(), ["date"]).filter(~_is_in_correct_index())
    misplaced = materialize(
        misplaced.select(
            *STORED_DOCUMENT_SCHEMA, "date", index_name_for_date().alias("to_index")
        ),
        "misplaced-documents",
    )
    has_date = col("date").isNotNull()
    index.add(misplaced.filter(has_date).withColumn("index_name", col("to_index")))
    quarantine.add(misplaced.filter(~has_date).select(*STORED_DOCUMENT_SCHEMA))
    index.remove(misplaced)
    return misplaced.select(
        "entry_id",
        "date",
        col("index_name").alias("from_index"),
        when(has_date, "move").otherwise("quarantine").alias("action"),
        "to_index",
    )


def _flag_within_quota(candidates: DataFrame, sort_key: Column) -> DataFrame:
    """Add a ``within_quota`` flag that is true for the first ``quota`` rows per ``value``."""
    with_sort_key = materialize(
        candidates.withColumn("order", sort_key), "repair-candidates"
    )
    ranked = rank_within(with_sort_key, ["value"], ["order", "doc_id"])
    return ranked.withColumn("within_quota", col("rank") <= col("quota"))


def _document_hash(num_bits: int) -> Column:
    """Return a deterministic hash of ``doc_id``, truncated to ``num_bits`` bits."""
    return shiftrightunsigned(xxhash64("doc_id"), 64 - num_bits)


class _IndexDiff:
    """Diff between an index and its source lake rows. Remains valid while the index is modified.

    The ``value`` column is the hash of all lake columns.
    """

    def __init__(self, lake_df: DataFrame, index: IndexFolder) -> None:
        index.table.recover()
        lake_df = lake_df.filter(col("date").isNotNull())
        row_hash = sha2(document_body(), 256)
        self.documents = materialize(
            with_fields(index.read()).drop("body"), "document-fields"
        )
        self.placed = self.documents.filter(_is_in_correct_index()).withColumn(
            "value", row_hash
        )
        counts = reconcile_row_counts(lake_df, self.placed).filter(
            "in_lake != in_index"
        )
        counts = materialize(counts, "differences")
        self.differences = counts.select(row_hash.alias("value"), "in_lake", "in_index")
        if origin_columns(lake_df):
            doc_counts = count_documents(lake_df).withColumn("value", sha2("body", 256))
            mismatched = salted_lookup(
                doc_counts, self.differences, ["value"], ["fingerprint"]
            )
            mismatched = materialize(mismatched, "wanted-documents")
        else:
            # Without origin columns, IDs depend only on row values, so reuse the existing counts.
            doc_counts = counts.withColumns(
                {"copies": col("in_lake"), "value": row_hash}
            )
            mismatched = with_document_metadata(doc_counts.filter(col("copies") > 0))
        self.from_loads = assign_document_ids(mismatched)

    def missing(self) -> DataFrame:
        """Return missing documents, using the unused IDs with the lowest copy numbers."""
        expected = self.from_loads.withColumn("quota", col("in_lake") - col("in_index"))
        partly_indexed = expected.filter((col("quota") > 0) & (col("in_index") > 0))
        candidates = partly_indexed.join(
            never_broadcast(self.placed), list(DOCUMENT_KEY), "anti"
        )
        ranked = _flag_within_quota(
            candidates, shiftleft("copy", 24) + _document_hash(24)
        )
        doc_cols = [*DOCUMENT_KEY, "body"]
        unindexed = expected.filter(col("in_index") == 0)
        return unindexed.select(*doc_cols).union(
            ranked.filter("within_quota").select(*doc_cols)
        )

    def surplus(self) -> DataFrame:
        """Return misplaced documents and duplicates in excess of the lake's row count.

        The earliest entries are retained first, then those whose IDs a reload would produce.
        """
        excess = self.differences.withColumnRenamed("in_lake", "quota").filter(
            "in_index > quota"
        )
        expected = self.from_loads.filter("in_index > in_lake")
        expected_keys = never_broadcast(
            expected.select(*DOCUMENT_KEY, lit(True).alias("wanted"))
        )
        candidates = salted_lookup(self.placed, excess, ["value"], ["doc_id"])
        fallback_order = when(col("wanted"), 2 << 61).otherwise(
            3 << 61
        ) + _document_hash(61)
        ranked = _flag_within_quota(
            candidates.join(expected_keys, list(DOCUMENT_KEY), "left"),
            coalesce("entry_id", fallback_order),
        )
        duplicates = ranked.filter(~col("within_quota")).select(*self.documents.columns)
        return self.documents.filter(~_is_in_correct_index()).union(duplicates)


def missing_documents(lake_df: DataFrame, index: IndexFolder) -> DataFrame:
    """Return documents for dated lake rows missing from the index, matching by value, not ID."""
    return _IndexDiff(lake_df, index).missing()


def plan_repair(lake_df: DataFrame, index: IndexFolder) -> tuple[DataFrame, DataFrame]:
    """Return the minimal deletes and inserts that sync the index with the dated lake rows.

    Inserts use the same IDs as a regular load, so a later load adds no duplicates. Both DataFrames
    are derived from materialized results and remain valid while the index is modified.
    """
    diff = _IndexDiff(lake_df, index)
    return materialize(diff.surplus(), "surplus-documents"), diff.missing()


def verify_index(lake_df: DataFrame, index: IndexFolder) -> None:
    """Raise unless each dated row has the same count in its yearly index as in the lake."""
    expected = lake_df.filter(col("date").isNotNull()).groupBy(
        index_name_for_date().alias("index_name")
    )
    actual = with_fields(index.read()).groupBy("index_name")
    aggs = content(LAKE_COLUMNS)
    if mismatch := find_first_mismatch(
        expected.agg(*aggs), actual.agg(*aggs), ["index_name"]
    ):
        raise IndexMismatchError(f"index {mismatch.index_name!r} differs from the lake")


def repair(lake_df: DataFrame, index: IndexFolder) -> DataFrame:
    """Sync the index with the dated lake rows, verify it and return one row per change."""
    deletes, inserts = plan_repair(lake_df, index)
    index.remove(deletes)
    index.append(inserts)
    verify_index(lake_df, index)
    inserted = with_fields(inserts).withColumn("action", lit("insert"))
    return (
        deletes.withColumn("action", lit("delete"))
        .unionByName(inserted, allowMissingColumns=True)
        .select("action", "entry_id", "index_name", *LAKE_COLUMNS)
    )


def _stored_index(spark: SparkSession, data_dir: str) -> IndexFolder:
    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    index.import_export(read_table(spark, data_dir, "index_docs"))
    return index


def index_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reroute documents in a scratch copy of a dataset's index and return the moves."""
    quarantine = IndexFolder(spark, new_scratch_path(spark, "undated-documents"))
    return reroute_documents(_stored_index(spark, data_dir), quarantine)


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a scratch copy of a dataset's index from its lake and return the changes."""
    return repair(lake_rows(spark, data_dir), _stored_index(spark, data_dir))
