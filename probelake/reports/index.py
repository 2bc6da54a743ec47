"""Statistics, keyword search and reconciliation for a search index export."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    least,
    lower,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    unix_date,
)

from probelake.functions.common import merge_min_max, min_max, sum_columns
from probelake.functions.times import month_start
from probelake.operators.documents import reconcile_row_counts, with_fields
from probelake.runtime import materialize
from probelake.sources.datasets import lake_rows, read_table

SEARCHED_FIELDS = ("failure", "telecommunication_company", "resolver_network")

_TOKEN_DELIMITER_PATTERN = r"[^\p{L}\p{Nd}]+"


def index_statistics(documents: DataFrame) -> DataFrame:
    """Return each index's document count, size, date range, coverage and share of all documents."""
    total_documents = documents.select(count("*")).scalar()
    return (
        with_fields(documents, ["date", "country", "application"])
        .groupBy("index_name", "country", "application")
        .agg(
            count("*").alias("documents"),
            F.sum(octet_length("body")).alias("body_bytes"),
            count_if(col("date").isNull()).alias("undated"),
            *min_max("date"),
        )
        .groupBy("index_name")
        .agg(
            *sum_columns("documents", "body_bytes", "undated"),
            *merge_min_max("date"),
            count_distinct("country").alias("countries"),
            count_distinct("application").alias("applications"),
        )
        .withColumn("share", col("documents") / total_documents)
    )


def reconcile(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Count matched, missing and surplus index documents against the lake, per app and month."""
    matched_count = F.sum(least("in_lake", "in_index"))
    return (
        reconcile_row_counts(rows, with_fields(documents))
        .groupBy("application", month_start().alias("month"))
        .agg(
            F.sum("in_lake").alias("lake_count"),
            F.sum("in_index").alias("index_count"),
            matched_count.alias("matched"),
            (F.sum("in_lake") - matched_count).alias("missing"),
            (F.sum("in_index") - matched_count).alias("surplus"),
        )
        .withColumn("in_sync", (col("missing") == 0) & (col("surplus") == 0))
    )


def search(
    documents: DataFrame,
    term: str,
    application: str,
    start_date: date,
    end_date: date,
    size: int,
) -> DataFrame:
    """Return the latest ``size`` documents that match ``term`` for an app and date range.

    Matching is case-insensitive on whole alphanumeric tokens. ``total_hits`` counts all hits
    before the limit is applied.
    """
    if re.fullmatch(r"[A-Za-z_]+", application):
        # These names appear verbatim in the body unless it uses Unicode escapes.
        # A substring prefilter is far cheaper than parsing.
        body = col("body")
        documents = documents.filter(body.contains(application) | body.contains("\\u"))
    tokens = split(concat_ws(" ", *SEARCHED_FIELDS), _TOKEN_DELIMITER_PATTERN)
    output_columns = [
        "index_name",
        "date",
        "country",
        "telecommunication_company",
        "failure",
    ]
    hits_df = (
        with_fields(documents, ["date", "country", "application", *SEARCHED_FIELDS])
        .filter(
            (col("application") == application)
            & col("date").between(start_date, end_date)
        )
        .filter(exists(tokens, lambda token: lower(token) == term.lower()))
        .select("entry_id", *output_columns)
    )
    hits_df = materialize(hits_df, "search-hits")
    sortable_hit = struct(
        (-unix_date("date")).alias("age"), "entry_id", *output_columns
    )
    return (
        hits_df.orderBy(desc("date"), "entry_id")
        .limit(size)
        .agg(sort_array(collect_list(sortable_hit)).alias("page"))
        .select(posexplode("page").alias("place", "hit"))
        .select(
            "hit.entry_id",
            (col("place") + 1).alias("hit_rank"),
            *[f"hit.{name}" for name in output_columns],
            hits_df.select(count("*")).scalar().alias("total_hits"),
        )
    )


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and date range of each yearly index in a dataset."""
    return index_statistics(read_table(spark, data_dir, "index_docs"))


def lake_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's index with its lake to find missing or duplicate loads."""
    return reconcile(
        lake_rows(spark, data_dir), read_table(spark, data_dir, "index_docs")
    )


def index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 latest Signal timeouts from 2024 and 2025 in a dataset's index."""
    documents = read_table(spark, data_dir, "index_docs")
    return search(
        documents, "timeout", "signal", date(2024, 1, 1), date(2025, 12, 31), size=500
    )
