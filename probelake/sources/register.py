"""Track which raw files contain each line and which files have been withdrawn.

A withdrawn file may no longer exist in the bucket, so its lineage must be recorded at load time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, unhex, year

from probelake.functions.keys import key_day
from probelake.functions.times import month_start
from probelake.operators.joins import salted_lookup
from probelake.runtime import cached, materialize
from probelake.schema import LINE_KEY
from probelake.sources.partitioned import (
    PartitionedTable,
    distinct_values,
    isin_null_safe,
    prefilter_by_keys,
)

_COPY_SCHEMA = {
    **dict.fromkeys(("object_key", *LINE_KEY), "string"),
    "upload_day": "date",
    "date": "date",
}
_WITHDRAWAL_SCHEMA = {
    "object_key": "string",
    "upload_day": "date",
    "upload_year": "int",
}


class CopyRegister:
    """Stores one narrow row per file and distinct valid line, partitioned by measurement month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.copies = PartitionedTable(
            spark,
            f"{path}/copies",
            {**_COPY_SCHEMA, "month": "date"},
            ["month"],
            sort_by=["upload_day", "date"],
            hex_columns=["doc_id"],
            compression="zstd",
        )
        self.withdrawn = PartitionedTable(
            spark, f"{path}/withdrawn", _WITHDRAWAL_SCHEMA, ["upload_year"]
        )

    def add(self, valid_lines: DataFrame) -> None:
        """Record the source files of parsed lines. This operation is idempotent."""
        lineage = (
            valid_lines.select(*_COPY_SCHEMA)
            .withColumn("doc_id", unhex("doc_id"))
            .distinct()
        )
        lineage = lineage.withColumns(
            {"doc_id": lower(F.hex("doc_id")), "month": month_start()}
        )
        with cached(lineage) as copies:
            self.copies.insert_missing(copies, ["object_key", *LINE_KEY], "date")

    def withdraw(self, object_keys: DataFrame) -> DataFrame:
        """Mark files (``object_key``) as withdrawn and return the distinct lines they contain.

        The ``spared`` column is true if the line also appears in a file that is not withdrawn.
        """
        files = object_keys.select("object_key").dropna().distinct()
        files = materialize(
            files.withColumn("upload_day", key_day(col("object_key"))), "request"
        )
        self.withdrawn.insert_missing(
            files.withColumn("upload_year", year("upload_day")),
            ["object_key"],
            "upload_day",
        )

        def filter_lines_by_file(
            copies: DataFrame, lookup: DataFrame, how: str
        ) -> DataFrame:
            lookup_keys = lookup.select("object_key")
            filtered = salted_lookup(
                copies, lookup_keys, ["object_key"], ["doc_id"], how
            )
            return filtered.select(*LINE_KEY, "date").distinct()

        upload_days = distinct_values(files, "upload_day")
        same_day_copies = self.copies.read().filter(
            isin_null_safe("upload_day", upload_days)
        )
        prefiltered = prefilter_by_keys(same_day_copies, files, ["object_key"])
        affected_lines = materialize(
            filter_lines_by_file(prefiltered, files, "semi"), "withdrawn-lines"
        )
        candidates = self.copies.candidates(
            affected_lines.withColumn("month", month_start()), LINE_KEY, "date"
        )
        retained_lines = filter_lines_by_file(
            candidates, self.withdrawn.read(), "anti"
        ).withColumn("spared", lit(True))
        flagged_lines = affected_lines.join(
            retained_lines, [*LINE_KEY, "date"], "left"
        ).fillna({"spared": False})
        return materialize(flagged_lines, "line-fates")
