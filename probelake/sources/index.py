"""Sinks for search documents: a Spark connector, bulk API request files, or a Parquet directory."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    octet_length,
    struct,
    substring,
    to_json,
)

from probelake.functions.common import empty_to_null, sum_columns
from probelake.functions.times import parse_day
from probelake.operators.documents import with_fields
from probelake.runtime import cached, empty_frame
from probelake.schema import LAKE_COLUMNS
from probelake.sources.partitioned import PartitionedTable, write_partitions
from probelake.sources.paths import glob_exists, escape_glob

# entry_id is the ingestion sequence number of a document imported from an index export.
STORED_DOCUMENT_SCHEMA = {
    "index_name": "string",
    "doc_id": "string",
    "entry_id": "bigint",
    "body": "string",
}
DOCUMENT_KEY = ("index_name", "doc_id")

# Bodies compress so well that a small file could hold millions of rows, all parsed by one task.
_DOCUMENTS_PER_FILE = 250_000


class IndexTarget(Protocol):
    """A document sink in which IDs are unique within each index."""

    def add(self, documents: DataFrame) -> None:
        """Write documents without duplicating existing ones."""

    def replace(self, documents: DataFrame) -> None:
        """Upsert documents by ID."""


class IndexFolder:
    """File-backed indexes: one partition per index, storing each document's ID and JSON body.

    Files are sorted by the date prefix of the ID, so a load only checks for duplicates on its own
    dates instead of scanning a whole year.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**STORED_DOCUMENT_SCHEMA, "id_day": "date"}
        # Hex IDs make up most of the data; zstd halves them, while snappy cannot compress them.
        self.table = PartitionedTable(
            spark,
            str(path),
            columns,
            ["index_name"],
            sort_by=["id_day"],
            max_rows_per_file=_DOCUMENTS_PER_FILE,
            compression="zstd",
        )

    @staticmethod
    def _as_stored(documents: DataFrame) -> DataFrame:
        # An empty index name is stored in the null partition; ``read`` restores it.
        id_day = parse_day(substring("doc_id", 1, len("yyyy-MM-dd")))
        return documents.withColumns(
            {"index_name": empty_to_null("index_name"), "id_day": id_day}
        )

    def append(self, documents: DataFrame) -> None:
        """Append documents whose IDs are known to be new."""
        self.table.append(self._as_stored(documents))

    def add(self, documents: DataFrame) -> None:
        """Insert documents whose IDs are not already in their index."""
        if not self.table.exists():
            self.append(documents)
            return
        with cached(self._as_stored(documents)) as batch_df:
            self.table.insert_missing(batch_df, DOCUMENT_KEY, "id_day")

    def replace(self, documents: DataFrame) -> None:
        """Upsert documents by ID, rewriting only the affected indexes."""
        with cached(self._as_stored(documents)) as batch_df:
            self.table.upsert(batch_df, DOCUMENT_KEY)

    def has_imports(self) -> bool:
        """Return whether any documents came from an export, and so have IDs no load generates."""
        return (
            self.table.exists()
            and not self.read().filter(isnotnull("entry_id")).isEmpty()
        )

    def import_export(self, export_df: DataFrame) -> None:
        """Import documents from an index export, using ``entry_id`` as the document ID."""
        self.add(export_df.withColumn("doc_id", col("entry_id").cast("string")))

    def remove(self, documents: DataFrame) -> None:
        """Delete documents, rewriting only the affected indexes."""
        self.table.remove(self._as_stored(documents), DOCUMENT_KEY)

    def read(self) -> DataFrame:
        """Read the documents from all indexes."""
        return self.table.read().drop("id_day").fillna({"index_name": ""})


@dataclass(frozen=True)
class BulkFiles:
    """Request body files for a search cluster's bulk API, partitioned by index.

    Any HTTP client can post them, so no connector is required. Documents have explicit IDs, which
    makes rerunning a load or reposting a file idempotent. A file only exceeds ``max_file_bytes``
    if it contains a single oversized document. With ``compressed``, files are gzipped and can be
    posted as is with the header ``Content-Encoding: gzip``.
    """

    path: str
    max_file_bytes: int = 10 << 20
    compressed: bool = False

    def _packed(self, requests: DataFrame) -> DataFrame:
        """Concatenate each task's sorted requests into one row per file, up to the size limit."""
        max_bytes = self.max_file_bytes

        def pack_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def build_file_batch(
                index_name: str | None, payloads: list[str]
            ) -> pa.RecordBatch:
                columns = [
                    pa.array([index_name], pa.string()),
                    pa.array(["\n".join(payloads)]),
                ]
                return pa.record_batch(columns, ["index_name", "request"])

            current_index, buffer, size = None, [], 0
            for batch in batches:
                columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                for index_name, request in zip(*columns):
                    request_size = len(request.encode()) + 1
                    if buffer and (
                        index_name != current_index or size + request_size > max_bytes
                    ):
                        yield build_file_batch(current_index, buffer)
                        buffer, size = [], 0
                    current_index = index_name
                    size = size + request_size
                    buffer.append(request)
            if buffer:
                yield build_file_batch(current_index, buffer)

        return requests.mapInArrow(pack_requests, "index_name string, request string")

    def replace(self, documents: DataFrame) -> None:
        """Delegate to ``add``, since the cluster upserts by ID."""
        self.add(documents)

    def add(self, documents: DataFrame) -> None:
        """Append an action line and a body line for each document."""
        metadata = struct(col("index_name").alias("_index"), col("doc_id").alias("_id"))
        request = concat_ws("\n", to_json(struct(metadata.alias("index"))), "body")
        codec = "gzip" if self.compressed else "none"
        write_partitions(
            documents.select("index_name", request.alias("request")),
            str(self.path),
            ["index_name"],
            overwrite=False,
            file_format="text",
            options={"maxRecordsPerFile": "1", "compression": codec},
            finish=self._packed,
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return the pending file count, document count and uncompressed bytes for each index."""
        lines = empty_frame(
            spark, dict.fromkeys(("index_name", "file_name", "value"), "string")
        )
        if glob_exists(spark, f"{escape_glob(self.path)}/index_name=*"):
            reader = spark.read.schema("value string, index_name string")
            lines = reader.text(escape_glob(self.path)).select(
                "*", "_metadata.file_name"
            )
        return (
            lines.groupBy("index_name", "file_name")
            .agg(
                (count("*") / 2).cast("bigint").alias("documents"),
                F.sum(octet_length("value") + 1).alias("bytes"),
            )
            .groupBy("index_name")
            .agg(count("*").alias("files"), *sum_columns("documents", "bytes"))
        )


@dataclass(frozen=True)
class IndexConnector:
    """A search cluster sink using a Spark data source, keyed by ``index_name`` and ``doc_id``."""

    source_format: str
    options: Mapping[str, str]
    fields: Sequence[str] = LAKE_COLUMNS

    def add(self, documents: DataFrame) -> None:
        """Write one flattened row per document through the connector."""
        fields = [col(name).cast("string") for name in self.fields]
        flat_df = with_fields(documents, self.fields).select(*DOCUMENT_KEY, *fields)
        flat_df.write.format(self.source_format).options(**self.options).mode(
            "append"
        ).save()

    def replace(self, documents: DataFrame) -> None:
        """Delegate to ``add``, since the cluster upserts by ID."""
        self.add(documents)


def elasticsearch(
    nodes: str,
    options: Mapping[str, str] | None = None,
    extra_fields: Sequence[str] = (),
) -> IndexConnector:
    """Create an Elasticsearch sink. Requires a connector built for Spark 4 on the classpath."""
    defaults = {
        "es.nodes": nodes,
        "es.port": "9200",
        "es.nodes.wan.only": "true",
        "es.resource": "{index_name}",
        "es.mapping.id": "doc_id",
        "es.mapping.exclude": ",".join(DOCUMENT_KEY),
    }
    settings = {**defaults, **(options or {})}
    return IndexConnector(
        "org.elasticsearch.spark.sql", settings, (*LAKE_COLUMNS, *extra_fields)
    )
