"""Write a corpus as length-delimited records of token ids, and read it in order or shuffled.

    records/*.rec   shard files; sorted by name, they hold the documents in ascending doc_id order
    index/          Parquet, per record: doc_id, shard, offset, length, n_tokens, start_in_shard
    manifest/       Parquet, per shard: shard, n_records, n_tokens, first_token; written last

Each shard is written to a unique temporary file and renamed once complete. Task retries write the
same bytes, and Spark commits the index, so losing an executor never publishes partial output.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, count
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.llm import tables
from probelake.llm.batches import WORKING_BYTES, batch_by_size, split_batches_by_size
from probelake.llm.columns import text_or_empty
from probelake.llm.record_format import Record, serialize_record, read_record
from probelake.llm.vocabulary import Vocabulary, tokenizer_file
from probelake.runtime import parallelism, new_scratch_path
from probelake.sources.archive import object_store
from probelake.sources.object_store import ObjectStore
from probelake.sources.paths import escape_glob, qualify_path

SHARD_BYTES = 256 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "n_tokens": pa.int64(),
        "start_in_shard": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "id_bytes": pa.binary(),
    }
)
_INDEX_BATCH_SIZE = 10_000
_MAX_OPEN_SHARDS = 64
_ROW_OVERHEAD_BYTES = 256


def _write_shards(
    sequences: Iterator[tuple[int | None, bytes]],
    store: ObjectStore,
    uri: str,
    bytes_per_id: int,
    shard_bytes: int,
) -> Iterator[tuple]:
    """Write one partition's sequences to shards, yielding an index entry for each sequence."""
    file_system, folder = store.locate(f"{uri}/records")
    for shard_number, first_sequence in zip(count(), sequences):
        shard = f"{TaskContext.get().partitionId():07d}-{shard_number:05d}.rec"
        temp_path = f"{folder}/.{shard}.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        offset = start = 0
        with file_system.open_output_stream(temp_path, None, WORKING_BYTES) as stream:
            for doc_id, ids in chain([first_sequence], sequences):
                length = stream.write(serialize_record(doc_id, ids, bytes_per_id))
                yield doc_id, shard, offset, length, len(ids) // bytes_per_id, start
                offset, start = offset + length, start + len(ids) // bytes_per_id
                if offset >= shard_bytes:
                    break
        file_system.move(temp_path, f"{folder}/{shard}")


class RecordFiles:
    """Reader and writer for token records in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: Path | str) -> None:
        self.spark = spark
        self.uri = qualify_path(spark, str(folder))

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        by_word: bool = False,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id`` and write it as one record.

        Null or empty text produces only ``end_id``. Null doc ids sort first, ties are ordered by a
        hash of the text, and duplicate rows are kept. Empty input produces no shards. Other columns
        are ignored. The write fails if the folder already contains an index.

        ``by_word`` is several times faster, and produces the same ids for tokenizers that drop
        whitespace, use no context across it and mark word endings.
        """
        if by_word and not vocabulary.can_encode_by_word():
            raise ValueError("this tokenizer cannot encode a text word by word")
        get_vocabulary = vocabulary.shared(self.spark)
        store, uri = object_store(self.spark), self.uri
        eos = end_id.to_bytes(vocabulary.id_type.itemsize, "little")

        def tokenize(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, bytes]]:
            for chunk in split_batches_by_size(
                batches, lambda batch: pc.binary_length(batch["text"])
            ):
                if by_word:
                    encoded = get_vocabulary().encode_by_word(chunk["text"]).to_pylist()
                else:
                    encoded = get_vocabulary().encode(chunk["text"].to_pylist())
                yield from zip(
                    chunk["doc_id"].to_pylist(), (ids + eos for ids in encoded)
                )

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = _write_shards(
                tokenize(batches), store, uri, len(eos), shard_bytes
            )
            for entry_batch in batched(entries, _INDEX_BATCH_SIZE):
                yield pa.record_batch(list(map(list, zip(*entry_batch))), _INDEX_SCHEMA)

        (
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .repartitionByRange("doc_id", F.hash("text"))
            .sortWithinPartitions("doc_id", F.hash("text"), "text")
            .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
            .write.parquet(f"{uri}/index")
        )
        self._write_manifest()

    def _write_manifest(self) -> None:
        shards = self.index().groupBy("shard")
        totals = shards.agg(
            F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
        )
        # An unpartitioned window is safe: one row per shard, a few hundred thousand for 100 TB.
        running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
        manifest = totals.withColumn("first_token", running_total - col("n_tokens"))
        manifest.write.parquet(f"{self.uri}/manifest")

    def index(self) -> DataFrame:
        """Read the index, which holds each record's shard and offset."""
        return self.spark.read.parquet(f"{escape_glob(self.uri)}/index")

    def manifest(self) -> DataFrame:
        """Read the manifest, which holds each shard's record and token counts."""
        return self.spark.read.parquet(f"{escape_glob(self.uri)}/manifest")

    def read(self) -> DataFrame:
        """Stream and verify all shards.

        Each row has ``doc_id``, ``start`` (its global token offset), ``ids``, and ``id_bytes`` (the
        same ids packed as little-endian uint32).
        """
        store, uri = object_store(self.spark), self.uri

        def scan_shards(shards: Iterable[dict]) -> Iterator[tuple[int, Record]]:
            for shard in shards:
                file_system, path = store.locate(f"{uri}/records/{shard['shard']}")
                start = shard["first_token"]
                with file_system.open_input_stream(path, None, WORKING_BYTES) as stream:
                    for _ in range(shard["n_records"]):
                        record = read_record(stream)
                        yield start, record
                        start += len(record.ids)

        return _read_sequences(
            self.manifest().repartition(4 * parallelism(self.spark)), scan_shards
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Return the same rows as ``read`` in a random order determined by ``seed``.

        Only the index is shuffled. Each record is then fetched by its offset.
        """
        store, uri = object_store(self.spark), self.uri

        def fetch(entries: Iterable[dict]) -> Iterator[tuple[int, Record]]:
            file_system, folder = store.locate(f"{uri}/records")
            open_cached = lru_cache(_MAX_OPEN_SHARDS)(file_system.open_input_file)
            for entry in entries:
                shard = open_cached(f"{folder}/{entry['shard']}")
                data = shard.read_at(entry["length"], entry["offset"])
                yield entry["start"], read_record(pa.BufferReader(data))

        start = (col("first_token") + col("start_in_shard")).alias("start")
        entries = self.index().join(
            self.manifest().select("shard", "first_token"), "shard"
        )
        entries = entries.select("shard", "offset", "length", start)
        return _read_sequences(
            entries.orderBy(xxhash64("start", lit(seed)), "start"), fetch
        )


def _read_sequences(
    requests: DataFrame,
    read_records: Callable[[Iterable[dict]], Iterator[tuple[int, Record]]],
) -> DataFrame:
    """Read each partition's requested records and token offsets, in batches of a few megabytes."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = read_records(row for batch in batches for row in batch.to_pylist())
        rows = (
            (doc_id, start, ids.astype("i4"), ids.astype("<u4").tobytes())
            for start, (doc_id, ids) in records
        )
        for row_batch in batch_by_size(
            rows, lambda row: len(row[-1]) + _ROW_OVERHEAD_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*row_batch))), _SEQUENCE_SCHEMA)

    return requests.mapInArrow(read_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through records and return each document's start, length and CRC-32."""
    files = RecordFiles(spark, new_scratch_path(spark, "token-records"))
    vocabulary = Vocabulary.from_file(tokenizer_file("word_bpe_49k.json"))
    files.write(tables.documents(spark, data_dir), vocabulary, end_id=1, by_word=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return files.read().select(
        "doc_id", "start", n_tokens, crc32("id_bytes").alias("ids_crc32")
    )
