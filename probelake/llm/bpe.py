"""Byte-level BPE encoding using a lookup table of distinct words.

Spark splits texts into words and counts them, so each distinct word is tokenized once. Token ids
are then mapped back to word positions in two ways. Frequent words, which would skew a join, are
looked up in a size-limited broadcast subset of the table. All remaining words go through a shuffle
join and are collected into one list per document, ordered by position. Texts are never shuffled:
each document is represented by the compressed indices of its words in the broadcast table.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode_outer,
    flatten,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import pre_tokenizers

from probelake.llm import tables
from probelake.llm.batches import as_list, concat_segments, split_batches_by_size
from probelake.llm.bpe_pieces import Batches, decode_batches
from probelake.llm.columns import document_key, text_or_empty
from probelake.llm.vocabulary import Vocabulary, tokenizer_file, unpack_ids

BROADCAST_BYTES = 24 << 20

# Unicode whitespace characters.
_WHITESPACE_CHARS = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Splits only where the byte-level pre-tokenizer also splits, and leaves it any further splits.
# Those occur around apostrophes and characters newer than the JVM's Unicode tables (Cn).
_WORD_PATTERN = "|".join(
    (
        r" ?\p{L}++(?!\p{Cn})",
        rf" ?[^{_WHITESPACE_CHARS}\p{{L}}\p{{Cn}}']++(?![\p{{Cn}}'])",
        rf" ?[^{_WHITESPACE_CHARS}]++",
        rf"[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])",
        rf"[{_WHITESPACE_CHARS}]",
    )
)
_ROW_OVERHEAD_BYTES = 48
# Estimated memory per word while a task assembles token ids.
_BYTES_PER_WORD = 16
_WORD_BATCH_SIZE = 1 << 20


def _get_added_tokens(vocabulary: Vocabulary) -> list[str]:
    """Return the added tokens, longest first. Raise if the tokenizer is not plain byte-level."""
    tokenizer = vocabulary.tokenizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or tokenizer.normalizer is not None
        or any(token.lstrip or token.rstrip or token.single_word for token in added)
    ):
        raise ValueError(
            "only plain byte-level tokenizers can be applied through a word table"
        )
    return sorted((token.content for token in added), key=len, reverse=True)


def split_words(text: Column, added_tokens: Sequence[str] = ()) -> Column:
    """Split text losslessly into words that can be encoded independently."""

    def extract_words(segment: Column) -> Column:
        return regexp_extract_all(segment, lit(_WORD_PATTERN), 0)

    if not added_tokens:
        return extract_words(text)
    added_regex = "|".join(map(re.escape, added_tokens))
    segments = regexp_extract_all(
        text, lit(rf"(?s){added_regex}|.+?(?={added_regex}|\z)"), 0
    )
    segment_words = transform(
        segments,
        lambda s: when(s.isin(*added_tokens), array(s)).otherwise(extract_words(s)),
    )
    prefixes = {token[:2] for token in added_tokens}
    has_added_prefix = reduce(or_, map(text.contains, sorted(prefixes)))
    return when(has_added_prefix, flatten(segment_words)).otherwise(extract_words(text))


def _pretokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, *extra_cols: Column
) -> DataFrame:
    """Return each document's ``key`` and ``words``, along with ``extra_cols``."""
    keyed_df = docs.select(
        document_key().alias("key"), text_or_empty().alias("text"), *extra_cols
    )
    words = split_words(col("text"), _get_added_tokens(vocabulary))
    return keyed_df.withColumn("words", words).drop("text")


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the documents with its ``count`` and packed ``ids``."""
    get_vocabulary = vocabulary.shared(docs.sparkSession)

    @arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(get_vocabulary().encode(as_list(words)), pa.binary())

    pretokenized_df = _pretokenize_documents(docs, vocabulary)
    counts_df = (
        pretokenized_df.select(explode_outer("words").alias("word"))
        .dropna()
        .groupBy("word")
        .count()
    )
    return counts_df.withColumn("ids", encode_words("word"))


def _should_broadcast(words_df: DataFrame, budget_bytes: int) -> Column:
    """Return a predicate for the words with the most occurrences per byte that fit the budget."""
    row_bytes = octet_length("word") + octet_length("ids") + _ROW_OVERHEAD_BYTES
    bucket = floor(8 * log2(col("count") / row_bytes))
    # Safe to collect: buckets are logarithms of 64-bit numbers, so there are fewer than a thousand.
    for bucket_id, bucket_bytes in sorted(
        words_df.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return bucket > bucket_id
    return lit(True)


def _rare_word_ids(
    pretokenized_df: DataFrame, frequent_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Collect the token ids of rare words for each document ``key``, ordered by position."""
    matched_df = (
        pretokenized_df.select(
            "key", posexplode_outer("words").alias("position", "word")
        )
        .join(broadcast(frequent_df.select("word")), "word", "left_anti")
        .join(rare_df, "word")
    )
    by_position = sort_array(collect_set(struct("position", "ids")))
    return matched_df.groupBy("key").agg(by_position["ids"].alias("rare"))


def _compress_indices(places: np.ndarray) -> bytes:
    """Compress uint32 indices, splitting them into byte planes so small values compress well."""
    return zlib.compress(
        places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_indices(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")


def _lookup_word_indices(frequent_words: Broadcast, words: Column) -> Column:
    """Return compressed 1-based indices into ``frequent_words``, using 0 for rare words."""

    @arrow_udf("binary")
    def lookup_indices(word_lists: pa.Array) -> pa.Array:
        flat_words = word_lists.flatten()
        indices = np.empty(len(flat_words), np.int32)
        for start in range(0, len(flat_words), _WORD_BATCH_SIZE):
            matches = pc.index_in(
                flat_words.slice(start, _WORD_BATCH_SIZE), frequent_words.value
            )
            indices[start : start + len(matches)] = matches.fill_null(-1).to_numpy() + 1
        # Otherwise Arrow retains memory from the lookups for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        end_offsets = np.cumsum(word_lists.value_lengths())
        return pa.array(
            map(_compress_indices, np.split(indices, end_offsets)[:-1]), pa.binary()
        )

    return lookup_indices(words)


def _assemble_token_ids(batch: pa.RecordBatch, frequent_ids: pa.Array) -> pa.Array:
    """Build each document's packed ids from its word indices (``places``) and ``rare`` word ids."""
    doc_indices = list(map(_decompress_indices, as_list(batch["places"])))
    indices = np.concatenate(doc_indices).astype(np.int64) - 1
    rare_ids = batch["rare"].flatten()
    if np.count_nonzero(indices < 0) != len(rare_ids):
        raise RuntimeError("the documents changed while they were being encoded")
    indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
    ids = pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
    return concat_segments(ids, np.cumsum([0, *map(len, doc_indices)]))


def _prepare_encoding(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int, order: Column | None
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return per-document encoding inputs and a function that assembles them into token ids."""
    words_df = tables.stored(build_word_table(docs, vocabulary), "bpe-words")
    is_frequent = _should_broadcast(words_df, broadcast_bytes)
    frequent_df = words_df.filter(is_frequent)
    rare_df = words_df.filter(~is_frequent)
    rare_ids_df = tables.stored(
        _rare_word_ids(_pretokenize_documents(docs, vocabulary), frequent_df, rare_df),
        "bpe-rare-words",
    )

    frequent_table = frequent_df.toArrow().sort_by([("count", "descending")])
    frequent_words, frequent_ids = (
        docs.sparkSession.sparkContext.broadcast(frequent_table[name].combine_chunks())
        for name in ("word", "ids")
    )
    id_type = vocabulary.id_type

    def assemble(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, lambda batch: batch["size"]):
            ids = unpack_ids(_assemble_token_ids(chunk, frequent_ids.value), id_type)
            id_bytes = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            columns = [chunk["doc_id"], ids, pa.array(id_bytes, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "ids", "id_bytes"])

    extra_cols = [] if order is None else [order.alias("order")]
    indexed_df = _pretokenize_documents(docs, vocabulary, *extra_cols).withColumns(
        {
            "places": _lookup_word_indices(frequent_words, col("words")),
            "size": size("words").cast("long") * _BYTES_PER_WORD,
        }
    )
    joined_df = indexed_df.drop("words").join(rare_ids_df, "key", "left")
    if order is not None:
        # Materialize because a sort reads its input twice, first to sample range partition bounds.
        joined_df = tables.stored(joined_df, "bpe-documents").orderBy("order")
    return joined_df.select("key.doc_id", "places", "size", "rare"), assemble


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_bytes: int = BROADCAST_BYTES,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``id_bytes`` (ids as little-endian uint32).

    The ids match the tokenizer's output for the full text; ``broadcast_bytes`` affects only the
    query plan. Null and empty texts produce no ids. Duplicate rows and rows with a null or
    duplicate ``doc_id`` each get their own result. Other columns are ignored. If ``order``, an
    expression on ``docs``, is given, the result is sorted by it with ties in arbitrary order.
    Sorting adds a shuffle of the compressed word indices, not the token ids.
    """
    prepared_df, assemble = _prepare_encoding(docs, vocabulary, broadcast_bytes, order)
    return prepared_df.mapInArrow(
        assemble, _schema_with_doc_id(prepared_df, "ids array<int>, id_bytes binary")
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, order: Column | None = None
) -> DataFrame:
    """Return the output of ``encode`` plus ``decoded``, the text decoded from the token ids."""
    prepared_df, assemble = _prepare_encoding(docs, vocabulary, BROADCAST_BYTES, order)
    schema = _schema_with_doc_id(
        prepared_df, "ids array<int>, id_bytes binary, decoded string"
    )
    return decode_batches(prepared_df, assemble, vocabulary, schema)


def digest_columns() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for ``round_trip`` output."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def load_default_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary used for the published corpus."""
    return Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json"))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = tables.documents(spark, data_dir)
    return round_trip(docs, load_default_vocabulary()).select(
        "doc_id", *digest_columns()
    )
