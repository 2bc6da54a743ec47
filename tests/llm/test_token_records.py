"""Tests for token records: lossless round trips, shuffled reads and corruption detection."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from probelake.llm import vocabulary as vocabularies
from probelake.llm.record_format import (
    CorruptRecordError,
    serialize_record,
    read_record,
)
from probelake.llm.token_records import RecordFiles, token_record_digests
from probelake.llm.vocabulary import Vocabulary, tokenizer_file
from probelake.runtime import overriding
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    documents_table,
    generate_text,
    write_corpus,
)

MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file("word_bpe_49k.json"))


def encode_token_ids(vocabulary, text):
    return [*vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_serialized_record_matches_documented_format():
    def masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return ((int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    length = bytes([14, *[0] * 7])
    payload = bytes([2, 1, 7, *[0] * 7, 5, 0, 0, 1])
    assert serialize_record(7, b"\5\0\0\1", 2) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_bit_flips_and_truncation_at_every_offset():
    record = serialize_record(None, np.array([70_000], "<u4").tobytes(), 4)
    doc_id, token_ids = read_record(io.BytesIO(record))
    assert (doc_id, token_ids.tolist()) == (None, [70_000])
    for offset in range(len(record)):
        # Deliberately corrupt the record.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_encode_by_word_matches_full_text_encoding_on_cache_overflow(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(vocabularies, "KNOWN_WORDS", 50)
    rng = random.Random(1)
    fragments = [*"aZJsé漢İǅªʰ1,.'! \n", "\N{COMBINING CARON}", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    for _ in range(2):
        assert vocabulary.encode_by_word(
            pa.array(texts)
        ).to_pylist() == vocabulary.encode(texts)
    assert 0 < len(vocabulary.known_words) <= 50


def test_ordered_and_shuffled_reads_round_trip_and_truncated_shard_fails(
    spark, tmp_path, vocabulary
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id)) for doc_id in range(60, 20, -1)),
    ]
    files = RecordFiles(spark, tmp_path)
    docs_df = documents(spark, rows, "ids start shard offset")
    with overriding(spark, MULTI_TASK_SETTINGS):
        files.write(docs_df, vocabulary, end_id=1, shard_bytes=2000)
    shards = sorted((tmp_path / "records").iterdir())
    assert (
        len(shards) > 6 and len({shard.name.partition("-")[0] for shard in shards}) == 3
    )

    ordered_rows = sorted(collect_rows(files.read()), key=lambda row: row[1])
    doc_ids, start_offsets, sequences, id_bytes = zip(*ordered_rows)
    assert [np.frombuffer(packed, "<u4").tolist() for packed in id_bytes] == list(
        sequences
    )
    assert to_multiset(zip(doc_ids, map(tuple, sequences))) == to_multiset(
        (doc_id, tuple(encode_token_ids(vocabulary, text))) for doc_id, text in rows
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(start_offsets) == list(accumulate(map(len, sequences[:-1]), initial=0))

    shuffled, same_seed, other_seed = (
        collect_rows(files.read_shuffled(seed)) for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed and shuffled != ordered_rows == sorted(
        shuffled, key=lambda row: row[1]
    )

    with pytest.raises(AnalysisException, match="already exists"):
        files.write(docs_df, vocabulary, end_id=1)
    shards[1].write_bytes(b"")
    with pytest.raises(PythonException, match="cut off"):
        files.read().count()


def test_digests_match_tokenizer_output(spark, tmp_path, vocabulary):
    table = documents_table(reversed(list(enumerate(EDGE_CASE_TEXTS))))
    sequences = [encode_token_ids(vocabulary, text) for text in EDGE_CASE_TEXTS]
    start_offsets = accumulate(map(len, sequences), initial=0)
    assert to_multiset(
        token_record_digests(spark, write_corpus(tmp_path, documents=table))
    ) == to_multiset(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, (start, token_ids) in enumerate(zip(start_offsets, sequences))
    )


def test_empty_input_writes_no_shards(spark, tmp_path, vocabulary):
    files = RecordFiles(spark, tmp_path)
    files.write(documents(spark, []), vocabulary, end_id=1)
    assert files.read().isEmpty() and not (tmp_path / "records").exists()


def test_write_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    byte_vocabulary = Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="word by word"):
        RecordFiles(spark, tmp_path).write(
            documents(spark, []), byte_vocabulary, 1, by_word=True
        )
