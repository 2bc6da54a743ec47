"""Test word-table BPE against the reference tokenizer applied to whole texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from probelake.llm import batches, bpe, tables
from probelake.llm.bpe_pieces import decode
from probelake.llm.vocabulary import Vocabulary, tokenizer_file
from probelake.runtime import overriding
from tests.comparing import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_table,
    physical_plan,
    write_corpus,
)

# A letter, a digit and a symbol added after Unicode 13, plus an unassigned code point.
NEW_CHARACTERS = [chr(code_point) for code_point in (0x0870, 0x11F50, 0x1FAE0, 0x0378)]
TEXT_FRAGMENTS = [
    *"'''stdm aZé漢1²٣.!-_<|\t\n\r\x0b\x1c\x85\xa0\0😀",
    *NEW_CHARACTERS,
    "  ",
    "ll",
    "re",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_default_vocabulary()


def encode_token_ids(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_encode_matches_tokenizer_for_any_broadcast_size(
    spark, vocabulary, broadcast_bytes
):
    rng = random.Random(broadcast_bytes)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(3000)),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows, "key items ids rare"), vocabulary, broadcast_bytes
    )
    assert to_multiset(
        (doc_id, *ids)
        for doc_id, ids in collect_rows(encoded_df.select("doc_id", "ids"))
    ) == to_multiset(
        (doc_id, *encode_token_ids(vocabulary, text)) for doc_id, text in rows
    )


def test_round_trip_is_lossless(spark, tmp_path, vocabulary):
    def compute_digests(text: str) -> tuple:
        ids = np.array(encode_token_ids(vocabulary, text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    digests_df = bpe.bpe_digests(
        spark, write_corpus(tmp_path, documents=documents_table(EDGE_CASE_ROWS))
    )
    assert to_multiset(digests_df) == to_multiset(
        (doc_id, *compute_digests(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )


def test_row_order_follows_input_files_or_sorted_join(spark, tmp_path, vocabulary):
    rows = [(-i, "word " * i**2) for i in range(12)]
    for part, start in enumerate(range(0, len(rows), 3), 99_998):
        write_corpus(
            tmp_path, **{f"part-{part}": documents_table(rows[start : start + 3])}
        )
    docs_df = spark.read.parquet(str(tmp_path))
    doc_ids = [row[:1] for row in rows]
    assert collect_rows(docs_df.select("doc_id")) != doc_ids
    encoded_df = bpe.encode(docs_df, vocabulary, order=tables.row_order(docs_df))
    assert collect_rows(encoded_df.select("doc_id")) == doc_ids

    joined_df = docs_df.join(docs_df.select("doc_id"), "doc_id").orderBy("n_chars")
    keyed_rows = collect_rows(joined_df.select(tables.row_order(joined_df), "doc_id"))
    assert [row[1:] for row in sorted(keyed_rows)] == doc_ids


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, vocabulary):
    rng = random.Random(1)
    sequences = [[], [50256, 99_999], list(range(50257))]
    sequences += [rng.choices(range(256), k=6) for _ in range(500)]
    texts = [
        vocabulary.tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    sequences, texts = [*sequences, None, [None, 0]], [*texts, "", "!"]
    table = pa.table(
        {"ids": sequences, "head": texts, "decoded": texts[::-1], "value": texts}
    )
    decoded_df = decode(spark.createDataFrame(table).coalesce(2), vocabulary)
    assert collect_rows(decoded_df) == [(text,) * 3 for text in texts]


def test_small_blocks_round_trip_without_shuffling_text(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(batches, "WORKING_BYTES", 100)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        decoded_df = decode(
            bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
        )
        texts = to_multiset(decoded_df.select("doc_id", "decoded"))
        shuffled_columns = re.findall(
            r"Exchange hashpartitioning.*\n.*Project (.*)", physical_plan(decoded_df)
        )
    assert texts == to_multiset((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert shuffled_columns and not any(
        "text#" in columns for columns in shuffled_columns
    )


def test_round_trip_uses_single_map_in_arrow_without_exploding_ids(spark, vocabulary):
    decoded_df = bpe.round_trip(documents(spark, [(1, "to be, to be")]), vocabulary)
    plan = physical_plan(decoded_df)
    assert plan.count("MapInArrow") == 1 and "Join [id#" not in plan
    assert collect_rows(decoded_df.select("decoded")) == [("to be, to be",)]


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be, to be"), (2, " be")]), vocabulary
    )
    assert to_multiset(words_df.select("word", "count")) == to_multiset(
        [("to", 1), (" be", 3), (",", 1), (" to", 1)]
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []),
            Vocabulary.from_file(tokenizer_file("word_bpe_49k.json")),
        )
