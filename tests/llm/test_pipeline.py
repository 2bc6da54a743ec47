"""End-to-end corpus pipeline tests. The credential and the low-quality text are synthetic."""

import pytest

import corpus_pipeline
from probelake.llm import bpe, mixing, tables
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_table,
    generate_text,
    write_corpus,
)


def test_output_tokens_reflect_every_stage(spark, tmp_path):
    secret_template = generate_text(1) + " The token = {} leaked."
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(10, 17)}
    rows = [
        (1, secret_template.format("made-up-value"), "small"),
        (2, generate_text(2).replace(" ", "$$ "), "small"),
    ]
    rows += [
        (3, "too short", "small"),
        (4, None, None),
        (99, generate_text(10) + " ", "small"),
    ]
    rows += [(doc_id, text, "small") for doc_id, text in clean_texts.items()]
    rows += [(doc_id, generate_text(doc_id), "hot") for doc_id in range(100, 140)]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents_table(rows))
    )

    tokenizer = bpe.load_default_vocabulary().tokenizer
    texts = {row.doc_id: tokenizer.decode(row.ids) for row in result_df.collect()}
    small_source_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id < 100
    }
    assert small_source_texts == {
        1: secret_template.format("[REDACTED]"),
        **clean_texts,
    }
    # The hot source's weight is capped at the average source size: 24 documents vs. the other's 8.
    n_hot_docs = sum(doc_id >= 100 for doc_id in texts)
    assert (
        n_hot_docs < 40 and abs(n_hot_docs - 24 / 32 * len(texts)) < mixing.BLOCK_SIZE
    )

    docs_df = tables.documents(spark, str(tmp_path))
    mixed_df = corpus_pipeline.mix_sources(
        spark, docs_df.filter("doc_id NOT IN (2, 3, 4, 99)"), "unused"
    )
    assert list(texts) == [row.doc_id for row in mixed_df.collect()]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        (corpus_pipeline.filter_by_rules, 4),
        (corpus_pipeline.drop_near_duplicates, len(EDGE_CASE_ROWS) - 4),
        (corpus_pipeline.redact_secrets, len(EDGE_CASE_ROWS)),
        (corpus_pipeline.mix_sources, len(EDGE_CASE_ROWS)),
    ],
)
def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, stage, rows_left):
    docs_df = documents(spark, EDGE_CASE_ROWS, "row key measures secrets slot")
    result_df = stage(spark, docs_df, "unused")
    output_rows = to_multiset(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert output_rows <= to_multiset(docs_df) and output_rows.total() == rows_left


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=documents_table([]))
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
