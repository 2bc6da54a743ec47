"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in shared scratch
storage and read back as the next stage's input, so losing an executor never recomputes an earlier
stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from probelake.llm import bpe, mixing, quality_rules, secret_scan, simhash, tables
from probelake.runtime import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate group, and drop exact duplicate rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources and downsample dominant ones. Null is treated as its own source."""
    schedule = mixing.schedule_sources(docs, mixing.compute_balanced_weights(docs))
    return mixing.apply_schedule(docs, schedule)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A null text has no ids. Rows keep the order written by the mixing stage.
    """
    encoded = bpe.round_trip(
        docs, bpe.load_default_vocabulary(), tables.row_order(docs)
    )
    return encoded.select("doc_id", *bpe.digest_columns(), "ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. An empty corpus returns no rows."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
