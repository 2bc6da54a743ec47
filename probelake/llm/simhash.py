"""Group near-duplicate documents whose SimHash fingerprints differ in only a few bits.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r/2
intersect. Each distinct fingerprint therefore emits every variant in its ball, and a single shuffle
on the variant co-locates all near-duplicate pairs. Fingerprints are deduplicated first, so the
number sharing a variant is bounded by the ball size (65 at distance 2), regardless of data skew.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_digest

from probelake.llm import tables
from probelake.llm.batches import map_values
from probelake.llm.columns import document_key, hex_digits
from probelake.operators.graphs import connected_components
from probelake.operators.joins import salted_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over XXH64 word shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shifted = (
            words[start + i : start + i + _SHINGLES_AT_ONCE] for i in range(width)
        )
        hashes = [
            xxh64_digest(shingle, HASH_SEED)
            for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``radius`` bits set."""
    bits = [*(1 << i for i in range(63)), -(1 << 63)]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all near-duplicate pairs.

    All fingerprints sharing a variant are within ``max_distance`` of the smallest one that reaches
    it in at most ``max_distance // 2`` bit flips. Each is linked only to that hub, so the edge
    count per variant is linear in its number of fingerprints. Self-loops are excluded.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "balls are only small enough to emit for distances from 0 to 4"
        )
    masks = ", ".join(f"{mask}L" for mask in _bit_flip_masks((max_distance + 1) // 2))
    variants = fingerprints.withColumn("flip", explode(expr(f"array({masks})"))).select(
        col("fingerprint").bitwiseXOR(col("flip")).alias("variant"), "flip"
    )
    fingerprint = col("variant").bitwiseXOR(col("flip"))
    hub_candidate = when(bit_count("flip") <= max_distance // 2, fingerprint)
    hub = F.min(hub_candidate).over(Window.partitionBy("variant"))
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    collisions = variants.select(fingerprint.alias("a"), hub.alias("b"))
    return collisions.filter(distance.between(1, max_distance)).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize only each document's ``key`` and ``fingerprint`` for downstream stages."""
    fingerprint = map_values(
        lambda text: simhash(text, shingle_words),
        col("text").cast("binary"),
        pa.int64(),
    )
    fingerprints = docs.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )
    return tables.stored(fingerprints, "simhash-fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its minimum key (``first``) and its cluster's (``head``)."""
    distinct = tables.stored(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "simhash-distinct",
    )
    components = connected_components(find_near_duplicate_edges(distinct, max_distance))
    clustered = tables.stored(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "simhash-linked",
    )
    canonical_keys = clustered.groupBy("component").agg(F.min("first").alias("head"))
    resolved = salted_lookup(clustered, canonical_keys, ["component"], ["fingerprint"])
    return distinct.join(
        resolved.select("fingerprint", "head"), "fingerprint", "left"
    ).withColumn("head", coalesce("head", "first"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate input rows produce duplicate output rows. ``component_id`` is null only if every id in
    the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    component_ids = _cluster_fingerprints(fingerprints, max_distance).select(
        "fingerprint", col("head.doc_id").alias("component_id")
    )
    members = fingerprints.select("key.doc_id", "fingerprint")
    grouped = salted_lookup(members, component_ids, ["fingerprint"], ["doc_id"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to exactly one row with the minimum id."""
    groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = groups.filter(col("first") == col("head")).select(
        to_json("head").alias("key")
    )
    keyed_docs = docs.select(
        to_json(document_key()).alias("key"), struct("*").alias("row")
    )
    # An inner join on a string key preserves partitioning, so dropDuplicates adds no shuffle.
    return (
        keyed_docs.join(canonical_keys, "key").dropDuplicates(["key"]).select("row.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(tables.documents(spark, data_dir))
    return groups.withColumn("fingerprint", hex_digits(col("fingerprint")))
