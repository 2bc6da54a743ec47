"""Test Order MinHash against a pure-Python reference and check its sensitivity to edits."""

import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from probelake.llm.order_minhash import (
    OrderMinHash,
    signature_similarity,
    with_signatures,
)
from probelake.runtime import literal_frame
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, physical_plan, generate_text


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's xxhash64, which seeds each value's hash with the previous hash."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def pack_int(value: int, n_bytes: int) -> bytes:
    return value.to_bytes(n_bytes, "little", signed=True)


def reference_signature(text: str | None, scheme: OrderMinHash) -> list[int]:
    padded = "\0 " * scheme.k + re.sub("[漢字、かな]", r" \g<0> ", text or "")
    words = list(re.finditer(r"\S{1,32}", padded, re.ASCII))[1:]
    kmers = [
        padded[a.start() : b.end()].encode()
        for a, b in zip(words, words[scheme.k - 1 :])
    ]
    kmer_counts, ranked = Counter(), []
    for position, kmer in enumerate(kmers):
        rank = chained_hash(kmer, pack_int(scheme.seed, 4)) >> 28
        if kmer_counts[kmer]:
            rank = (
                chained_hash(pack_int(rank, 8), pack_int(kmer_counts[kmer] - 1, 4))
                >> 28
            )
        kmer_counts[kmer] += 1
        ranked.append((rank, position))

    sample_size = 3 * scheme.tuple_size * scheme.slots
    buckets = defaultdict(list)
    lowest_ranked = sorted(ranked)[:sample_size]
    for round_index in range(-(-sample_size // max(len(lowest_ranked), 1))):
        for rank, position in lowest_ranked:
            slot = (
                chained_hash(pack_int(rank, 8), pack_int(round_index, 4)) >> 28
            ) % scheme.slots
            buckets[slot].append(position)
    tuples = {
        slot: sorted(buckets[slot][: scheme.tuple_size]) for slot in sorted(buckets)
    }
    return [
        slot << 32
        | chained_hash(*(kmers[position] for position in positions)) % 2**64 >> 32
        for slot, positions in tuples.items()
    ]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, slots=8, seed=5)]
)
def test_signatures_match_reference_implementation(spark, scheme):
    signatures_df = with_signatures(
        documents(spark, EDGE_CASE_ROWS, "signature"), scheme
    )
    expected = [
        (doc_id, reference_signature(text, scheme)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(signatures_df.select("doc_id", "signature")) == expected
    assert not re.search("Exchange|Python|Arrow", physical_plan(signatures_df))


def compute_similarities(spark, pairs, scheme=OrderMinHash(slots=256)):
    pairs_df = literal_frame(spark, pairs, {"a": "string", "b": "string"}).repartition(
        1
    )
    signatures_df = pairs_df.select(
        *(scheme.signature(column).alias(column) for column in "ab")
    )
    return [
        value
        for (value,) in collect_rows(
            signatures_df.select(signature_similarity("a", "b"))
        )
    ]


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(1, 1000).split()
    replacements = generate_text(2, 1000).split()
    pairs = [
        (" ".join(words), " ".join(replacements[:n] + words[n:]))
        for n in (0, 30, 150, 333, 1000)
    ]
    jaccard_scores = [(1000 - n) / (1000 + n) for n in (0, 30, 150, 333, 1000)]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [score**2 for score in jaccard_scores], abs=0.08
    )


def test_similarity_is_sensitive_to_order_and_repetition_unlike_standard_minhash(spark):
    first = generate_text(1, 500) + " "
    second = generate_text(2, 500) + " "
    pairs = [
        (first + second, second + first),
        (first, first * 2),
        ("", None),
        ("", first),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [0.5, 0.25, 1, 0], abs=0.08
    )
    assert (
        compute_similarities(spark, pairs[:1], OrderMinHash(tuple_size=1, slots=256))[0]
        > 0.95
    )


def test_empty_input_produces_no_signatures(spark):
    assert with_signatures(documents(spark, [])).isEmpty()
