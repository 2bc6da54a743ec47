"""Order MinHash: signatures whose similarity reflects edit distance as well as content overlap.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance", 2019. Each k-mer is tagged with its occurrence number, so duplicates count. Each
signature slot selects the smallest tagged k-mers under its own random permutation, restores their
text order and hashes the resulting tuple. Moving a passage therefore changes slots that plain
MinHash would leave unchanged.

Hashing every k-mer once per slot would multiply the cost by the number of slots. Instead, k-mers
are ranked by a single hash and assigned to random slots in that order, over several rounds for
short texts, and each slot keeps the first ones it receives (Dahlgaard, Knudsen and Thorup, "Fast
similarity sketching", 2017). Everything is a per-row array expression, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    concat,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from probelake.llm.columns import ceil_div, hex_digits, indices, let, text_or_empty

# Words are split every 32 characters. In scripts written without spaces, each character is a word.
_WORD_PATTERN = r"\S{1,32}+"
_UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]"

# Sort keys are packed integers with the k-mer's position in the low bits. This is enough bits to
# index any array of 64-bit values that Spark can hold.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Stop assigning k-mers at this multiple of the total slot capacity, when nearly all slots are full.
_OVERSAMPLING_FACTOR = 3


def _unpack_position(key: Column) -> Column:
    return key.bitwiseAND(_POSITION_MASK)


def _pack_key(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _map_with_duplicate_flag(
    keys: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each sorted key and a flag for whether its hash equals the previous one."""
    prev_keys = F.slice(array_prepend(keys, lit(None).cast("long")), 1, size(keys))

    def apply_with_flag(key: Column, prev_key: Column) -> Column:
        return func(key, shiftright(key.bitwiseXOR(prev_key), _POSITION_BITS) == 0)

    return zip_with(keys, prev_keys, apply_with_flag)


def _map_hash_groups(keys: Column, func: Callable[[Column], Column]) -> Column:
    """Sort the keys and apply ``func`` to each group of keys with the same hash."""

    def group_by_hash(sorted_keys: Column) -> Column:
        def map_groups(starts: Column) -> Column:
            ends = F.slice(array_append(starts, size(sorted_keys)), 2, size(starts))
            groups = zip_with(
                starts, ends, lambda i, end: F.slice(sorted_keys, i + 1, end - i)
            )
            return transform(groups, func)

        dup_flags = _map_with_duplicate_flag(sorted_keys, lambda _, is_dup: is_dup)
        boundaries = transform(
            dup_flags, lambda is_dup, i: when(is_dup, -1).otherwise(i)
        )
        return let(array_remove(boundaries, -1), map_groups)

    return let(sort_array(keys), group_by_hash)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of up to ``slots`` tuples, each of ``tuple_size`` ``k``-word k-mers."""

    k: int = 5
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.k < 1 or not 1 <= self.tuple_size <= 16:
            raise ValueError("k must be positive, and tuple_size from 1 to 16")
        if self.slots not in (2**bits for bits in range(9)):
            raise ValueError("slots must be a power of two up to 256")

    def _kmers(self, text: Column) -> Column:
        """Extract the k-mer ending at each word, left-padding the first few."""
        spaced = when(
            text.rlike(_UNSPACED_SCRIPT_PATTERN),
            regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 "),
        )
        padded = concat(lit("\0 " * self.k), coalesce(spaced, text))
        kmer_pattern = r"\s*+".join([_WORD_PATTERN] * self.k)
        return regexp_extract_all(
            padded, lit(rf"{_WORD_PATTERN}\s*+(?=({kmer_pattern}))"), 1
        )

    def _ranked(self, kmers: Column) -> Column:
        """Return sorted keys, each packing a hash of (k-mer, occurrence) with the k-mer's position.

        The first occurrence uses the k-mer's own hash, so only duplicates need to be rehashed.
        """

        def rehash(key: Column, occurrence: Column) -> Column:
            return _pack_key(
                xxhash64(shiftright(key, _POSITION_BITS), occurrence),
                _unpack_position(key),
            )

        def rehash_duplicates(keys: Column) -> Column:
            def rehash_and_merge(duplicates: Column) -> Column:
                rehashed = flatten(
                    _map_hash_groups(duplicates, lambda group: transform(group, rehash))
                )
                return sort_array(concat(array_except(keys, duplicates), rehashed))

            duplicates = _map_with_duplicate_flag(
                keys, lambda key, is_dup: when(is_dup, key)
            )
            all_distinct = size(array_distinct(kmers)) == size(kmers)
            return when(all_distinct, keys).otherwise(
                let(array_compact(duplicates), rehash_and_merge)
            )

        keys = transform(
            kmers, lambda kmer, i: _pack_key(xxhash64(kmer, lit(self.seed)), i)
        )
        return let(sort_array(keys), rehash_duplicates)

    def _tuples(self, kmers: Column) -> Column:
        """Return one value per non-empty slot: its index, followed by a 32-bit tuple hash."""
        n_samples = _OVERSAMPLING_FACTOR * self.tuple_size * self.slots

        def fill_slots(min_keys: Column) -> Column:
            def assign_round(round_id: Column) -> Column:
                def assign_slot(key: Column, rank: Column) -> Column:
                    slot_hash = xxhash64(shiftright(key, _POSITION_BITS), round_id)
                    slot = slot_hash.bitwiseAND((self.slots - 1) << _POSITION_BITS)
                    return slot.bitwiseOR(
                        shiftleft(round_id, n_samples.bit_length()).bitwiseOR(rank)
                    )

                return transform(min_keys, assign_slot)

            def get_position(assignment: Column) -> Column:
                return _unpack_position(
                    min_keys[assignment.bitwiseAND((1 << n_samples.bit_length()) - 1)]
                )

            def hash_tuple(assignments: Column) -> Column:
                selected = F.slice(assignments, 1, self.tuple_size)
                positions = sort_array(transform(selected, get_position))
                digest = xxhash64(
                    transform(positions, lambda position: kmers[position])
                )
                slot = shiftright(assignments[0], _POSITION_BITS)
                return shiftleft(slot, 32).bitwiseOR(shiftrightunsigned(digest, 32))

            n_rounds = ceil_div(lit(n_samples), greatest(size(min_keys), lit(1))).cast(
                "int"
            )
            return _map_hash_groups(
                flatten(transform(indices(n_rounds), assign_round)), hash_tuple
            )

        return let(F.slice(self._ranked(kmers), 1, n_samples), fill_slots)

    def signature(self, text: Column | str) -> Column:
        """Compute the signature of the full text. It is empty if the text is null or has no words."""
        return let(self._kmers(text_or_empty(text)), self._tuples)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Return per-k-mer ``signature_similarity``: weighted Jaccard, penalized for reordering."""
        return F.pow(signature_similarity(left, right), 1 / self.tuple_size)


def with_signatures(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``signature`` column, computed from ``text``.

    Identical texts have identical signatures, and null or empty texts have an empty one. Long texts
    are processed in full, in O(n log n) time. K-mer rank ties are broken by text order. Duplicate
    rows and null ids are preserved.
    """
    return docs.withColumn("signature", hasher.signature("text"))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two signatures, or 1 if both are empty."""
    n_slots = greatest(size(left), size(right))
    return coalesce(try_divide(size(array_intersect(left, right)), n_slots), lit(1.0))


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as ten hexadecimal digits per slot."""
    return array_join(transform(signature, lambda entry: hex_digits(entry, 10)), "")
