"""Entity resolution that maps operator and resolver name variants to a canonical company name.

Names match if they are equal after normalizing case, accents, Unicode form, punctuation, whitespace
and trailing legal suffixes. Single-edit typos also match, but only between names seen on the same
network, because different companies often have equally similar names. Manually entered names can
also match a frequent name on that network within two edits.
"""

import unicodedata
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    max_by,
    md5,
    min_by,
    pandas_udf,
    regexp_replace,
    replace,
    struct,
    trim,
    unhex,
    when,
)

from probelake.functions.blocking import has_network
from probelake.functions.common import empty_to_null, most_frequent, sum_if
from probelake.operators.graphs import connected_components
from probelake.operators.joins import salted_lookup
from probelake.runtime import materialize
from probelake.schema import NETWORK_COLUMN
from probelake.sources.datasets import lake_rows, read_table

# Legal entity suffixes, with dots removed.
LEGAL_FORMS = (
    *("ag", "bv", "co", "corp", "gmbh", "inc", "jsc", "limited"),
    *("llc", "ltd", "ltda", "pjsc", "plc", "sa", "sarl", "srl"),
)

# In shorter names, a one-letter difference is too significant to treat as a typo.
MIN_FUZZY_MATCH_LENGTH = 8
# Minimum share of a network's operator name mentions for a name to count as frequent.
FREQUENT_SHARE = 0.01

_HASH_BASE = 0x1F3779B97F4A7C15
_HASH_PRIME = (1 << 61) - 1


def _casefold_and_normalize(text: Column) -> Column:
    """Apply NFKD normalization and case folding in a UDF, since Spark has no built-in for them."""

    def normalize_batch(names):
        return names.map(lambda name: unicodedata.normalize("NFKD", name).casefold())

    return pandas_udf(normalize_batch, "string")(text)


def name_key(name: Column) -> Column:
    """Return a normalized alphanumeric match key, or the trimmed name if that key is empty."""
    words = regexp_replace(_casefold_and_normalize(name), r"[\u0300-\u036f.]", "")
    words = trim(regexp_replace(words, r"[^\p{L}\p{M}\p{N}]+", " "))
    words = regexp_replace(words, rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++\z", "")
    return coalesce(empty_to_null(replace(words, lit(" "))), trim(name))


def _deletion_variant_hashes(key: Column) -> Column:
    """Hash the key and each of its single-deletion variants. Digits are never deleted.

    A polynomial rolling hash lets each variant's hash be derived from a prefix hash and a suffix
    hash, so the running time is linear in the length of the name.
    """

    def hash_variants(text: str) -> list[int]:
        prefixes = [0]
        for character in text:
            prefixes.append(
                (prefixes[-1] * _HASH_BASE + ord(character) + 1) % _HASH_PRIME
            )
        hashes, suffix, power = {prefixes.pop()}, 0, 1
        for character in reversed(text):
            prefix = prefixes.pop()
            if not "0" <= character <= "9":
                hashes.add((prefix * power + suffix) % _HASH_PRIME)
            suffix = (suffix + (ord(character) + 1) * power) % _HASH_PRIME
            power = power * _HASH_BASE % _HASH_PRIME
        return list(hashes)

    return pandas_udf(lambda keys: keys.map(hash_variants), "array<bigint>")(key)


def _find_typo_edges(mentions: DataFrame, min_length: int) -> DataFrame:
    """Build edges from each key to operator keys on the same network that are within one edit.

    Two keys match if deleting at most one letter from each makes them equal. All keys that share a
    deletion variant match, so one edge per key connects them without pairwise comparisons.
    """
    key = col("key")
    variants = (
        mentions.where(has_network() & (length(key) >= min_length))
        .groupBy(NETWORK_COLUMN, "key")
        .agg(bool_or("is_operator").alias("is_operator"))
        .withColumn("rest", explode(_deletion_variant_hashes(key)))
        .select(NETWORK_COLUMN, _node_id(key).alias("a"), "is_operator", "rest")
    )
    variants = materialize(variants, "name-remainders")
    operators = (
        variants.where("is_operator")
        .groupBy(NETWORK_COLUMN, "rest")
        .agg(F.min("a").alias("b"))
    )
    return variants.join(operators, [NETWORK_COLUMN, "rest"]).select("a", "b")


def _node_id(key: Column) -> Column:
    """Return a fixed-size node ID, so long keys are not copied to every deletion variant."""
    return unhex(md5(key))


def _share_deletion_variant(a: str, b: str, drops_a: int = 2, drops_b: int = 2) -> bool:
    """Check whether two strings match within their deletion limits. Digits are never deleted."""
    if a == b:
        return True
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return any(
        _share_deletion_variant(text[1:], other, drops - 1, other_drops)
        for text, other, drops, other_drops in (
            (a, b, drops_a, drops_b),
            (b, a, drops_b, drops_a),
        )
        if drops and text and not "0" <= text[0] <= "9"
    )


def _merge_two_edit_matches(
    mentions: DataFrame, components: DataFrame, min_length: int
) -> DataFrame:
    """Merge each component into that of a frequent name within two edits on the same network.

    Only the most frequent match is used. A component containing any network's top name never merges
    into another, which prevents a rare misspelling from linking two established operators.
    """
    key, operator_count = col("key"), col("own")
    key_counts = (
        mentions.where(has_network())
        .groupBy(NETWORK_COLUMN, "key")
        .agg(
            F.sum("count").alias("mentions"),
            sum_if(col("is_operator"), "count").alias("own"),
        )
        .withColumn("node", _node_id(key))
        .join(components, "node", "left")
        .withColumn("a", coalesce("component", "node"))
    )
    key_counts = materialize(key_counts, "name-components")
    networks = (
        key_counts.where(operator_count > 0)
        .groupBy(NETWORK_COLUMN)
        .agg(
            F.sum(operator_count).alias("total"),
            max_by("a", struct(operator_count, key)).alias("leader"),
        )
    )
    eligible_keys = key_counts.where(length(key) >= min_length)
    frequent_keys = (
        eligible_keys.join(networks, NETWORK_COLUMN)
        .where(operator_count >= FREQUENT_SHARE * col("total"))
        .select(
            NETWORK_COLUMN,
            key.alias("usual"),
            operator_count.alias("uses"),
            col("a").alias("b"),
        )
    )
    candidates = eligible_keys.join(
        networks.select(col("leader").alias("a")), "a", "anti"
    )
    is_fuzzy_match = pandas_udf(
        lambda a, b: a.combine(b, _share_deletion_variant).astype(bool), "boolean"
    )
    edges = (
        salted_lookup(candidates, frequent_keys, [NETWORK_COLUMN], ["key"])
        .where("a != b AND mentions < uses AND abs(length(key) - length(usual)) <= 2")
        .where(is_fuzzy_match("key", "usual"))
        .groupBy("a")
        .agg(max_by("b", struct("uses", "usual")).alias("b"))
    )
    merged_components = connected_components(edges).select(
        col("node").alias("a"), "component"
    )
    nodes = (
        key_counts.select("node", "a").distinct().join(merged_components, "a", "left")
    )
    return nodes.select("node", coalesce("component", "a").alias("component"))


def match_names(
    rows: DataFrame,
    min_length_for_slips: int = MIN_FUZZY_MATCH_LENGTH,
    double_slips: bool = False,
) -> DataFrame:
    """Return one row per raw ``name`` in the lake, with its canonical ``company`` name.

    The canonical name is the most frequent spelling. ``matched_by`` is 'same' for that spelling,
    'form' for a match after normalization, and 'slip' for a fuzzy match.
    Fuzzy matching requires both names to have at least ``min_length_for_slips`` letters and digits,
    since short names of different companies often differ by one letter; 0 disables this limit.
    With ``double_slips``, two edits are allowed against a more frequent operator name that has at
    least ``FREQUENT_SHARE`` of the operator mentions on the same network.
    """
    is_operator = col("is_operator")
    mentions = (
        rows.groupBy(NETWORK_COLUMN, "telecommunication_company", "resolver_network")
        .count()
        .unpivot([NETWORK_COLUMN, "count"], None, "role", "name")
        .where(trim("name") != "")
        .select(
            NETWORK_COLUMN,
            "name",
            "count",
            (col("role") == "telecommunication_company").alias("is_operator"),
        )
    )
    mentions = materialize(mentions, "name-sightings")
    names = mentions.select("name").distinct().withColumn("key", name_key(col("name")))
    mentions = materialize(
        salted_lookup(mentions, names, ["name"], [NETWORK_COLUMN]), "name-keys"
    )
    components = connected_components(_find_typo_edges(mentions, min_length_for_slips))
    if double_slips:
        components = _merge_two_edit_matches(mentions, components, min_length_for_slips)
    spellings = (
        mentions.groupBy("name", "key")
        .agg(
            sum_if(is_operator, "count").alias("as_operator"),
            sum_if(~is_operator, "count").alias("as_resolver"),
            F.sum("count").alias("mentions"),
        )
        .withColumn("node", _node_id(col("key")))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    companies = spellings.groupBy("component").agg(
        trim(most_frequent("name", "mentions")).alias("company"),
        min_by("key", struct(-col("mentions"), "name")).alias("company_key"),
        count("*").alias("company_spellings"),
    )
    matched_by = (
        when(col("name") == col("company"), "same")
        .when(col("key") == col("company_key"), "form")
        .otherwise("slip")
    )
    return spellings.join(companies, "component").select(
        "name",
        "company",
        matched_by.alias("matched_by"),
        "as_operator",
        "as_resolver",
        "company_spellings",
    )


def match_typed_names(
    rows: DataFrame, min_length_for_slips: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Run ``match_names`` on manually entered names, allowing up to two edits."""
    return match_names(rows, min_length_for_slips, double_slips=True)


def operator_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name variant in a dataset's lake to one company, so dashboards group them together."""
    return match_names(lake_rows(spark, data_dir))


def signup_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the operator and resolver names entered by volunteers to canonical company names."""
    return match_typed_names(read_table(spark, data_dir, "probe_signups"))
