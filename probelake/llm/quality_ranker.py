"""Learn a quality score from pairwise document preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and the probability that one document
is preferred to another is the sigmoid of their difference in strength. The weights minimize the
logistic loss over all pairs. Pairwise preferences give no absolute quality threshold, so the cutoff
is set at a quantile of the corpus's strengths. Text is scanned once; all later steps use about a
dozen counts per document.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    crc32,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from probelake.llm import tables
from probelake.llm.columns import sigmoid
from probelake.llm.text_stats import compute_text_stats

PAIRING_ROUNDS = 4
RIDGE = 1e-4
MAX_NEWTON_STEPS = 25
HELD_OUT_FOLD, FOLDS = 1, 3

# Features are these (numerator, denominator) ratios, two log lengths, and the square root of each.
_RATIO_FEATURES = (
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_words", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_unfinished_lines", "n_lines"),
)
_LENGTH_FEATURES = ("n_words", "n_lines")
N_FEATURES = 2 * (len(_RATIO_FEATURES) + len(_LENGTH_FEATURES))

_DOCUMENTS_PER_POOL = 256
_BINS_PER_UNIT = 256
_NEWTON_TOLERANCE = 1e-7


def extract_features(stats: Column) -> list[Column]:
    """Build ``N_FEATURES`` features in the range [0, 1] from text statistics."""
    ratios = [
        stats[num] / greatest(stats[denom], lit(1)) for num, denom in _RATIO_FEATURES
    ]
    lengths = [log1p(stats[name]) / 20 for name in _LENGTH_FEATURES]
    clipped = [least(feature, lit(1.0)) for feature in (*ratios, *lengths)]
    return [*clipped, *map(sqrt, clipped)]


def sample_preference_pairs(
    labeled_docs: DataFrame, rounds: int = PAIRING_ROUNDS
) -> DataFrame:
    """Sample pairs that differ in ``label`` and return the ``winner`` and ``loser`` statistics.

    Each round shuffles the documents into small buckets and pairs adjacent rows. This covers all
    documents while keeping the number of pairs linear in the document count.
    """
    n_buckets = labeled_docs.count() // _DOCUMENTS_PER_POOL + 1
    exploded = labeled_docs.select(
        "doc_id",
        "label",
        "measures",
        explode(sequence(lit(1), lit(rounds))).alias("round"),
    ).withColumn("draw", xxhash64("doc_id", "round"))
    example = struct("label", "measures")
    window = Window.partitionBy("round", pmod("draw", lit(n_buckets))).orderBy(
        "draw", example
    )
    pairs = exploded.select(example.alias("a"), lag(example).over(window).alias("b"))
    return pairs.filter(col("a.label") != col("b.label")).select(
        greatest("a", "b")["measures"].alias("winner"),
        least("a", "b")["measures"].alias("loser"),
    )


def _loss_derivatives(
    differences: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the total logistic loss from per-partition sums."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FEATURES + 1, N_FEATURES))
        for batch in batches:
            diffs = batch["difference"].flatten().to_numpy().reshape(-1, N_FEATURES)
            misrank_prob = np.exp(-np.logaddexp(0, diffs @ weights))
            sums[0] -= misrank_prob @ diffs
            sums[1:] += (diffs.T * (misrank_prob * (1 - misrank_prob))) @ diffs
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = differences.mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = sorted(partial_sums.groupBy("cell").sum("value").coalesce(1).collect())
    sums = np.array([total for _, total in totals]).reshape(-1, N_FEATURES)
    return sums[0], sums[1:]


def fit_weights(pairs: DataFrame, ridge: float = RIDGE) -> list[float]:
    """Fit weights to ``winner``/``loser`` pairs by Newton's method, or return zeros if no pairs."""
    diff_cols = [
        a - b
        for a, b in zip(extract_features(col("winner")), extract_features(col("loser")))
    ]
    differences = tables.stored(
        pairs.select(array(*diff_cols).alias("difference")), "ranker-pairs"
    )
    n_pairs = differences.count()
    weights = np.zeros(N_FEATURES)
    for _ in range(MAX_NEWTON_STEPS if n_pairs else 0):
        gradient, hessian = _loss_derivatives(differences, weights)
        gradient = gradient / n_pairs + ridge * weights
        step = np.linalg.solve(hessian / n_pairs + ridge * np.eye(N_FEATURES), gradient)
        weights = weights - step
        if gradient @ step < _NEWTON_TOLERANCE:
            break
    # Round off floating-point differences caused by the order in which partial sums are added.
    return weights.round(6).tolist()


def strength(stats: Column, weights: Sequence[float]) -> Column:
    """Compute a document's Bradley-Terry strength on the log-odds scale."""
    terms = zip(weights, extract_features(stats), strict=True)
    return sum(weight * feature for weight, feature in terms)


class Cutoff(NamedTuple):
    """A strength threshold and the fraction of the corpus below it."""

    threshold: float
    quantile: float


def find_quantile_cutoff(
    ranked: DataFrame, drop_fraction: float | None = None
) -> Cutoff:
    """Find the ``strength`` cutoff at the highest quantile not exceeding ``drop_fraction``.

    If no fraction is given, use the quantile that misclassifies the fewest rows with a ``label``.
    Ties resolve to the midpoint, or to the lowest quantile if keeping every row is equally good.
    Strengths are counted in histogram bins of width 1/256, so the weights bound the number of bins.
    A bin is never split.
    """
    label = col("label")
    histogram = ranked.groupBy(floor(col("strength") * _BINS_PER_UNIT)).agg(
        count("*"), count_if(label >= 0.5), count_if(label < 0.5)
    )
    counts = np.array(sorted(histogram.collect())).reshape(-1, 4)
    if not len(counts):
        return Cutoff(0.0, 0.0)
    bins = counts[:, 0]
    n_below, n_pos_below, n_neg_below = np.vstack(
        [[0, 0, 0], counts[:, 1:].cumsum(axis=0)]
    ).T
    edges = np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) // 2, bins[-1:] + 1])
    if drop_fraction is not None:
        edge = edges[
            np.searchsorted(n_below, drop_fraction * n_below[-1], side="right") - 1
        ]
    else:
        errors = n_pos_below + n_neg_below[-1] - n_neg_below
        first = last = errors.argmin()
        while first and last + 1 < len(errors) and errors[last + 1] == errors[first]:
            last += 1
        edge = (edges[first] + edges[last]) // 2
    return Cutoff(
        float(edge / _BINS_PER_UNIT),
        float(n_below[np.searchsorted(bins, edge)] / n_below[-1]),
    )


def rank_by_quality(
    docs: DataFrame, labels: DataFrame, drop_fraction: float | None = None
) -> DataFrame:
    """Train on ``quality`` labels and return ``strength``, ``score`` and ``predicted`` per row.

    The score is the probability of being preferred to a document at the ``find_quantile_cutoff``
    threshold, and scores of at least 0.5 are predicted 1. It depends only on the text: identical
    texts tie, null is treated as empty, and long texts are not truncated. Null labels are ignored
    and multiple labels per document are averaged. With fewer than two distinct label values, all
    documents tie and are predicted 1 unless all labels are 0. Duplicate rows and null ids are
    scored normally. Other columns are ignored.
    """
    doc_stats = docs.select("doc_id", compute_text_stats().alias("measures"))
    avg_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    corpus = tables.stored(
        doc_stats.join(avg_labels, "doc_id", "left"), "ranker-measures"
    )
    weights = fit_weights(sample_preference_pairs(corpus.dropna(subset="label")))
    ranked = corpus.withColumn("strength", strength(col("measures"), weights))
    score = sigmoid(
        col("strength") - find_quantile_cutoff(ranked, drop_fraction).threshold
    )
    scored = ranked.select("doc_id", "strength", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    train_labels = tables.labels(spark, data_dir).filter(~is_held_out)
    scored = rank_by_quality(tables.documents(spark, data_dir), train_labels)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )
