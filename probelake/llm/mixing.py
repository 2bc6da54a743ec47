"""Pfair scheduling: interleave sources so that every prefix matches their target weights.

Based on Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996. Each source's documents
are shuffled and split into blocks. Block k (zero-based) of a source with share w is released at
slot floor(k / w) and has deadline ceil((k + 1) / w). Each slot is assigned to the released block
with the earliest deadline, so after t slots each source's block count differs from w * t by less
than one.

With integer weights the schedule is periodic, with a period equal to the sum of the weights. Only
one period is computed, however long, and each block's slot is derived from it arithmetically.
Everything runs in Spark SQL, and no task has to hold an entire source or period.

The ``lane`` column identifies a queue of blocks, and ``turn`` is the index of a block among those
its queue contributes to one period.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from probelake.llm import tables
from probelake.llm.columns import ceil_div, floor_div, indices
from probelake.operators.joins import salted_lookup
from probelake.runtime import literal_frame

BLOCK_SIZE = 4
DOMINANT_SHARE = Fraction(1, 10)
DOMINANT_FACTOR = 2

# Work is distributed in batches of 2**_BATCH_BITS blocks. Batch size does not affect the result.
_BATCH_BITS = 12
_SHARED_LANE = ""


class MixtureWeights(NamedTuple):
    """Integer weights by source. Unlisted sources share the ``others`` weight."""

    weights: Mapping[str, int]
    others: int = 0


def _source_or_empty() -> Column:
    return coalesce("source", lit(""))


def _effective_size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("long"), lit(1))


def _source_queue_name() -> Column:
    """Return a source's queue name. Queues sort in source order, after the shared queue."""
    return concat(lit("/"), _source_or_empty())


def _mul_div(
    value: Column, factor: int, divisor: Column | int, round_up: bool = False
) -> Column:
    """Compute ``value * factor / divisor`` as an integer, even if the product overflows 64 bits."""
    product = value.cast("decimal(19, 0)") * factor
    return call_function(
        "div", product + divisor - 1 if round_up else product, lit(divisor)
    )


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return _mul_div(block, period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return _mul_div(block + 1, period, weight, round_up=True)


def _dominance_threshold(size_counts: Counter[int]) -> int:
    """Return the size above which a source is considered dominant."""
    if not size_counts:
        return 0
    total = sum(size * n for size, n in size_counts.items())
    largest = max(size_counts)
    sizes = sorted(size_counts)
    running_totals = accumulate(size * size_counts[size] for size in sizes)
    median = next(
        size for size, acc in zip(sizes, running_totals) if 2 * acc >= total - largest
    )
    share = max(DOMINANT_SHARE, Fraction(1, size_counts.total()))
    return max(math.ceil(share * total), DOMINANT_FACTOR * median)


def compute_balanced_weights(
    docs: DataFrame, block_size: int = BLOCK_SIZE, size: Column | None = None
) -> DataFrame:
    """Compute the ``weight`` of each ``source`` as its block count, capping dominant sources.

    The cap is the maximum of ``DOMINANT_SHARE`` of the corpus, the mean source size, and
    ``DOMINANT_FACTOR`` times the median source size. The median excludes the largest source and is
    weighted by block count, so tiny sources contribute by volume rather than by number. Sources
    that do not exceed the cap are used in full.
    """
    blocks = ceil_div(F.sum(_effective_size(size)), block_size).alias("blocks")
    sizes = tables.stored(
        docs.groupBy(_source_or_empty().alias("source")).agg(blocks), "mixing-sources"
    )
    # Safe to collect: with n blocks in total, there are fewer than sqrt(2 n) distinct sizes.
    max_weight = _dominance_threshold(
        Counter(dict(sizes.groupBy("blocks").count().collect()))
    )
    return sizes.select("source", least("blocks", lit(max_weight)).alias("weight"))


def _with_row_index(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a zero-based row index in the given order, collecting only per-partition row counts."""
    indexed = df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    indexed = tables.stored(indexed, f"mixing-{name}")
    # The upper bits hold the partition id, and the lower 33 bits the row's index within it.
    partition_id = shiftright(name, 33)
    local_index = col(name) % (1 << 33)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<long>")[partition_id]
    return indexed.withColumn(name, offset + local_index)


def _rank_turns_by_deadline(queues: DataFrame, period: int, horizon: int) -> DataFrame:
    """Return each ``turn`` of each ``lane`` due by ``horizon``, with its ``rank`` by deadline."""
    weight = col("weight")
    turn = col("turn")
    batch_size = 1 << _BATCH_BITS
    n_due = _mul_div(weight, horizon, period)
    batches = queues.withColumn("batch", explode(indices(ceil_div(n_due, batch_size))))
    batch_start = col("batch") * batch_size
    batch_turns = sequence(batch_start, least(batch_start + batch_size, n_due) - 1)
    turns = batches.repartition("lane", "batch").withColumn(
        "turn", explode(batch_turns)
    )
    turns = turns.select(
        "lane",
        "turn",
        _release_time(turn, weight, period).alias("release"),
        _deadline(turn, weight, period).alias("deadline"),
    )
    return _with_row_index(turns, "rank", "deadline", "lane")


def _with_running_balances(events: DataFrame, bit: int) -> DataFrame:
    """Add the running ``balance`` (high-priority turns minus slots) and its ``lowest`` prior value.

    Both are computed per ``batch`` and ``group``, where a group shares all rank bits above ``bit``.
    Within a group, a turn is high priority if that bit is unset.
    """
    step = when(col("is_slot"), -1).otherwise(1 - getbit("rank", lit(bit)))
    window = Window.partitionBy("batch", "group").orderBy("time")
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    return (
        events.withColumns({"group": shiftright("rank", bit + 1), "step": step})
        .withColumn("balance", F.sum("step").over(cumulative))
        .withColumn("lowest", F.min("balance").over(preceding))
    )


def _compute_backlogs(balances: DataFrame) -> DataFrame:
    """Count the high-priority turns ``waiting`` per ``group`` at the start of each ``batch``."""
    batches = balances.groupBy("batch", "group").agg(
        F.sum("step").alias("net"), F.min("balance").alias("dip")
    )
    preceding = Window.partitionBy("group").orderBy("batch")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    batches = batches.withColumn("base", coalesce(F.sum("net").over(preceding), lit(0)))
    min_balance = least(F.min(col("base") + col("dip")).over(preceding), lit(0))
    return batches.select(
        "batch", "group", (col("base") - min_balance).alias("waiting")
    )


def _mark_idle_slots(balances: DataFrame, bit: int, backlog: Column) -> DataFrame:
    """Set ``bit`` in the rank of slots with no pending high-priority turn (a new minimum balance)."""
    is_idle = col("is_slot") & (col("balance") < least("lowest", -backlog))
    rank = col("rank") + shiftleft(is_idle.cast("long"), bit)
    return balances.select("batch", "time", "is_slot", rank.alias("rank"))


def build_edf_schedule(queues: DataFrame, period: int) -> DataFrame:
    """Schedule one period by earliest deadline first, returning ``lane``, ``turn`` and ``offset``.

    Each queue has a positive ``weight`` and a ``length`` that determines how much of the period is
    needed. Deadline ties are broken by queue name.

    A turn is never delayed by a lower-priority one, so a running sum identifies the slots taken by
    the higher-priority half of the turns, leaving the rest to the other half. Repeated bisection
    assigns each slot the rank of its turn, one bit at a time, and gives the same result as
    scheduling the slots sequentially.
    """
    weight = col("weight")
    is_slot = col("is_slot")
    last_deadline = _deadline(least("length", weight - 1), weight, period)
    horizon = queues.agg(F.max(last_deadline)).first()[0] or 0
    turns = _rank_turns_by_deadline(queues, period, horizon)
    slots = queues.sparkSession.range(horizon).select(
        col("id") * 2 + 1, lit(True), lit(0)
    )
    releases = turns.select(col("release") * 2, lit(False), "rank")
    events = releases.union(slots).toDF("time", "is_slot", "rank")

    # Sum large groups in time-ordered batches. Groups that fit in one batch stay within one task.
    bits = range(horizon.bit_length())
    if high_bits := bits[_BATCH_BITS:]:
        events = _with_row_index(events, "batch", "time", "rank")
        events = events.withColumn("batch", shiftright("batch", _BATCH_BITS))
    for bit in reversed(high_bits):
        balances = _with_running_balances(events, bit)
        balances = balances.join(_compute_backlogs(balances), ["batch", "group"])
        events = tables.stored(
            _mark_idle_slots(balances, bit, col("waiting")), "mixing-slots"
        )
    events = events.withColumn("batch", shiftright("rank", _BATCH_BITS)).repartition(
        "batch"
    )
    for bit in reversed(bits[:_BATCH_BITS]):
        events = _mark_idle_slots(_with_running_balances(events, bit), bit, lit(0))

    offsets = events.filter(is_slot).select(
        "rank", shiftright("time", 1).alias("offset")
    )
    return turns.join(offsets, "rank").select("lane", "turn", "offset")


def _assign_queues(
    entries: DataFrame, targets: MixtureWeights | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries with their queue (``lane``), and the ``weight`` of each queue."""
    if isinstance(targets, DataFrame):
        weights = targets.groupBy(_source_queue_name().alias("lane")).agg(
            F.sum("weight").alias("weight")
        )
        if dict(weights.dtypes)["weight"] != "bigint":
            raise ValueError("need weights that are whole numbers")
        return entries.withColumn("lane", _source_queue_name()), weights

    records = [(None, targets.others), *targets.weights.items()]
    weights = literal_frame(
        entries.sparkSession, records, {"source": "string", "weight": "bigint"}
    )

    def queue_name(is_listed: Column) -> Column:
        return (
            when(is_listed, _source_queue_name()).otherwise(_SHARED_LANE).alias("lane")
        )

    return (
        entries.select("*", queue_name(_source_or_empty().isin(list(targets.weights)))),
        weights.select(queue_name(isnotnull("source")), "weight"),
    )


def _with_queue_offsets(entries: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the total ``amount`` preceding each entry in its randomly ordered ``lane``.

    Each queue is bucketed by the leading bits of the random key, and buckets are summed separately.
    The bucket count scales with the session's shuffle partitions and does not affect the result.
    """
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64("doc_id", "source", lit(seed))
    bucketed = entries.withColumn(
        "band", shiftright(sort_key, 62 - n_partitions.bit_length())
    )

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum("amount").over(cumulative) - col("amount")

    buckets = bucketed.groupBy("lane", "band").agg(F.sum("amount").alias("amount"))
    queue_window = Window.partitionBy("lane").orderBy("band")
    buckets = buckets.select(
        "lane", "band", exclusive_prefix_sum(queue_window).alias("base")
    )
    bucket_window = Window.partitionBy("lane", "band").orderBy(
        sort_key, "doc_id", "source"
    )
    start = (col("base") + exclusive_prefix_sum(bucket_window)).alias("start")
    return bucketed.join(buckets, ["lane", "band"]).select(*entries.columns, start)


def schedule_sources(
    docs: DataFrame,
    targets: MixtureWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mixed stream.

    ``targets`` may be a DataFrame of any size with an integer ``weight`` per ``source``. Weights of
    duplicate rows are summed, and missing sources have weight 0.

    Returns ``doc_id``, ``source``, its ``target_share``, the ``block`` with its ``release``,
    ``deadline`` and ``slot``, the document's offset in the block (``place``), and a ``selected``
    flag. The stream is ordered by ``slot`` and ``place``. It ends at the first slot whose source is
    exhausted, since the weights can no longer be maintained; later documents are not selected.

    Each block holds ``block_size`` documents, or that many units of ``size``, such as tokens. A
    document belongs to the block it starts in and counts as at least 1, even if its size is null. A
    null source is treated as ``""``. Sources without documents are excluded from the weights, and
    zero-weight sources get no slot. Rows with the same id and source, including nulls, are merged
    into one entry with their combined size. Text and other columns are not read.
    """
    entries = docs.groupBy("doc_id", "source").agg(
        F.sum(_effective_size(size)).alias("amount")
    )
    entries, weights = _assign_queues(entries, targets)
    weight = col("weight")
    if block_size < 1 or not weights.filter(weight < 0).isEmpty():
        raise ValueError("need a positive block size and weights that are not negative")

    queued = tables.stored(_with_queue_offsets(entries, seed), "mixing-queues")
    blocks = queued.withColumn("block", floor_div(col("start"), block_size))

    length = ceil_div(F.max(col("start") + col("amount")), block_size).alias("length")
    queues = queued.groupBy("lane").agg(length).join(weights.filter(weight > 0), "lane")
    queues = tables.stored(queues, "mixing-lanes")
    period = queues.agg(F.sum(weight)).first()[0] or 1
    turns = tables.stored(build_edf_schedule(queues, period), "mixing-period")

    def with_slot(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("turn", col("block") % weight)
            .join(turns, ["lane", "turn"], "left")
            .withColumn(
                "slot", floor_div(col("block"), weight) * period + col("offset")
            )
        )

    first_missing_blocks = queues.withColumnRenamed("length", "block")
    end_slot = with_slot(first_missing_blocks).agg(F.min("slot")).first()[0] or 0
    batch = shiftright("block", _BATCH_BITS)
    return with_slot(salted_lookup(blocks, queues, ["lane"], [batch], "left")).select(
        "doc_id",
        "source",
        coalesce(weight / period, lit(0.0)).alias("target_share"),
        "block",
        _release_time(col("block"), weight, period).alias("release"),
        _deadline(col("block"), weight, period).alias("deadline"),
        "slot",
        (col("start") % block_size).alias("place"),
        coalesce(col("slot") < end_slot, lit(False)).alias("selected"),
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows selected by a ``schedule_sources`` result, unchanged and in stream order."""
    join_key = struct("doc_id", "source").alias("entry")
    positions = schedule.filter("selected").select(join_key, "slot", "place")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    return keyed_docs.join(positions, "entry").orderBy("slot", "place").select("row.*")


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that downsamples only the dominant sources."""
    docs = tables.documents(spark, data_dir)
    return schedule_sources(docs, compute_balanced_weights(docs))
