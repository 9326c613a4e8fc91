"""Mix sources to target weights on a golden-ratio schedule, using only Spark SQL functions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into fixed-length blocks. The mix is a sequence of slots, one per block. Slot ``i`` gets the
point ``i / golden ratio mod 1``, which the cumulative targets map to a source. The points form a
low-discrepancy sequence, so the source proportions hold over any range of slots as well as overall.
A source's ``n``-th slot receives its ``n``-th block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playlytics.llm.words import WORD_PATTERN
from playlytics.operators.skew import join_per_key, shuffle_tasks
from playlytics.session import checkpoint, checkpoint_with_metrics

_POINTS_PER_CELL = 256
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for the training data mix. Sizes are in words."""

    documents: DataFrame
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``."""

    schedule: DataFrame
    """Per passage: ``slot``, ``place``, ``source``, ``doc_id``, ``first_word`` and ``words``.

    ``place`` is the passage's word offset within its slot.
    """


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``volume`` times the corpus word count across sources by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. Each source contributes
    exactly its rounded target in words. The result is deterministic for the same rows and seed.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Rows with the same ``doc_id`` and ``source`` (null-safe) count as one document with
    their sizes summed. Other columns are ignored. Only the table with one row per source is sorted
    in a single partition.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    num_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    sizes = checkpoint(
        documents.groupBy("doc_id", source_key).agg(F.sum(num_words).alias("size"))
    )
    sources, metrics = checkpoint_with_metrics(
        _with_quotas(_targets(sizes, weight, volume, max_epochs), block_words),
        sources=F.count("*"),
        slots=coalesce(F.sum("blocks"), lit(0)),
    )
    enriched_docs = join_per_key(
        sizes, sources, ["origin"], key_count=metrics["sources"]
    )
    passages = _block_passages(enriched_docs, max_epochs, block_words, seed)
    schedule = _ranked_slots(sources, metrics["slots"]).join(
        passages, ["origin", "block"]
    )
    doc_key = struct("doc_id", "origin").alias("document")
    sampled_words = schedule.groupBy(doc_key).agg(F.sum("words").alias("taken"))
    return MixPlan(
        enriched_docs.select("*", doc_key)
        .join(sampled_words, "document", "left")
        .select("doc_id", "origin.source", "size", "source_size", "target", "taken")
        .fillna({"taken": 0}),
        schedule.select(
            "slot", "place", "origin.source", "doc_id", "first_word", "words"
        ),
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Resample ``documents``, emitting each row as many times as ``mix`` specifies.

    Texts are never truncated: the copy count is rounded for the document in which a source's
    target is reached.
    """
    copies = F.round(try_divide("taken", "size")).cast("int")
    sampled = mix.documents.filter(copies > 0).select(
        "doc_id", "source", copies.alias("copies")
    )
    join_condition = expr(
        "given.doc_id <=> chosen.doc_id AND given.source <=> chosen.source"
    )
    joined = documents.alias("given").join(sampled.alias("chosen"), join_condition)
    return joined.select(inline(array_repeat(struct("given.*"), col("chosen.copies"))))


def _targets(
    doc_sizes: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: ``min(weight * level, capacity)``.

    Sources saturate in order of capacity / weight. For each source, assuming that only the
    preceding sources are saturated gives a lower bound on the common level. The level is the
    maximum of these bounds.
    """
    sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = sizes.select("*", "origin.source").withColumn(
        "weight", weight.cast("double")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - coalesce(
            F.sum(used).over(preceding_rows), lit(0)
        )

    bound = try_divide(
        remaining(col("source_size") * volume, cap), remaining(weight, weight)
    )
    with_bounds = weighted.withColumn("level", when(weight > 0, bound).otherwise(0.0))
    target = least(cap.cast("double"), weight * F.max("level").over(all_rows))
    return with_bounds.select("origin", "source_size", target.alias("target"))


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded word quota, block count and the start of its point range."""
    quota = F.round("target").cast("long")
    blocks = _int_div(quota + block_words - 1, block_words)
    cumulative = F.sum(blocks).over(Window.orderBy("origin"))
    return targets.withColumns(
        {"quota": quota, "blocks": blocks, "first": cumulative - blocks}
    )


def _ranked_slots(sources: DataFrame, count: int) -> DataFrame:
    """Assign each slot to a source and add its rank within that source as ``block``.

    Points are multiples of ``1 / count`` and each occurs once, so the source proportions are exact.
    """
    spark = sources.sparkSession
    point = (
        col("id").cast("decimal(19, 0)") * _golden_ratio_stride(count) % max(count, 1)
    )
    slots = spark.range(count).select(
        col("id").alias("slot"), point.cast("long").alias("point")
    )
    first = col("first")
    last = col("first") + col("blocks") - 1
    cells = sequence(
        _int_div(first, _POINTS_PER_CELL), _int_div(last, _POINTS_PER_CELL)
    )
    source_ranges = sources.filter(col("blocks") > 0).withColumn("cell", explode(cells))
    binned_slots = slots.withColumn("cell", _int_div(col("point"), _POINTS_PER_CELL))
    assigned = binned_slots.join(source_ranges, "cell").filter(
        col("point").between(first, last)
    )
    shard = _int_div(
        col("slot"), count // (_SHARDS_PER_TASK * shuffle_tasks(spark)) + 1
    )
    ranked = _with_offset(
        assigned.select("slot", "origin"), shard, [col("slot")], lit(1)
    )
    return ranked.select("slot", "origin", col("offset").alias("block"))


def _block_passages(
    docs: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle and repeat each source's documents, then split them at block boundaries."""
    sort_key = xxhash64("doc_id", lit(seed))
    shard_bits = (_SHARDS_PER_TASK * shuffle_tasks(docs.sparkSession)).bit_length()
    shard = shiftright(sort_key, 64 - shard_bits)
    doc_offsets = _with_offset(docs, shard, [sort_key, col("doc_id")], col("size"))
    repeated = doc_offsets.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    start = col("epoch") * col("source_size") + col("offset")
    end = least(start + col("size"), "quota")
    blocks = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    passages = repeated.filter(start < end).withColumn("block", explode(blocks))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + block_words)
    return passages.select(
        "origin",
        "block",
        "doc_id",
        (span_start - block_start).alias("place"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("words"),
    )


def _with_offset(
    rows: DataFrame, shard: Column, order_by: Sequence[Column], size: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each source.

    ``shard`` must be non-decreasing in ``order_by``. Shard totals are aggregated first so that no
    task has to sort an entire source.
    """
    sharded = rows.withColumn("shard", shard)
    shard_totals = sharded.groupBy("origin", "shard").agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("origin").orderBy("shard"))
    bases = shard_totals.select(
        "origin", "shard", (running_total - col("total")).alias("base")
    )
    rel_offset = (
        F.sum(size).over(Window.partitionBy("origin", "shard").orderBy(*order_by))
        - size
    )
    return sharded.join(bases, ["origin", "shard"]).withColumn(
        "offset", col("base") + rel_offset
    )


def _golden_ratio_stride(count: int) -> int:
    """Return a low-discrepancy stride near ``count / golden ratio`` that is coprime to ``count``.

    A coprime stride visits every point. A lattice's discrepancy is bounded by the sum of its
    continued fraction terms, so the candidate with the smallest sum is chosen.
    """

    def sum_terms(stride: int) -> int:
        total, dividend, divisor = 0, count, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = (math.isqrt(5 * count**2) - count) // 2
    candidates = range(max(ideal_stride - 100, 1), ideal_stride + 100)
    return min(
        (stride for stride in candidates if math.gcd(stride, count) == 1), key=sum_terms
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
