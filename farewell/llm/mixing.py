"""Mix sources according to target weights and partition the result into shuffled shards.

1. Each source gets a target word count. It is met by full passes over the source, plus a final partial pass that
   stops at the document closest to the target in a seeded order.
2. Each pass is hash-partitioned into blocks. A source's block count is its exact quota.
3. A binary tree over the shards splits the quotas. Each node samples its left subtree's share from a multivariate
   hypergeometric distribution, which is equivalent to a uniform global shuffle of the blocks without performing one.
4. Each shard is thus assigned a disjoint range of each source's permuted blocks, which it shuffles locally.

Sampling is deterministic given the seed and the row, so reruns and task retries produce the same mix.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from farewell.llm.batches import prepare_workers
from farewell.llm.corpus import WORD_PATTERN, text_or_empty
from farewell.operators.ranks import with_running_totals
from farewell.operators.skew import MaterializedLookup
from farewell.session import compact_checkpoint

# Weights are set per source, manually or by rule, so few sources are expected. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

_WITHIN_CUTOFF_SQL = "coalesce(draw <= last_draw, false)"

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


class MixConfig(NamedTuple):
    """Configuration for source mixing and sharding.

    ``weights`` maps sources to weights (0 if missing), or is a function that receives all source names sorted by code
    point, nulls last. The mix has ``scale`` times the corpus word count, or less if no source can contribute more
    without exceeding ``max_passes``. Each shard has about ``shard_words`` words, or more if the shard count would
    otherwise exceed ``max_shards``.
    """

    weights: Weights
    scale: float = 1.0
    max_passes: float = 1.0
    shard_words: int = 4_000_000
    max_shards: int = 200_000
    blocks_per_shard: int = 256
    seed: int = 0


class MixResult(NamedTuple):
    # One row each time a document is sampled, with ``shard`` and ``pass_number``. Each shard is one partition.
    rows: DataFrame
    # One row per ``source``, with its ``source_size`` and ``target`` in words.
    sources: DataFrame


def repeating_weights(*pattern: float) -> Weights:
    return lambda sources: [weight for _, weight in zip(sources, cycle(pattern))]


def word_count(column: str = "text") -> Column:
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_passes: float
) -> list[float]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the other sources by weight."""
    if min([*weights, scale, max_passes]) < 0:
        raise ValueError("weights, scale and passes cannot be negative")
    targets = [0.0] * len(sizes)
    budget = scale * sum(sizes)
    remaining_weight = math.fsum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        share = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(max_passes * sizes[source], budget * share))
        if targets[source] < budget * share:
            budget = budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
    return targets


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> MixResult:
    """Sample and shard documents by ``source``. Targets are measured in ``size``, which defaults to the word count.

    Each source ends up within half a document of its target. A null source is treated as a regular source. Null or
    empty text has size 0 and is sampled at its source's rate. Rows with the same id and size are sampled together.
    Empty input produces an empty mix. Existing ``shard`` and ``pass_number`` columns are replaced.
    """
    size = zeroifnull(word_count() if size is None else size).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name"))
    sample_hash = xxhash64(lit(config.seed), "doc_id", size)
    sizes_by_hash = compact_checkpoint(
        docs.groupBy(source_key.alias("key"), sample_hash.alias("draw")).agg(
            F.sum(size).alias("size")
        )
    )
    plan, quotas, shards = _build_mix_plan(docs.sparkSession, sizes_by_hash, config)

    sampling_plan = compact_checkpoint(_with_last_pass_cutoffs(plan, sizes_by_hash))
    shard_lookup = MaterializedLookup(
        _assign_blocks_to_shards(docs.sparkSession, quotas, shards, config.seed)
    )

    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed = docs.select(
        struct("*").alias("document"),
        source_key.alias("key"),
        sample_hash.alias("draw"),
    )
    num_copies = expr(
        f"int(whole_passes + int({_WITHIN_CUTOFF_SQL} != (draw <=> exception)))"
    )
    shuffle_hash = xxhash64("draw", "pass_number")
    block_in_pass = pmod(
        shuffle_hash, expr("if(pass_number < whole_passes, pass_blocks, last_blocks)")
    )
    sampled = (
        packed.join(broadcast(sampling_plan), "key")
        .withColumn(
            "pass_number", explode(F.slice(sequence(lit(0), num_copies), 1, num_copies))
        )
        .withColumn(
            "block", expr("first_block + pass_number * pass_blocks") + block_in_pass
        )
        .select(
            "document", "pass_number", "block", xxhash64(shuffle_hash).alias("place")
        )
    )
    input_columns = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "pass_number")
    ]
    rows = (
        shard_lookup.join(sampled, "block", "inner")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("place")
    )
    sources = plan.select(col("key.name").alias("source"), "source_size", "target")
    return MixResult(rows.select(*input_columns, "shard", "pass_number"), sources)


def _build_mix_plan(
    spark: SparkSession, sizes_by_hash: DataFrame, config: MixConfig
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the per-source plan (target, passes and blocks), the block quotas, and the number of shards."""
    totals = (
        sizes_by_hash.groupBy("key")
        .agg(F.sum("size"))
        .orderBy(col("key.name").asc_nulls_last())
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have {MAX_SOURCES} sources at most")
    names = [key.name for key, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    targets = np.array(
        compute_capped_targets(
            sizes.tolist(), weights, config.scale, config.max_passes
        ),
        np.float64,
    )

    shards = min(
        max(1, math.ceil(targets.sum() / config.shard_words)), config.max_shards
    )
    block_words = max(1.0, targets.sum() / (shards * config.blocks_per_shard))
    whole_passes, remainders = np.divmod(targets, np.maximum(sizes, 1))
    pass_blocks = np.ceil(sizes / block_words)
    last_blocks = np.ceil(remainders / block_words)
    quotas = (whole_passes * pass_blocks + last_blocks).astype(np.int64)
    table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_size": sizes,
            "target": targets,
            "remainder": remainders,
            "whole_passes": whole_passes.astype(np.int64),
            "pass_blocks": pass_blocks.astype(np.int64),
            "last_blocks": last_blocks.astype(np.int64),
            "first_block": np.cumsum(quotas) - quotas,
        }
    )
    return (
        spark.createDataFrame(table).withColumn("key", struct("name")).drop("name"),
        quotas,
        shards,
    )


def _with_last_pass_cutoffs(plan: DataFrame, sizes_by_hash: DataFrame) -> DataFrame:
    """Add the cutoff for each source's final partial pass, without sorting a whole source in a single task.

    ``last_draw`` is the hash of the last document whose midpoint is within the remainder. This can miss the target by
    half a long document, so ``exception`` marks the document whose addition or removal best reduces the error.
    """
    running_totals = with_running_totals(sizes_by_hash, ["key"], "draw", ["size"]).join(
        broadcast(plan), "key"
    )
    within_remainder = running_totals.filter(
        "size_through - size / 2 < remainder"
    ).groupBy("key")
    cutoffs = within_remainder.agg(
        F.max("draw").alias("last_draw"), F.sum("size").alias("reached")
    )
    plan_with_cutoffs = compact_checkpoint(
        plan.join(cutoffs, "key", "left").selectExpr(
            "*", "remainder - zeroifnull(reached) AS gap"
        )
    )
    residual_gap = expr(f"abs(gap + if({_WITHIN_CUTOFF_SQL}, size, -size))")
    candidates = sizes_by_hash.join(broadcast(plan_with_cutoffs), "key").filter(
        residual_gap < F.abs("gap")
    )
    corrections = candidates.groupBy("key").agg(
        min_by("draw", struct(residual_gap, "draw")).alias("exception")
    )
    return plan_with_cutoffs.join(corrections, "key", "left")


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of a shard's block range for each source by traversing the quota tree.

    Each node's sample depends only on the seed and the node, so shards get consistent results without coordination.
    """
    total = int(quotas.sum())
    low = 0
    high = shards
    starts = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        capacity = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, capacity)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            starts = starts + left_quotas
    return starts, quotas


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    prepare_workers(spark)
    shard_ids = spark.range(
        0, shards, 1, min(shards, spark.sparkContext.defaultParallelism)
    )
    return shard_ids.mapInArrow(
        partial(_generate_shard_blocks, quotas, shards, seed), "block long, shard int"
    )


def _generate_shard_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks, permuting a source's blocks with a random shift and a stride coprime to its quota."""
    first_blocks = np.cumsum(quotas) - quotas
    shifts, strides = np.random.default_rng(seed).integers(
        1, quotas + 2, (2, len(quotas))
    )
    while (has_common_factor := np.gcd(strides, quotas) > 1).any():
        strides += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = compute_shard_quotas(quotas, shards, shard, seed)
            sources = np.arange(len(quotas)).repeat(counts)
            slots = (
                np.arange(len(sources)) + (starts + counts - np.cumsum(counts))[sources]
            )
            blocks = (
                first_blocks[sources]
                + (slots * strides[sources] + shifts[sources]) % quotas[sources]
            )
            yield pa.record_batch(
                {"block": blocks, "shard": np.full(len(blocks), shard, np.int32)}
            )
