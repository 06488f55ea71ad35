"""Connected components of an edge list, and of groups with too many edges to materialize."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farewell.llm.batches import prepare_workers
from farewell.operators.skew import MaterializedLookup, skew_aware_join
from farewell.session import compact_checkpoint, scratch_folder

# Number of edges a single task can resolve in about 100 MB of memory.
MAX_TASK_LINKS = 1_000_000

# Tests whether rows are linked, by index: one row against many, or two index arrays element-wise.
PairPredicate = Callable[[int | np.ndarray, np.ndarray], np.ndarray]
# Builds the pair predicate for a batch of complete tiles.
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each endpoint in ``edges`` (``node``, ``root``) to the ``root`` of its connected component.

    Each round contracts every node into the minimum of its neighbourhood under a random ordering, which shrinks the
    graph by a constant factor regardless of its diameter (Lacki, Mirrokni and Wlodarczyk, 2018). Once at most
    ``MAX_TASK_LINKS`` edges remain, the graph is resolved in memory.
    """
    spark = edges.sparkSession
    prepare_workers(spark)
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = edges.filter("node != root").select(*endpoints).distinct()
    # Write to Parquet: a checkpoint would inherit Spark's size estimate, which explodes with each round's joins.
    with scratch_folder(spark) as folder:
        edges.coalesce(spark.sparkContext.defaultParallelism).write.parquet(
            f"{folder}/links"
        )
        return _contract_graph(
            spark.read.schema(edges.schema).parquet(f"{folder}/links"), seed
        )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    if edges.count() <= MAX_TASK_LINKS:
        return compact_checkpoint(
            edges.coalesce(1).mapInArrow(_resolve_in_memory, "node long, root long")
        )

    def random_priority(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("draw"), col(column).alias("id")
        )

    symmetric_edges = edges.union(edges.select("root", "node"))
    leader_id = F.min(least(random_priority("node"), random_priority("root")))["id"]
    leaders = compact_checkpoint(
        symmetric_edges.groupBy("node").agg(leader_id.alias("leader"))
    )
    for _ in ("node", "root"):
        edges = skew_aware_join(edges, leaders, "node").selectExpr(
            "root AS node", "leader AS root"
        )
    roots = connected_components(edges, seed + 1).withColumnRenamed("node", "leader")
    leaders_with_roots = skew_aware_join(leaders, roots, "leader")
    return compact_checkpoint(
        leaders_with_roots.selectExpr("node", "coalesce(root, leader) AS root")
    )


def _resolve_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        yield _resolve(edges)


def _resolve(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, indices = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    src, dst = indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def components_within_groups(
    members: DataFrame,
    link_test: PairPredicateFactory,
    *,
    deferred: DataFrame | None = None,
    pooled_rows: int = 1,
) -> DataFrame:
    """Return the components (``node``, ``root``) formed by pairs that share a group and pass ``link_test``.

    ``members`` must contain ``group``, ``node``, ``blocks`` (how many blocks to split the group into so that any two
    fit in a task), ``load`` (the fraction of a block the member occupies) and any columns the predicate reads.
    Isolated nodes are omitted.

    Candidate pairs are never materialized as rows: each tile of members emits only a spanning forest. The first pass
    hash-partitions a large group into blocks with two different seeds, which connects most of a near-duplicate
    cluster at linear cost. The second pass skips pairs already in one component and covers every other pair in a tile.

    ``deferred`` holds members of additional groups whose edges are mostly redundant, so they skip the first pass.
    Tiles of up to ``pooled_rows`` rows are batched together for the predicate.
    """
    payload_cols = [
        "root",
        *(
            name
            for name in members.columns
            if name not in ("group", "node", "blocks", "load")
        ),
    ]

    def build_forests(df: DataFrame, *tile_keys: Column | str) -> DataFrame:
        # A hash collision merges tiles, which adds a few comparisons but never misses a pair.
        keyed = df.select(xxhash64("group", *tile_keys).alias("tile"), *payload_cols)
        sorted_df = keyed.repartition("tile").sortWithinPartitions("tile", "root")
        return sorted_df.mapInArrow(
            partial(_spanning_forests, link_test, pooled_rows), "node long, root long"
        )

    def block_id(count_col: str, seed: Column) -> Column:
        return pmod(xxhash64("group", "node", seed), col(count_col))

    replicated = members.selectExpr(
        "*", "node AS root", "explode(sequence(1, least(blocks, 2))) AS deal"
    )
    roots = connected_components(
        build_forests(replicated, "deal", block_id("blocks", col("deal")))
    )
    pending = members.filter("blocks > 1")
    if deferred is not None:
        pending = pending.unionByName(deferred)
    if pending.isEmpty():
        return roots

    labelled = pending.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved_groups = MaterializedLookup(_largest_components(labelled))
    if not unresolved_groups.bytes:
        return roots
    # Outer blocks (outside the largest component) are numbered first and pair with all; inner blocks only with outer.
    is_inner = col("root") == col("largest")
    inner_block = col("outer_blocks") + block_id("inner_blocks", lit(0))
    num_partners = col("outer_blocks") + when(is_inner, 0).otherwise(
        col("inner_blocks")
    )
    tiled = unresolved_groups.join(labelled, "group", "inner").select(
        "*",
        when(is_inner, inner_block)
        .otherwise(block_id("outer_blocks", lit(0)))
        .alias("own"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    return connected_components(
        roots.union(
            build_forests(tiled, least("own", "partner"), greatest("own", "partner"))
        )
    )


def _largest_components(members: DataFrame) -> DataFrame:
    """Return each multi-component group's largest component and the block counts needed inside and outside it."""
    return (
        members.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "root")).alias("top"),
            F.sum("load").alias("load"),
            count("*").alias("roots"),
        )
        .filter("roots > 1")
        .selectExpr(
            "group",
            "top.root AS largest",
            "ceil(top.load) AS inner_blocks",
            "ceil(load - top.load) AS outer_blocks",
        )
    )


def _spanning_forests(
    link_test: PairPredicateFactory, pooled_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges between the rows' existing components, one per component merged into another."""
    for batch in filter(len, _align_batches_to_tiles(batches)):
        row_roots = batch["root"].to_numpy()
        _, starts, sizes = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        is_pooled, edges = sizes <= pooled_rows, []
        if (sizes[is_pooled] > 1).any():
            tile_ends = np.where(is_pooled, starts + sizes, 0).repeat(sizes)
            edges.extend(
                row_roots[pairs]
                for pairs in _find_linked_pairs(tile_ends, link_test(batch))
            )
        for start, size in zip(starts[~is_pooled], sizes[~is_pooled]):
            edges.append(
                _traverse_components(
                    row_roots[start : start + size], link_test(batch.slice(start, size))
                )
            )
        if edges:
            forest = _resolve(edges)
            yield forest.filter(pc.not_equal(forest["node"], forest["root"]))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        carryover = [batch.slice(last_tile_start)]
        yield batch.slice(0, last_tile_start)
    yield from carryover


def _find_linked_pairs(
    tile_ends: np.ndarray, is_linked: PairPredicate
) -> Iterator[np.ndarray]:
    """Yield linked index pairs by comparing each row with the later rows in its tile, one offset at a time."""
    indices, offset = np.arange(len(tile_ends)), 1
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        linked = indices[is_linked(indices, indices + offset)]
        yield np.stack([linked, linked + offset])
        offset += 1


def _traverse_components(row_roots: np.ndarray, is_linked: PairPredicate) -> np.ndarray:
    """Return a 2 x N array of a tile's component ids and their new roots. Two visited rows are never compared."""
    component_ids, components, sizes = np.unique(
        row_roots, return_inverse=True, return_counts=True
    )
    roots = np.arange(len(component_ids))
    # Visit the largest component last, when there is nothing left to compare it with.
    unvisited = np.lexsort([components, sizes[components]])
    while (
        len(unvisited)
        and (root := components[unvisited[0]]) != components[unvisited[-1]]
    ):
        frontier = list(unvisited[: sizes[root]])
        unvisited = unvisited[sizes[root] :]
        while frontier and len(unvisited):
            matches = is_linked(frontier.pop(), unvisited)
            if matches.any():
                roots[components[unvisited[matches]]] = root
                is_reached = roots[components[unvisited]] == root
                frontier.extend(unvisited[is_reached])
                unvisited = unvisited[~is_reached]
    return np.stack([component_ids, component_ids[roots]])
