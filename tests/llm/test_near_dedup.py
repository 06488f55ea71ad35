"""Tests for near-duplicate detection against a brute-force pairwise comparison in Python."""

import random
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql.functions import col

from farewell.llm import components, jobs, near_dedup
from farewell.llm.jobs_sql import NEAR_DUPLICATES_SQL
from farewell.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def partition(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_near_dedup(rows, width):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = [build_shingles(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    for i, component in partition(range(len(rows)), edges).items():
        keep_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[i][0], len(shingles[i]), keep_id, rows[i][0] == keep_id


def collect_near_duplicates(docs_df, width):
    return sort_rows(
        find_near_duplicates(docs_df, Similarity(words=width))
        .drop("text_sha256")
        .collect()
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_edge_cases_match_reference(spark, width):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "node signature kept component_id _fields",
    )
    assert collect_near_duplicates(docs_df, width) == sort_rows(
        reference_near_dedup(EDGE_CASE_ROWS, width)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_pair_matches_at_jaccard_threshold_but_not_below(spark):
    words = prose(1, 101).split()
    other_words = prose(2, 101).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:81])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:80])),
    ]
    expected = [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
    ]
    assert collect_near_duplicates(create_documents_df(spark, rows), 2) == expected


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("block_nodes", [2, 16])
def test_block_splitting_preserves_edges_in_borderline_cluster_and_long_chain(
    spark, monkeypatch, block_nodes
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block_nodes)
    cluster = [
        apply_random_edits(prose(1, 100), 3 + seed % 7, seed) for seed in range(120)
    ]
    chain = [" ".join(prose(2, 600).split()[8 * step :][:100]) for step in range(40)]
    texts = [*cluster, *chain, *[cluster[-1]] * 30, *map(prose, range(3, 30))]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = sort_rows(reference_near_dedup(rows, 2))
    assert 40 < sum(is_kept for *_, is_kept in expected) < 130
    assert collect_near_duplicates(create_documents_df(spark, rows), 2) == expected


def test_connected_components_handles_more_edges_than_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 60)
    edges = (
        [(n, n + 1) for n in range(200) if n != 77]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2), (-2, -1)]
    )
    roots = dict(
        components.connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert {
        node: {member for member in nodes if roots[member] == roots[node]}
        for node in nodes
    } == partition(nodes, edges)


def test_connected_components_plan_size_estimate_does_not_compound_across_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 60)
    edges_df = spark.range(200).select(
        col("id").alias("node"), (col("id") + 1).alias("root")
    )
    for _ in range(8):
        edges_df = edges_df.join(spark.range(200).toDF("node"), "node")
    estimated_bytes = (
        components.connected_components(edges_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    assert len(str(estimated_bytes)) < 30


def test_dense_cluster_edges_are_not_repeated_for_every_shared_posting_list(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 64)
    edge_count = spark.sparkContext.accumulator(0)
    function_name = components._spanning_forests.__name__

    def build_forests_spy(*args):
        for forest in getattr(components, function_name)(*args):
            edge_count.add(len(forest))
            yield forest

    monkeypatch.setattr(components, function_name, build_forests_spy)
    rows = [(seed, apply_random_edits(prose(1, 200), 2, seed)) for seed in range(400)]
    assert collect_near_duplicates(create_documents_df(spark, rows), 2) == sort_rows(
        reference_near_dedup(rows, 2)
    )
    assert len(rows) < edge_count.value < 10 * len(rows)


def test_large_cluster_is_verified_per_posting_list_only_if_sparse(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 800)
    words = prose(2, 8_100).split()
    chain = [(step, " ".join(words[8 * step :][:100])) for step in range(1_000)]
    dense_cluster = [
        (1_000 + seed, apply_random_edits(prose(1, 100), 1, seed))
        for seed in range(450)
    ]
    with mock.patch.object(
        near_dedup,
        "components_within_groups",
        wraps=components.components_within_groups,
    ) as components_spy:
        actual = collect_near_duplicates(
            create_documents_df(spark, chain + dense_cluster), 2
        )
    assert {doc_id: keep_id for doc_id, _, keep_id, _ in actual} == {
        n: n // 1_000 * 1_000 for n in range(1_450)
    }
    row_counts = dict(
        components_spy.call_args.args[0]
        .groupBy(col("text").rlike("edit[0-9]"))
        .count()
        .collect()
    )
    assert row_counts[True] == len(dense_cluster) and row_counts[False] > len(chain)


def test_posting_lists_spanning_node_chunks_preserve_edges(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_POSTINGS", 7 * Similarity().coordinates)
    rows = [
        (seed, apply_random_edits(prose(seed % 23 % 12, 100), seed % 9, seed))
        for seed in range(300)
    ]
    assert collect_near_duplicates(create_documents_df(spark, rows), 2) == sort_rows(
        reference_near_dedup(rows, 2)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (3, prose(1, 200)),
        (2, apply_random_edits(prose(1, 200), 1, 0)),
        (5, prose(2)),
        (5, prose(2)),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept _key _rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "kept", "_key").collect()) == [
        (n, "mine", "mine") for n in (2, 5, 6, 7)
    ]


def test_rejects_signature_too_short_for_target_recall():
    with pytest.raises(ValueError, match="more coordinates"):
        Similarity(percent=30, coordinates=8)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir),
        run_sql(sample_dir, NEAR_DUPLICATES_SQL),
    )
