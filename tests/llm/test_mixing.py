"""Tests for source mixing: target sizes, recursive shard allocation and output rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farewell.llm import jobs, mixing
from farewell.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    compute_shard_quotas,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_mixing_targets(sizes, weights):
    """Compute targets at 150% scale with a two-pass cap, redistributing excess until no source exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(weights[i] for i in range(len(sizes)) if i not in capped)
        targets = [
            2 * size if i in capped else remaining_budget * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        over_cap = {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        if not over_cap:
            return targets
        capped |= over_cap


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(1, 3)), min_size=1, max_size=12
    )
)
def test_caps_targets_and_redistributes_excess(sources):
    sizes, weights = zip(*sources)
    assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        reference_mixing_targets(sizes, weights)
    )


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_assigns_each_block_once_and_balances_shards(shards):
    quotas = np.array([1_000, 0, 1, 36, 210])
    shard_batches = list(
        mixing._generate_shard_blocks(
            quotas, shards, 5, [pa.record_batch({"id": range(shards)})]
        )
    )
    assert sorted(
        block for shard in shard_batches for block in shard["block"].to_pylist()
    ) == list(range(quotas.sum()))
    assert max(map(len, shard_batches)) - min(map(len, shard_batches)) <= 1


def test_shard_quota_has_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.usefixtures("as_if_huge")
def test_shards_are_shuffled_mixes_independent_of_input_partitioning(spark):
    rows = [
        (n, prose(n, 5 + n % 11), "en", ["hot", "hot", "rare", None, "unwanted"][n % 5])
        for n in range(3_000)
    ]
    docs_df = create_documents_df(spark, rows)
    config = MixConfig(
        {"hot": 1, "rare": 2, None: 1}, scale=1.0, max_passes=3, shard_words=5_000
    )
    mixed_rows = mix_sources(docs_df, config).rows.collect()
    assert mix_sources(docs_df.repartition(7), config).rows.collect() == mixed_rows
    assert mix_sources(docs_df, config._replace(seed=1)).rows.collect() != mixed_rows
    assert len({(row.doc_id, row.pass_number) for row in mixed_rows}) == len(mixed_rows)

    total_words = sum(len(split_words(row[1])) for row in rows)
    words_by_source = Counter()
    for row in mixed_rows:
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == pytest.approx(
        {"hot": total_words / 4, "rare": total_words / 2, None: total_words / 4},
        abs=15 / 2,
    )
    for shard in range(6):
        is_rare = np.array(
            [row.source == "rare" for row in mixed_rows if row.shard == shard]
        )
        assert 400 < len(is_rare) < 600 and 0.35 < is_rare.mean() < 0.65
        assert 0.4 < np.diff(is_rare).mean() < 0.6


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "shard size key draw _key _plan _draw _block",
    )
    two_pass_df = mix_sources(
        docs_df, MixConfig(mixing.repeating_weights(1), scale=5, max_passes=2)
    ).rows
    assert set(two_pass_df.columns) == {*docs_df.columns, "pass_number"}
    assert sort_rows(two_pass_df.drop("shard", "pass_number").collect()) == sort_rows(
        docs_df.drop("shard").collect() * 2
    )
    assert (
        mix_sources(create_documents_df(spark, []), jobs.TRAINING_MIX).rows.collect()
        == []
    )
    assert (
        mix_sources(
            create_documents_df(spark, EDGE_CASE_ROWS[:3]), jobs.TRAINING_MIX
        ).rows.collect()
        == []
    )


def test_job_reports_every_row_and_meets_source_targets(spark, sample_dir, tmp_path):
    rows = [tuple(row.values())[:4] for row in read_rows(sample_dir)] + EDGE_CASE_ROWS[
        :13
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.source_mix(spark, str(tmp_path)).collect()
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)

    sources = [*sorted({row[3] for row in rows} - {None}), None]
    source_groups = [
        [row for row in actual if row.source == source] for source in sources
    ]
    sizes = [sum(row.size for row in group) for group in source_groups]
    for group, size, target in zip(
        source_groups, sizes, reference_mixing_targets(sizes, [3, 1, 2] * len(sources))
    ):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in group
        )
        assert abs(sum(row.taken for row in group) - target) <= min(
            max(row.size for row in group) / 2, 0.05 * target
        )
