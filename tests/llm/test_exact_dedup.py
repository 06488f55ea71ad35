"""Tests for exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest

from farewell.llm import exact_dedup, jobs
from farewell.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from farewell.llm.jobs_sql import EXACT_DUPLICATES_SQL
from farewell.session import shared_folder
from farewell.sources.files import list_directory
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text))
            for doc_id in ids
        )


def test_edge_cases_match_reference(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "id hash keep_id kept bucket"
    )
    assert sort_rows(find_exact_duplicates(docs_df).collect()) == sort_rows(
        reference_exact_dedup(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.usefixtures("as_if_huge")
def test_splits_oversized_buckets_recursively_and_removes_spill_files(
    spark, monkeypatch
):
    levels = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(df, directory, bucket_bytes, level):
        levels.append(level)
        return original_resolve(df, directory, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    monkeypatch.setattr(exact_dedup, "MERGE_FAN_IN", 8)
    oversized_text = prose(0, 2_000)
    rows = [(n, oversized_text if n % 3 == 0 else prose(n % 100)) for n in range(300)]
    assert sort_rows(
        find_exact_duplicates(create_documents_df(spark, rows), 8_000).collect()
    ) == sort_rows(reference_exact_dedup(rows))
    assert len(levels) >= 3
    assert not [
        name
        for name in list_directory(spark, shared_folder(spark))
        if name.startswith("scratch-")
    ]


def test_hash_collisions_are_resolved_by_content():
    table = ContentHashTable()
    for i in range(1_500):
        table.add(7, b"text %d" % (i % 700), i, 1, i)
    assert [entry["members"] for entry in table.entries] == [
        list(range(first_id, 1_500, 700)) for first_id in range(700)
    ]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS]), "kept _key"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in reference_exact_dedup(EDGE_CASE_ROWS)
    }
    assert sort_rows(
        (row.doc_id, sha256(row.text)) for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, sample_dir),
        run_sql(sample_dir, EXACT_DUPLICATES_SQL),
    )
