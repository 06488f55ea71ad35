"""End-to-end pipeline tests that validate each stage's output against its input."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from farewell.llm import jobs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_near_dedup import reference_near_dedup


def write_corpus(spark, corpus_dir, rows, labels_df):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept shard rejected _key document size"
    )
    docs_df.withColumn("odd.name", create_map(lit("k"), "doc_id")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    edge_case_rows = [
        (doc_id and doc_id + 10_000, *rest) for doc_id, *rest in EDGE_CASE_ROWS
    ]
    rows = [
        tuple(row.values())[:4] for row in read_rows(sample_dir)[:600]
    ] + edge_case_rows
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels_df)
    corpus_pipeline.run(spark, corpus_dir, corpus_dir)
    tables = {"input": "documents.parquet"} | {
        name: name for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: spark.read.parquet(f"{corpus_dir}/{table}").collect()
        for name, table in tables.items()
    }


def test_non_final_stages_filter_rows_without_modifying_them(results):
    stage_rows = [set(map(repr, rows)) for rows in results.values()][:-1]
    assert all(after < before for before, after in zip(stage_rows, stage_rows[1:]))


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(results, sample_dir):
    retained_ids = {row.doc_id for row in results["toxicity"]}
    labels = [
        label for label in read_rows(sample_dir, "labels") if label["doc_id"] < 600
    ]
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in retained_ids) for label in labels
    )
    assert outcomes[0, False] == 0 and outcomes[1, False] > 4 * outcomes[1, True]


def test_exact_dedup_keeps_one_row_per_text(results):
    before, after = (
        [row.text or "" for row in results[name]]
        for name in ("toxicity", "exact_dedup")
    )
    assert sorted(after) == sorted(set(before))


def test_near_dedup_keeps_one_document_per_cluster(results):
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept in reference_near_dedup(results["exact_dedup"], 5)
        if is_kept
    ]
    assert sort_rows((row.doc_id,) for row in results["near_dedup"]) == sort_rows(
        expected
    )


def test_mixing_upsamples_words_to_150_percent_with_at_most_two_passes(results):
    before, after = (
        sum(len((row.text or "").split()) for row in results[name])
        for name in ("near_dedup", "mixing")
    )
    assert after == pytest.approx(1.5 * before, rel=0.1)
    assert max(Counter(row.text for row in results["mixing"]).values()) == 2


def test_bpe_encodes_every_mixed_row(results):
    expected = sort_rows(
        (row.doc_id, *reference_round_trip(jobs.ENCODING_TOKENIZER, row.text))
        for row in results["mixing"]
    )
    assert (
        sort_rows((row.doc_id, row.token_ids, row.decoded) for row in results["bpe"])
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [], spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
