"""Tests for quality metrics against plain Python, quantile sketches against NumPy, and filtering against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from farewell.llm import jobs, quantile_sketch
from farewell.llm.quality import OutlierConfig, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n", " "], k=n))
        for n in range(80)
    ]
    texts += [
        "a a a",
        "a a a a",
        "go " * 50_000,
        f"{prose(1, 13)} {prose(2, 26)} {prose(1, 13)}",
        prose(4, 49),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            create_documents_df(spark, rows), "group n_words kept limits"
        )
    )
    actual = quality_df.select("doc_id", *METRIC_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert drop_low_quality(create_documents_df(spark, rows)).collect() == []


def test_merged_sketches_match_global_sketch_and_preserve_error_bound(spark):
    values_df = spark.range(5_000).selectExpr(
        "id % 7 AS part", "if(id % 5 = 0, 0, exp(hash(id) / 4e8)) AS value"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(values_df, ["part"], "value"), []
    )
    assert sort_rows(merged_df.collect()) == sort_rows(
        quantile_sketch.build_sketch(values_df, [], "value").collect()
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact_quantiles = np.quantile(
        values_df.toArrow()["value"],
        list(probabilities.values()),
        method="inverted_cdf",
    )
    expected = pytest.approx(
        [5_000, *exact_quantiles],
        rel=quantile_sketch.RELATIVE_ERROR,
        abs=2 * quantile_sketch.RESOLUTION,
    )
    assert (
        list(quantile_sketch.estimate_quantiles(merged_df, [], probabilities).first())
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_outlier_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark,
):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace("a ", "a* ").replace("e ", "e* ")

    rows = [(n, prose(n), "en", "news") for n in range(200)] + [
        (n, make_symbol_heavy_text(n), "en", None) for n in range(200, 240)
    ]
    rows += [(n, make_symbol_heavy_text(n), "de", "wiki") for n in range(240, 280)]
    rows += [
        (-1, make_symbol_heavy_text(200), "en", "news"),
        (-2, make_symbol_heavy_text(200), "en", "tiny"),
        (-3, make_symbol_heavy_text(200), "de", "tiny"),
    ]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows), OutlierConfig(min_documents=30)
    )
    assert dict(
        quality_df.where("NOT kept").select("doc_id", "outliers").collect()
    ) == {-1: ["symbols"], -2: ["symbols"]}


def test_job_matches_reference_metrics_and_quality_labels(spark, large_sample_dir):
    quality_df = jobs.quality_verdicts(spark, large_sample_dir)
    expected = sort_rows(
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_rows(large_sample_dir)
    )
    assert sort_rows(quality_df.select("doc_id", *METRIC_COLUMNS).collect()) == expected
    labels_df = jobs.read_corpus_table(spark, large_sample_dir, "labels")
    labeled_df = quality_df.where("NOT base_failed").join(labels_df, "doc_id")
    retention_rates = labeled_df.toArrow().to_pandas().groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
