"""Tests for the toxicity severity model on held-out documents. All toxic words and texts are synthetic."""

import numpy as np
import pytest

from farewell.llm import jobs, toxicity
from farewell.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity_model,
    fit_from_binary_labels,
    score_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

TOXIC_WORDS_BY_GRADE = ["", "grumbleface", "snarkwit", "vilegrub"]


def make_graded_text(seed):
    return f"{prose(seed, 30)} {TOXIC_WORDS_BY_GRADE[seed % 4].title()}! {prose(-seed - 1, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [(100 + n, make_graded_text(n)) for n in range(200)] + EDGE_CASE_ROWS
    )
    labels = [(100 + n, n % 4) for n in range(200)] + [
        (1, 0),
        (2, None),
        (None, 3),
        (999, 3),
        (103, 0),
        (8, 0),
        (8, 0),
    ]
    return fit_severity_model(
        with_conflicting_columns(docs_df, "grade"),
        spark.createDataFrame(labels, "doc_id long, grade int"),
    )


def test_model_shares_weights_across_grades_and_predicts_held_out_grades(spark, model):
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 3
    top_terms = sorted(model.weights, key=model.weights.get)[-6:]
    assert [set(top_terms[i : i + 2]) for i in (0, 2, 4)] == [
        {word, f"{word[:5]}-"} for word in TOXIC_WORDS_BY_GRADE[1:]
    ]
    held_out_df = create_documents_df(
        spark, [(n, make_graded_text(n)) for n in range(1_000, 1_100)]
    )
    for row in score_toxicity(
        held_out_df, SeverityModel.from_json(model.to_json())
    ).collect():
        assert (row.grade, row.rejected) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.doc_id % 4, abs=0.2)


def test_scores_match_hand_computed_values(spark):
    model = SeverityModel({"snarkwit": 3.0}, grades=[0, 1, 3], thresholds=[1.0, 4.0])
    text = "Snarkwit, snarkwit! " + "fine " * 298
    row = score_toxicity(create_documents_df(spark, [(1, text)]), model).first()
    prob_above_0, prob_above_1 = 1 / (1 + np.exp([1 - 3, 4 - 3]))
    assert (row.toxic_probability, row.expected_severity) == pytest.approx(
        (prob_above_0, prob_above_0 + 2 * prob_above_1)
    )
    assert (row.grade, row.rejected) == (1, True)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (50, LONG_TEXT + " vilegrub" * 30)]
        ),
        "rejected grade",
    )
    assert [
        row.doc_id
        for row in score_toxicity(docs_df, model).collect()
        if row.rejected is not False
    ] == [50]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.where(
        "rejected = 'mine'"
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(8, 0), (9, 0), (4, None)])],
)
def test_model_trained_without_toxic_examples_rejects_nothing(spark, rows, labels):
    docs_df = create_documents_df(spark, rows)
    scored_df = score_toxicity(
        docs_df,
        fit_from_binary_labels(
            docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
        ),
    )
    assert scored_df.select("expected_severity", "rejected").collect() == [
        (0, False)
    ] * len(rows)


def test_training_matrix_respects_max_examples_and_max_terms(spark):
    docs_df = create_documents_df(
        spark, [(n % 30, make_graded_text(n)) for n in range(90)]
    )
    labels_df = spark.range(30).selectExpr("id AS doc_id", "int(id % 2) AS grade")
    examples = toxicity._build_training_matrix(
        docs_df, labels_df, toxicity.TrainingConfig(max_examples=20, max_terms=2)
    )
    assert len(examples.grades) <= 20 and len(examples.terms) == 2


def test_model_trained_on_binary_labels_generalizes_to_held_out_documents(
    spark, large_sample_dir
):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_from_binary_labels(docs_df, labels_df.where("doc_id % 4 > 0"))
    assert model.grades == [0, 1, 2, 3]
    scored_df = score_toxicity(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    rejection_rates = (
        scored_df.select("toxic", "rejected")
        .toArrow()
        .to_pandas()
        .groupby("toxic")
        .rejected.mean()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01
