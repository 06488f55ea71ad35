"""Model toxicity as an ordinal severity using cumulative-link regression on sparse word features.

Each text has a single ``margin``, the weighted sum of its terms. All grades share the weights and differ only in an
ordered threshold: P(grade > k) = sigmoid(margin - thresholds[k]). These probabilities sum to the expected severity.

Weights are non-negative, so polite words cannot offset abusive ones, and regularization leaves only a few hundred
nonzero. The model is therefore a small column expression evaluated during the scan, with no join or shuffle.
"""

import json
from collections import deque
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    size,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from farewell.llm.corpus import (
    bounded_sample,
    let,
    extract_matches,
    text_or_empty,
    expand_struct,
)
from farewell.session import compact_checkpoint

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Longer words also emit a prefix of this length, to cover word forms not seen in training.
STEM_LENGTH = 5
# Term counts are divided by sqrt(1 + words / LENGTH_SCALE), so the number of abusive terms needed to reach a given
# score grows sublinearly with text length.
LENGTH_SCALE = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` and ``max_terms`` cap the labelled documents and terms to bound memory use.

    A term is a candidate only if its association with severity is at least ``min_evidence`` standard errors.
    """

    max_examples: int = 20_000
    max_terms: int = 1_000
    min_evidence: float = 3.5
    l1: float = 0.4
    l2: float = 0.01


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    # Grades seen in training, in ascending order, with one threshold between each adjacent pair.
    grades: list[int]
    thresholds: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "SeverityModel":
        return cls(**json.loads(json_str))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Add ``toxic_probability`` (of a grade above 0), ``expected_severity``, the median ``grade`` and ``rejected``.

    Every row is scored on its full text, including duplicates. Null or empty text has no terms and scores like any
    other non-toxic text. A probability equal to ``reject_above`` is not rejected. Existing columns with these names
    are overwritten.
    """
    return expand_struct(docs, _predict_severity(model, reject_above))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` rejects, without adding columns."""
    return docs.filter(~_predict_severity(model, reject_above)["rejected"])


def _predict_severity(model: SeverityModel, reject_above: float) -> Column:
    def build_prediction(margin: Column) -> Column:
        probability = lit(float(model.grades[0] > 0))
        severity = lit(1.0 * model.grades[0])
        grade = model.grades[0]
        for lower_grade, upper_grade, threshold in zip(
            model.grades, model.grades[1:], model.thresholds
        ):
            exceedance_prob = 1 / (1 + exp(threshold - margin))
            probability = exceedance_prob if lower_grade == 0 else probability
            severity = severity + (upper_grade - lower_grade) * exceedance_prob
            grade = when(margin > threshold, upper_grade).otherwise(grade)
        return struct(
            probability.alias("toxic_probability"),
            severity.alias("expected_severity"),
            lit(grade).alias("grade"),
            (probability > reject_above).alias("rejected"),
        )

    weights = F.from_json(lit(json.dumps(model.weights)), "map<string, double>")

    def compute_margin(words: Column) -> Column:
        matched_terms = _extract_vocabulary_terms(words, list(model.weights))
        return aggregate(
            matched_terms, lit(0.0), lambda acc, term: acc + weights[term]
        ) * _length_factor(words)

    return let(let(_tokenize(), compute_margin), build_prediction)


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on ``labels`` with ``doc_id`` and ``grade`` columns, where 0 is non-toxic and higher is more severe.

    Labels with no grade or no matching document are ignored. If a text has several labels, the highest grade is used.
    With no labels, the model scores everything as non-toxic.
    """
    matrix = _build_training_matrix(docs, labels, config)
    return _fit_ordinal_model(matrix, matrix.grades, config)


def fit_from_binary_labels(
    docs: DataFrame,
    labels: DataFrame,
    levels: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a severity model from binary ``toxic`` labels.

    An initial binary model ranks the toxic documents, which are then binned by quantile into grades 1 to ``levels``.
    """
    matrix = _build_training_matrix(
        docs, labels.select("doc_id", col("toxic").cast("int").alias("grade")), config
    )
    binary_model = _fit_ordinal_model(matrix, matrix.grades, config)
    is_toxic = matrix.grades > 0
    if not is_toxic.any():
        return binary_model
    margins = matrix.margins(
        np.array([binary_model.weights.get(term, 0.0) for term in matrix.terms])
    )
    bin_edges = np.quantile(margins[is_toxic], np.arange(1, levels) / levels)
    return _fit_ordinal_model(
        matrix, np.where(is_toxic, 1 + np.searchsorted(bin_edges, margins), 0), config
    )


def _tokenize() -> Column:
    return extract_matches(F.lower(text_or_empty()), TOKEN_PATTERN)


def _extract_terms(words: Column) -> Column:
    long_words = F.filter(words, lambda word: length(word) > STEM_LENGTH)
    return concat(
        words,
        transform(
            long_words, lambda word: concat(substring(word, 1, STEM_LENGTH), lit("-"))
        ),
    )


def _extract_vocabulary_terms(words: Column, vocabulary: list[str]) -> Column:
    return F.filter(_extract_terms(words), lambda term: term.isin(vocabulary))


def _length_factor(words: Column) -> Column:
    return 1 / sqrt(1 + size(words) / LENGTH_SCALE)


class _TrainingMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    terms: list[str]
    grades: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.grades)
        )


def _build_training_matrix(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> _TrainingMatrix:
    doc_grades = (
        labels.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(doc_grades, config.max_examples)), "doc_id"
    )
    # Deduplicate by text, or the benign words in a frequently copied insult would look toxic.
    grouped_by_text = labelled.groupBy(xxhash64("text").alias("key"))
    sample = compact_checkpoint(
        grouped_by_text.agg(F.min("text").alias("text"), F.max("grade").alias("grade"))
    )
    terms = _select_informative_terms(sample, config)

    def extract_features(words: Column) -> Column:
        return struct(
            _extract_vocabulary_terms(words, terms).alias("terms"),
            _length_factor(words).alias("factor"),
        )

    featurized = compact_checkpoint(
        expand_struct(sample, let(_tokenize(), extract_features)).drop("text")
    )
    # Reapply the limit, since texts that share a doc_id could push the row count past max_examples.
    table = (
        featurized.orderBy("key").limit(config.max_examples).toArrow().combine_chunks()
    )
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    columns = pc.index_in(
        pc.list_flatten(table["terms"]), pa.array(terms, pa.string())
    ).to_numpy()
    return _TrainingMatrix(
        terms,
        table["grade"].to_numpy(),
        rows,
        columns,
        table["factor"].to_numpy()[rows],
    )


def _select_informative_terms(sample: DataFrame, config: TrainingConfig) -> list[str]:
    """Select the terms whose documents exceed some grade significantly more often than expected by chance."""
    grade_counts = dict(sample.groupBy("grade").count().take(config.max_examples))
    if len(grade_counts) < 2:
        return []

    def compute_z_score(grade: int) -> Column:
        base_rate = sum(
            n for other_grade, n in grade_counts.items() if other_grade > grade
        ) / sum(grade_counts.values())
        expected = base_rate * count("*")
        return (count_if(col("grade") > grade) - expected) / sqrt(
            expected * (1 - base_rate)
        )

    max_z_score = array_max(array(*map(compute_z_score, sorted(grade_counts)[:-1])))
    ranked_terms = (
        sample.select(
            "grade",
            explode(array_distinct(let(_tokenize(), _extract_terms))).alias("term"),
        )
        .groupBy("term")
        .agg(count("*").alias("documents"), max_z_score.alias("evidence"))
        .filter((col("documents") > 1) & (col("evidence") >= config.min_evidence))
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.take(config.max_terms)]


def _fit_ordinal_model(
    matrix: _TrainingMatrix, grades: np.ndarray, config: TrainingConfig
) -> SeverityModel:
    """Fit the weights and thresholds by maximizing the penalized likelihood.

    Weights are parameterized as squares and threshold gaps as exponentials, which keeps weights non-negative and
    thresholds ordered without explicit constraints.
    """
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    if len(unique_grades) < 2:
        return SeverityModel({}, unique_grades.tolist() or [0], [])
    n_terms = len(matrix.terms)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_terms] ** 2, np.cumsum(
            [params[n_terms], *np.exp(params[n_terms + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        margins = matrix.margins(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        # Factor P(grade) = sigmoid(upper) - sigmoid(lower) into a product so its log stays finite far from the thresholds.
        lower = bounds[ranks] - margins
        upper = bounds[ranks + 1] - margins
        widths = np.diff(bounds)[ranks]
        lower_loss = np.logaddexp(0, lower)
        upper_loss = np.logaddexp(0, -upper)
        loss = (lower_loss + upper_loss - np.log(-np.expm1(-widths))).sum()
        grad_lower = 1 / np.expm1(widths) - np.expm1(-lower_loss)
        grad_upper = np.expm1(-upper_loss) - 1 / np.expm1(widths)
        grad_weights = np.bincount(
            matrix.columns,
            -matrix.values * (grad_lower + grad_upper)[matrix.rows],
            n_terms,
        )
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        gradient = [
            2 * params[:n_terms] * (grad_weights + config.l1 + config.l2 * weights),
            np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)],
        ]
        return loss + config.l1 * weights.sum() + config.l2 * (
            weights @ weights
        ) / 2, np.concatenate(gradient)

    with np.errstate(all="ignore"):
        best_params = _minimize_lbfgs(
            loss_and_gradient,
            np.concatenate([np.full(n_terms, 0.5), np.ones(len(unique_grades) - 1)]),
        )
    weights, thresholds = unpack_params(best_params)
    term_weights = {
        term: round(weight, 3)
        for term, weight in zip(matrix.terms, weights.tolist())
        if weight >= 0.01
    }
    return SeverityModel(term_weights, unique_grades.tolist(), thresholds.tolist())


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 10_000,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss improvement over ten steps is within tolerance."""
    (loss, gradient), history, losses = (
        objective(params),
        deque(maxlen=10),
        deque([np.inf], maxlen=10),
    )
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for step, grad_delta in history:
            direction = direction + step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
        if losses[0] - loss <= 1e-5 * (1 + loss):
            return params
        losses.append(loss)
    raise ArithmeticError(f"the severity model has not converged in {max_steps} steps")
