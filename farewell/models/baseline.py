"""Baseline logistic regression on standardized features: less accurate than the stacked ensemble, but interpretable."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from farewell.functions.rows import explode_rows
from farewell.models.decision import LABEL
from farewell.models.scaling import standardize
from farewell.models.training_set import (
    ConvergenceError,
    SingleClassError,
    build_feature_assembler,
    training_set,
)
from farewell.operators.features import FEATURES
from farewell.schemas import LONG, DOUBLE, STRING, schema_of
from farewell.sources.tables import empty_table

COEFFICIENTS_SCHEMA = schema_of(term=STRING, coefficient=DOUBLE, n_examples=LONG)
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-12


def fit_logistic_coefficients(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the coefficients that minimize the summed log loss plus half their squared L2 norm.

    The result is empty unless both classes are present.
    """
    spark = examples.sparkSession
    try:
        with training_set(examples) as (rows, n_examples):
            # MLlib minimizes the mean loss, so scale the penalty by 1 / n_examples to match.
            regression = LogisticRegression(
                labelCol=LABEL,
                regParam=1 / n_examples,
                standardization=False,
                maxIter=max_iterations,
                tol=TOLERANCE,
            )
            model = regression.fit(
                build_feature_assembler().transform(standardize(rows))
            )
    except SingleClassError:
        return empty_table(spark, COEFFICIENTS_SCHEMA)
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the regression still moves after {max_iterations} iterations"
        )
    terms = {
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        "intercept": model.intercept,
    }
    rows = explode_rows(
        {"term": term, "coefficient": value, "n_examples": n_examples}
        for term, value in terms.items()
    )
    return spark.range(1, numPartitions=1).select(rows).to(COEFFICIENTS_SCHEMA)
