"""The churn model interface and the decision threshold that converts probabilities to labels."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

LABEL = "churn_status"
THRESHOLD = 0.5


def predicted_label(probability_col: str = "probability") -> Column:
    """Return 1 if the churn probability exceeds ``THRESHOLD``, else 0."""
    return (col(probability_col) > THRESHOLD).cast("int")


class ChurnModel(ABC):
    """Base class for models that score each row independently from its nine features, without a shuffle."""

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the predicted ``churn_status``."""
        return self.with_probability(df).withColumn(LABEL, predicted_label())
