"""Apply a fitted MLlib pipeline."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farewell.models.decision import ChurnModel


def extract_churn_probability(probability_col: str) -> Column:
    """Extract the positive class (label 1) probability from a probability vector."""
    return vector_to_array(col(probability_col))[1]


@dataclass(frozen=True)
class FittedModel(ChurnModel):
    """A fitted pipeline that reads the feature columns and has a classifier as its final stage."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save all pipeline stages to a new directory."""
        self.pipeline.save(path)

    def with_probability(self, df: DataFrame) -> DataFrame:
        churn_probability = extract_churn_probability(
            self.pipeline.stages[-1].getProbabilityCol()
        )
        return self.pipeline.transform(df).select(
            *df.columns, churn_probability.alias("probability")
        )
