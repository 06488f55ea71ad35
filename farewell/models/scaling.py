"""Standardize features by their mean and population standard deviation. MLlib's scaler uses the sample form (n - 1)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from farewell.operators.features import FEATURES
from farewell.schemas import DOUBLE, STRING, schema_of

MOMENTS_SCHEMA = schema_of(feature=STRING, mean=DOUBLE, deviation=DOUBLE)


def stddev_sql(col_name: str) -> str:
    """Return SQL for the population standard deviation, exactly 0 for a constant column despite rounding error."""
    return f"if(min({col_name}) < max({col_name}), stddev_pop({col_name}), 0D)"


def feature_moments(df: DataFrame) -> DataFrame:
    """Compute one ``MOMENTS_SCHEMA`` row per feature in a single pass."""
    structs_sql = ", ".join(
        f"named_struct('feature', '{name}', 'mean', avg(double({name})), 'deviation', {stddev_sql(name)})"
        for name in FEATURES
    )
    return df.selectExpr(f"array({structs_sql}) AS moments").select(inline("moments"))


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation used to standardize each feature."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def from_moments(cls, moments: DataFrame) -> "Scaling":
        """Build from the nine rows of ``feature_moments``, either newly computed or saved by an earlier run."""
        return cls(
            {
                row.feature: (row.mean, row.deviation)
                for row in moments.take(len(FEATURES))
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardized values. Zero-variance features become 0."""
        return df.withColumns(
            {
                name: (col(name) - mean) / stddev if stddev else lit(0.0)
                for name, (mean, stddev) in self.moments.items()
            }
        )


def standardize(df: DataFrame) -> DataFrame:
    """Standardize the features using means and standard deviations computed from ``df``."""
    return Scaling.from_moments(feature_moments(df)).apply(df)
