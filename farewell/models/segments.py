"""Cluster riders into behavioural segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from farewell.models.learners import SEED
from farewell.models.scaling import standardize
from farewell.models.training_set import (
    ConvergenceError,
    build_feature_assembler,
    cached_for_training,
)
from farewell.operators.features import FEATURES
from farewell.schemas import INT, DOUBLE, STRING, schema_of
from farewell.session import checkpoint
from farewell.sources.tables import empty_table

NUM_SEGMENTS = 8
MAX_ITERATIONS = 1_000
# Fitting converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
MEMBERSHIP_SCHEMA = schema_of(rider_id=STRING, segment=INT, distance=DOUBLE)


def segment_riders(
    df: DataFrame, n_segments: int = NUM_SEGMENTS, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each rider's segment and Euclidean distance to its centroid, in standard deviations."""
    checkpointed = checkpoint(df)
    n_riders = checkpointed.count()
    if not n_riders:
        return empty_table(df.sparkSession, MEMBERSHIP_SCHEMA)
    features_df = build_feature_assembler().transform(standardize(checkpointed))
    # The default block solver fails when there are fewer distinct riders than segments.
    k_means = KMeans(
        k=n_segments,
        predictionCol="segment",
        solver="row",
        maxIter=max_iterations,
        tol=TOLERANCE,
        seed=SEED,
    )
    with cached_for_training(features_df, n_riders) as cached:
        model = k_means.fit(cached)
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"the segments still move after {max_iterations} iterations"
        )
    assignments = model.transform(features_df)
    # The model's centroids lag its assignments by one iteration, so recompute them (one row per segment).
    centroids = broadcast(
        assignments.groupBy("segment").agg(
            *(expr(f"avg({name}) AS mean_{name}") for name in FEATURES)
        )
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES)
    return assignments.join(centroids, "segment").selectExpr(
        "rider_id", "segment", f"sqrt({squared_distance}) AS distance"
    )
