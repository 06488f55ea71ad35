"""Partition and cache training data for iterative learners."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from farewell.models.decision import LABEL
from farewell.operators.features import FEATURES
from farewell.session import checkpoint

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit, which makes the result unreliable."""


class SingleClassError(ValueError):
    """Raised when the training data lacks either churned or retained riders."""


class TrainingSet(NamedTuple):
    rows: DataFrame
    size: int


def build_feature_assembler(output_col: str = "features") -> VectorAssembler:
    """Build an assembler that combines the nine features into a vector column."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output_col)


@contextmanager
def training_set(examples: DataFrame) -> Iterator[TrainingSet]:
    """Checkpoint the examples, validate that both classes are present, and cache them until the context exits."""
    checkpointed = checkpoint(examples)
    label_counts = dict(checkpointed.groupBy(LABEL).count().take(3))
    if set(label_counts) != {0, 1}:
        raise SingleClassError(
            f"training needs the labels 0 and 1, but the label counts are {label_counts}"
        )
    size = sum(label_counts.values())
    with cached_for_training(checkpointed, size) as cached:
        yield TrainingSet(cached, size)


@contextmanager
def cached_for_training(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``rider_id``, with the partition count based on the row count.

    Learners sample by partition and row position. A deterministic layout makes training reproducible, even when
    partitions are recomputed after an executor is lost.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(size // MIN_ROWS_PER_TASK, parallelism),
        math.ceil(size / MAX_ROWS_PER_TASK),
    )
    cached = (
        rows.repartition(n_partitions, "rider_id")
        .sortWithinPartitions("rider_id")
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
