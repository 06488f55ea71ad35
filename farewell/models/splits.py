"""Assign train/test splits and cross-validation folds by hashing ``rider_id``.

Unlike ``randomSplit``, this does not depend on partitioning or on other rows: assignments stay stable as the
data grows, so a rider never moves from the training set into the test set.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# These values are coprime, so a rider's fold is independent of their split.
TEST_SPLIT_MODULUS = 5
NUM_FOLDS = 3


def is_train() -> Column:
    return _rider_hash() % TEST_SPLIT_MODULUS != 0


def split() -> Column:
    """Return ``train`` for about 80% of riders and ``test`` for the rest."""
    return when(is_train(), "train").otherwise("test").alias("split")


def fold() -> Column:
    """Return the rider's zero-based cross-validation fold."""
    return (_rider_hash() % NUM_FOLDS).cast("int")


def _rider_hash() -> Column:
    return expr("CAST(conv(substr(md5(rider_id), 1, 12), 16, 10) AS BIGINT)")
