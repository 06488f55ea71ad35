"""Skew-aware joins for tables where one key, such as a shared kiosk account, has a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle. The
lookups here are aggregates, so that optimization does not apply, and hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from farewell.functions.rows import quoted_column
from farewell.session import compact_checkpoint

# A key is hot if it has at least this many rows and at least this fraction of an average task's rows.
HOT_KEY_ROWS = 5_000
HOT_KEY_TASK_SHARE = 0.5
CENSUS_FRACTION = 0.01
SALTS_PER_PARTITION = 4
# Broadcast threshold for lookups whose size has been measured rather than estimated.
MAX_MEASURED_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48
# Maximum number of 64-bit words in a key filter. Gives a false positive rate of about 3% for a million keys.
FILTER_NUM_WORDS = 1 << 19

_LOOKUP_PRESERVING_JOIN_TYPES = ("right", "full")


class HotKeyDetector:
    """Detect the hot values of one or more join keys in a single scan, run lazily on first use.

    Frequencies are estimated from a sample. An inaccurate estimate affects partitioning but never the result.
    """

    def __init__(self, rows: DataFrame, *keys: list[str]):
        self.rows, self.keys = rows, keys

    def hot(self, key: list[str]) -> list[int]:
        """Return the hashes of the ``key`` values, including null, that have too many rows for one task."""
        return [
            key_hash
            for key_index, key_hash in self._found
            if key_index == self.keys.index(key)
        ]

    @cached_property
    def _found(self) -> list[tuple[int, int]]:
        if is_broadcastable(self.rows):
            return []
        hashes = self.rows.select(
            array(*(xxhash64(*key) for key in self.keys)).alias("hashes")
        )
        sample = (
            hashes.sample(CENSUS_FRACTION, seed=0)
            .select(posexplode("hashes"))
            .selectExpr("struct(*) AS key")
        )
        num_tasks = len(self.keys) * _get_shuffle_partitions(self.rows)
        # At most this many keys can reach the task share threshold. The rollup's grand total row sorts first.
        max_hot_keys = math.floor(num_tasks / HOT_KEY_TASK_SHARE)
        counts = (
            sample.rollup("key")
            .agg(count("*").alias("n"))
            .orderBy(desc("n"), "key")
            .take(max_hot_keys + 1)
        )
        threshold = max(
            HOT_KEY_ROWS * CENSUS_FRACTION,
            HOT_KEY_TASK_SHARE * counts[0].n / num_tasks if counts else 0,
        )
        return [tuple(key) for key, n in counts[1:] if n >= threshold]


class MaterializedLookup:
    """A lookup table that is materialized once and measured, for cases where Spark greatly overestimates its size."""

    def __init__(self, rows: DataFrame):
        self.rows = compact_checkpoint(rows)

    @cached_property
    def bytes(self) -> int:
        row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
        return self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join like ``skew_aware_join``, using the measured size to decide whether to broadcast.

        ``how`` must be a join type that does not preserve unmatched lookup rows.
        """
        join_keys = _as_list(on)
        if self.bytes <= MAX_MEASURED_BYTES:
            return facts.join(broadcast(self.rows), join_keys, how)
        return salted_join(
            facts,
            self.rows,
            join_keys,
            how,
            find_hot_keys(facts, join_keys),
            get_num_salts(facts),
        )


class KeyFilter:
    """A Bloom-style filter that sets one bit per key value and can be broadcast regardless of cardinality.

    Used to prune a table before a shuffle. It can produce false positives but never false negatives.
    """

    def __init__(self, rows: DataFrame, key: Column | str):
        word_index, bit_mask = self._place(key)
        self.words = compact_checkpoint(
            rows.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
        )

    def keep(
        self, facts: DataFrame, key: Column | str, also: Column | None = None
    ) -> DataFrame:
        """Keep the rows whose ``key`` may be in the filter, plus any that satisfy ``also``.

        ``key`` must have the same data type as the values used to build the filter.
        """
        word_index, bit_mask = self._place(key)
        same_word = word_index == col("_word")
        is_set = col("_bits").bitwiseAND(bit_mask) != 0
        if also is None:
            return facts.join(broadcast(self.words), same_word & is_set, "left_semi")
        return (
            facts.join(broadcast(self.words), same_word, "left")
            .filter(is_set | also)
            .drop("_word", "_bits")
        )

    @staticmethod
    def _place(key: Column | str) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), F.hash(key).bitwiseAND(63)
        )
        return pmod(xxhash64(key), lit(FILTER_NUM_WORDS)), bit_mask


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` for a possibly skewed fact table and a lookup with few rows per key.

    The lookup is broadcast if the join type allows it and it fits the session's broadcast threshold. Otherwise hot
    keys are salted across all tasks using a hash of the fact columns, so drop unused columns first. If given,
    ``census`` is used to detect hot keys: a ``HotKeyDetector``, or a cheaper table with the same keys as ``facts``.
    """
    join_keys = _as_list(on)
    if how not in _LOOKUP_PRESERVING_JOIN_TYPES and is_broadcastable(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    hot_hashes = (
        census.hot(join_keys)
        if isinstance(census, HotKeyDetector)
        else find_hot_keys(facts if census is None else census, join_keys)
    )
    return salted_join(facts, lookup, join_keys, how, hot_hashes, get_num_salts(facts))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for a DataFrame is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot values of a single, possibly composite, key."""
    return HotKeyDetector(rows, list(keys)).hot(list(keys))


def get_num_salts(rows: DataFrame) -> int:
    """Return the number of salts needed to distribute a hot key about evenly across all shuffle partitions."""
    return SALTS_PER_PARTITION * _get_shuffle_partitions(rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    hot: Sequence[int],
    num_salts: int,
) -> DataFrame:
    """Join after salting each hot key's fact rows into ``num_salts`` buckets and replicating its lookup rows to each."""
    if not hot:
        return facts.join(lookup, join_keys, how)
    is_hot = xxhash64(*join_keys).isin(*hot)
    # Hashing the partition ID spreads duplicate rows too. Unlike a random salt, it is stable across task retries.
    hashable_cols = [
        quoted_column(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_salts))
    salted_facts = facts.withColumns(
        {"_salt": when(is_hot, salt).otherwise(0), "_is_fact": lit(True)}
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    joined = salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how)
    if how in _LOOKUP_PRESERVING_JOIN_TYPES:
        # A hot key always has fact rows, so a lookup replica with no match for its salt is not truly unmatched.
        joined = joined.filter(col("_is_fact").isNotNull() | ~is_hot)
    return joined.drop("_salt", "_is_fact")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
