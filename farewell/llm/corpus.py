"""Column expressions and joins shared by the corpus operators.

A documents table has ``doc_id`` and ``text`` columns. Both may contain nulls and duplicates: null text is treated as
empty, and a row is identified by the combination of its id and text.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    sha2,
    transform,
    xxhash64,
)

from farewell.functions.rows import quoted_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would recompute it inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "_fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: nested[name][field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def text_digest() -> Column:
    return sha2(text_or_empty(), 256)


def row_key(digest: Column) -> Column:
    """Build a composite key from the text digest and ``doc_id``. The key is never null, even if the id is."""
    return concat_ws(":", digest, col("doc_id"))


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents kept by ``verdicts`` (``doc_id``, ``text_sha256``, ``kept``), deduplicated by id and text.

    Text is shuffled only once: duplicates are pruned before the shuffle, and the join reuses the partitioning.
    """
    key = unique_column_name(docs, "_key")
    rank = unique_column_name(docs, "_rank")
    tiebreak_cols = [quoted_column(name) for name in docs.columns if name != "text"]
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.struct(*tiebreak_cols).cast("string"))
    )
    deduplicated = (
        docs.withColumn(key, row_key(text_digest()))
        .withColumn(rank, row_number)
        .filter(col(rank) == 1)
    )
    kept_keys = (
        verdicts.filter("kept")
        .select(row_key(col("text_sha256")).alias(key))
        .distinct()
    )
    return deduplicated.join(kept_keys, key, "left_semi").drop(key, rank)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of ``doc_id``."""
    return df.orderBy(xxhash64("doc_id")).limit(limit)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
