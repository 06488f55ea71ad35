"""Utilities for processing Arrow batches of text on executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from operator import length_hint
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import farewell
from farewell.llm.corpus import expand_struct
from farewell.session import shared_folder
from farewell.sources.files import create_file

# Intermediate arrays can be fifty times the size of their input slice.
SLICE_BYTES = 512 << 10
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in every Python worker, including on executors added later.

    Also lower the Arrow batch size limit unless the session already sets it. Batches of full documents would reach
    Spark's default limit, and each task holds several of them off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(farewell.__file__).parent
    buffer = io.BytesIO()
    # If the package is not a directory, it was submitted as an archive and Spark already distributes it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{shared_folder(spark)}/farewell-{uuid.uuid4().hex}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``column``. No other column leaves the JVM."""
    prepare_workers(df.sparkSession)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                arrays = compute(values)
                yield pa.StructArray.from_arrays(list(arrays.values()), list(arrays))

    return expand_struct(df, compute_udf(column))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array at row boundaries into slices of about ``SLICE_BYTES`` to bound memory use."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def to_string_array(texts: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_numpy(zero_copy_only=False)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The vocabulary indices for text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode the UTF-8 words, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return EncodedWords(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class BoundedCache(dict):
    """A memoization cache that is cleared when its estimated size exceeds ``max_bytes``."""

    ENTRY_BYTES, BYTES_PER_CHARACTER = 100, 8

    def __init__(self, function: Callable, max_bytes: int):
        self.function = function
        self.max_bytes = max_bytes
        self.bytes = 0

    def __missing__(self, key):
        if self.bytes > self.max_bytes:
            self.clear()
            self.bytes = 0
        self.bytes += self.ENTRY_BYTES + self.BYTES_PER_CHARACTER * length_hint(key)
        result = self[key] = self.function(key)
        return result
