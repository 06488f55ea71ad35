"""Deduplicate streaming rows, regardless of how often or how late they are redelivered."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Return the distinct rows of a stream.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so all copies of a hot row would go
    to one task. Each Arrow batch is deduplicated map-side first to reduce this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()
