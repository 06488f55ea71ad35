"""Exact deduplication using Grace hashing. Texts are compared byte for byte, never by digest alone.

Each level spills its records to the shared folder and hash-partitions them into buckets by text. A bucket that fits
the memory budget is aggregated in a single open-addressing hash table. Oversized buckets are repartitioned at the next
level with a different hash seed. Duplicates are pre-aggregated before every spill, so a hot key, such as a text that
makes up a third of the corpus, shrinks to a few records instead of overflowing its bucket at every level.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    xxhash64,
)

from farewell.llm.batches import prepare_workers
from farewell.llm.corpus import filter_by_verdicts, text_or_empty
from farewell.operators.skew import MaterializedLookup
from farewell.session import checkpoint, scratch_folder

BUCKET_BYTES = 32 << 20
# Per-record memory overhead in the hash table, excluding the text.
RECORD_BYTES = 128
# Number of records with the same text that the next level merges into one.
MERGE_FAN_IN = 1024

_RECORD_SCHEMA = (
    "hash long, text binary, keep_id long, copies long, members array<long>"
)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among rows with identical text, the one with the largest id is kept. Null text is treated as empty. Repeated rows
    each count towards ``group_size`` and get the same result. A row with a null id is kept only if no duplicate has
    an id. A text larger than ``bucket_bytes`` gets its own bucket. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    rows = docs.select(
        doc_id.alias("id"),
        text_or_empty().cast("binary").alias("text"),
        doc_id.alias("keep_id"),
        lit(1).cast("long").alias("copies"),
    )
    with scratch_folder(docs.sparkSession) as folder:
        groups = checkpoint(_resolve(rows, folder, bucket_bytes, level=0))
    return groups.selectExpr(
        "id AS doc_id",
        "keep_id",
        "copies AS group_size",
        "id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return one document per distinct text, preserving all columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, bucket_bytes))


class ContentHashTable:
    """An open-addressing hash table with linear probing that merges rows with identical text."""

    def __init__(self):
        self.slots: list[dict | None] = [None] * 1024
        self.entries: list[dict] = []
        self.bytes = 0

    def _probe(self, text_hash: int, text: bytes) -> int:
        """Return the slot containing ``text``, or the empty slot where it should be inserted."""
        slot = text_hash % len(self.slots)
        while (entry := self.slots[slot]) and (
            entry["hash"] != text_hash or entry["text"] != text
        ):
            slot = (slot + 1) % len(self.slots)
        return slot

    def holds(self, text_hash: int, text: bytes) -> bool:
        return self.slots[self._probe(text_hash, text)] is not None

    def add(
        self,
        text_hash: int,
        text: bytes,
        keep_id: int | None,
        copies: int,
        member_id: int | None,
    ) -> None:
        slot = self._probe(text_hash, text)
        if (entry := self.slots[slot]) is None:
            entry = self.slots[slot] = {
                "hash": text_hash,
                "text": text,
                "keep_id": None,
                "copies": 0,
                "members": [],
            }
            self.entries.append(entry)
            self.bytes += len(text)
        if keep_id is not None and (
            entry["keep_id"] is None or keep_id > entry["keep_id"]
        ):
            entry["keep_id"] = keep_id
        entry["copies"] += copies
        entry["members"].append(member_id)
        self.bytes += RECORD_BYTES
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [None] * (4 * len(self.slots))
            for existing in self.entries:
                self.slots[self._probe(existing["hash"], existing["text"])] = existing

    def records(self) -> pa.RecordBatch:
        long = pa.int64()
        fields = {
            "hash": long,
            "text": pa.binary(),
            "keep_id": long,
            "copies": long,
            "members": pa.list_(long),
        }
        return pa.RecordBatch.from_pylist(self.entries, pa.schema(fields))


def _merge_duplicates(
    budget: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in a hash table, flushing it when it exceeds ``budget`` bytes and a new text arrives."""
    table = ContentHashTable()
    for batch in batches:
        numeric_cols = (
            batch[name].to_pylist() for name in ("hash", "keep_id", "copies", "id")
        )
        for text_scalar, text_hash, keep_id, copies, member_id in zip(
            batch["text"], *numeric_cols
        ):
            text = text_scalar.as_py()
            if table.bytes > budget and not table.holds(text_hash, text):
                yield table.records()
                table = ContentHashTable()
            table.add(text_hash, text, keep_id, copies, member_id)
    yield table.records()


def _merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in _merge_duplicates(float("inf"), batches):
        yield records.select(["keep_id", "copies", "members"])


def _resolve(rows: DataFrame, folder: str, bucket_bytes: int, level: int) -> DataFrame:
    """Map each row's ``id`` to the ``keep_id``, ``copies`` and ``text_sha256`` of its duplicate group."""
    spark = rows.sparkSession
    path = f"{folder}/level-{level}"
    hashed = rows.withColumn("hash", xxhash64(lit(level), "text"))
    hashed.mapInArrow(
        partial(_merge_duplicates, bucket_bytes // 4), _RECORD_SCHEMA
    ).select(
        "*",
        monotonically_increasing_id().alias("id"),
        (length("text").cast("long") + RECORD_BYTES).alias("bytes"),
        sha2("text", 256).alias("text_sha256"),
    ).write.parquet(
        path
    )
    spill = spark.read.parquet(path)

    # Size buckets to be 25% full, so that only those with a very long or heavily duplicated text overflow.
    fan_out = (
        4 * (spill.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes
        + spark.sparkContext.defaultParallelism
    )
    records = spill.withColumn("bucket", pmod(xxhash64("hash"), lit(fan_out)))
    stats = records.groupBy("bucket").agg(
        F.sum("bytes").alias("load"), count("*").alias("crowd")
    )
    oversized = MaterializedLookup(
        stats.filter((col("load") > bucket_bytes) & (col("crowd") > 1)).drop("load")
    )
    max_oversized_rows = oversized.rows.agg(F.max("crowd")).first()[0]

    records = records.select("bucket", "hash", "text", "keep_id", "copies", "id")
    if max_oversized_rows is None:
        groups = _resolve_buckets(records)
    else:
        records = oversized.join(records, "bucket")
        salt = pmod(xxhash64("id"), lit(max_oversized_rows // MERGE_FAN_IN + 1))
        overflow = (
            records.filter("crowd IS NOT NULL")
            .repartition("hash", salt)
            .sortWithinPartitions("hash")
        )
        overflow_groups = _resolve(
            overflow.select("id", "text", "keep_id", "copies"),
            folder,
            bucket_bytes,
            level + 1,
        )
        groups = _resolve_buckets(records.filter("crowd IS NULL")).unionByName(
            overflow_groups.drop("text_sha256")
        )
    resolved = spill.select("id", "members", "text_sha256").join(groups, "id")
    return resolved.select(
        explode("members").alias("id"), "keep_id", "copies", "text_sha256"
    )


def _resolve_buckets(records: DataFrame) -> DataFrame:
    merged = records.groupBy("bucket").applyInArrow(
        _merge_bucket, "keep_id long, copies long, members array<long>"
    )
    return merged.select(explode("members").alias("id"), "keep_id", "copies")
