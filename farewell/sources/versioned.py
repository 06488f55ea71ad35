"""File-based tables with atomic commits and exactly-once batch writes.

Additive merges are not idempotent and files cannot be updated in place, so each write goes to a new directory and is
committed by an empty marker file::

    profile/commit=1/part-....parquet
    profile/_revisions/commit=2/part-....parquet      failed run: no marker, never read
    profile/_revisions/commit=3/part-....parquet
    profile/_applied/0000000001-whole-<batch>
    profile/_applied/0000000003-part-<batch>

While a table is append-only, external readers can load its directory directly. A write that supersedes rows goes under
``_revisions``, which external readers skip, and adds a marker file that makes their reads fail. This prevents them
from double-counting rows or reading stale versions.

Concurrent writers are not supported. Earlier writes are never deleted: ``unused_folders`` lists the directories that
a retention job can remove.
"""

from collections.abc import Callable
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, row_number, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from farewell.sources.csv_files import read_csv, write_csv
from farewell.sources.files import (
    create_file,
    get_directory_size,
    is_directory,
    list_directory,
    new_folder,
)
from farewell.sources.tables import empty_table, require_columns

# Number of active commits that triggers compaction. Bounds the directories and versions per key scanned on read.
MAX_PARTS = 16

_REVISIONS_DIR = "_revisions"
_REVISION_MARKER_PATH = "commit=0/REVISED-read-this-table-through-farewell.parquet"
# Exceeds the size of any file with zero rows.
_NONEMPTY_THRESHOLD_BYTES = 32 * 1024

# Filters on key columns only, so all versions of a key are kept or dropped together.
KeyFilter = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """Commit metadata.

    ``extent`` is ``whole``, ``part``, ``empty`` (no directory), or ``from<n>`` (compaction of commits n onward).
    """

    number: int
    extent: str
    batch: str

    @property
    def marker(self) -> str:
        return f"{self.number:010d}-{self.extent}-{quote(self.batch, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        number, extent, batch_id = marker.split("-", 2)
        return cls(int(number), extent, unquote(batch_id))

    @property
    def replaces_from(self) -> int:
        if self.extent.startswith("from"):
            return int(self.extent.removeprefix("from"))
        return 0 if self.extent == "whole" else self.number


class VersionedTable:
    """A versioned Parquet table. Batches are upserted if a ``key`` is set, and appended otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        key: tuple[str, ...] = (),
    ):
        """Load the commit log. If ``schema`` is None, use the stored schema when there is one."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._commits = [
            Commit.from_marker(name)
            for name in list_directory(spark, f"{path}/_applied")
        ]
        self._folders = {
            int(name.removeprefix("commit=")): f"{parent}/{name}"
            for parent in (path, f"{path}/{_REVISIONS_DIR}")
            for name in list_directory(spark, parent)
            if name.startswith("commit=")
        }
        for folder in self.folders()[-1:]:
            self._check_stored_schema(folder)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return is_directory(spark, f"{path}/_applied")

    @property
    def batches(self) -> list[str]:
        """Committed batch IDs, oldest first. Commits without a batch ID appear as empty strings."""
        return [commit.batch for commit in self._commits]

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current snapshot, which is unaffected by later writes.

        ``key_filter`` is applied at scan time, before resolving the latest version of each key.
        """
        return self._combined(_get_active_commits(self._commits), key_filter)

    def read_before(self, batch_id: str) -> DataFrame:
        """Return the snapshot preceding a batch. The result is the same before and after that batch is committed."""
        return self._combined(self._parts_before(batch_id))

    def keys_before(self, batch_id: str) -> DataFrame:
        """Return the keys of ``read_before``, with one row per stored version to avoid a shuffle."""
        folders = self._data_folders(self._parts_before(batch_id))
        return (
            self._scan(folders) if folders else empty_table(self.spark, self.schema)
        ).select(*self.key)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._combined(
            _get_active_commits([self._commits[self.batches.index(batch_id)]])
        )

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Upsert rows with unique keys, or append if the table has no key. Skip batches already committed."""
        if batch_id not in self.batches:
            self._merge_newest_parts()
            self._commit(rows, batch_id, "part", supersedes=bool(self.key))

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``rows``. Skip batches already committed."""
        if batch_id not in self.batches:
            self._commit(rows, batch_id, "whole", supersedes=True)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` unless the data is unchanged, and return the current snapshot."""
        if (
            not self._commits
            or self._digests(rows).first() != self._digests(self.read()).first()
        ):
            self.replace(rows)
        return self.read()

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return self._data_folders(_get_active_commits(self._commits))

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded and abandoned writes, which ``read`` no longer needs."""
        active_prefixes = [f"{folder}/" for folder in self.folders()]
        latest_number = max((commit.number for commit in self._commits), default=0)
        older_folders = [
            folder
            for number, folder in sorted(self._folders.items())
            if 0 < number < latest_number
        ]
        return [
            folder
            for folder in older_folders
            if not any(path.startswith(f"{folder}/") for path in active_prefixes)
        ]

    def _merge_newest_parts(self) -> None:
        """Compact the newest commits once ``MAX_PARTS`` is reached.

        Start at the first commit whose successors total at least half its size, so small batches don't rewrite a
        large table. If none qualifies, compact the last two.
        """
        commits = _get_active_commits(self._commits)
        if len(commits) < MAX_PARTS:
            return
        sizes = [
            get_directory_size(self.spark, folder)
            for folder in self._data_folders(commits)
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])),
            len(commits) - 2,
        )
        self._commit(
            self._combined(commits[start:]),
            None,
            f"from{commits[start].number}",
            supersedes=True,
        )

    def _commit(
        self, rows: DataFrame, batch_id: str | None, extent: str, supersedes: bool
    ) -> None:
        require_columns(rows.schema, self.schema, f"rows for {self.path}")
        committed_numbers = {0, *(commit.number for commit in self._commits)}
        # A write also supersedes any uncommitted data left by a failed run.
        is_revision = bool(self._folders) and (
            supersedes or not committed_numbers.issuperset(self._folders)
        )
        number = max(*committed_numbers, *self._folders, 0) + 1
        folder = (
            f"{self.path}/{_REVISIONS_DIR}/commit={number}"
            if is_revision
            else f"{self.path}/commit={number}"
        )
        with new_folder(self.spark, folder) as delete_on_exit:
            self._write(
                (
                    rows
                    if rows.columns == self.schema.names
                    else rows.select(*self.schema.names)
                ),
                folder,
            )
            if extent == "part" and self._holds_nothing(folder):
                extent = "empty"
                delete_on_exit()
            else:
                self._folders[number] = folder
        if is_revision and extent != "empty" and 0 not in self._folders:
            create_file(
                self.spark,
                f"{self.path}/{_REVISION_MARKER_PATH}",
                b"Newer rows are under _revisions. See VersionedTable.",
            )
            self._folders[0] = f"{self.path}/commit=0"
        commit = Commit(number, extent, batch_id or "")
        create_file(self.spark, f"{self.path}/_applied/{commit.marker}")
        self._commits.append(commit)

    def _holds_nothing(self, folder: str) -> bool:
        return (
            get_directory_size(self.spark, folder) < _NONEMPTY_THRESHOLD_BYTES
            and self._scan([folder]).isEmpty()
        )

    def _digests(self, rows: DataFrame, *group_columns: str) -> DataFrame:
        """Compute an order-independent checksum per group, rounding doubles to tolerate summation-order error."""
        values = [
            (
                format_string("%.11e", name).alias(name)
                if data_type == "double"
                else col(name)
            )
            for name, data_type in rows.select(*self.schema.names).dtypes
        ]
        null_flags = [col(name).isNull() for name in self.schema.names]
        return rows.groupBy(*group_columns).agg(
            F.sum(xxhash64(*values, *null_flags).cast("decimal(28,0)")).alias("digest")
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _parts_before(self, batch_id: str) -> list[Commit]:
        return _get_active_commits(
            list(takewhile(lambda commit: commit.batch != batch_id, self._commits))
        )

    def _combined(
        self, commits: list[Commit], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        def scan(folders: list[str]) -> DataFrame:
            return (
                key_filter(self._scan(folders)) if key_filter else self._scan(folders)
            )

        folders = self._data_folders(commits)
        if not folders:
            return empty_table(self.spark, self.schema)
        base_folder, *delta_folders = folders
        if not (self.key and delta_folders):
            return scan(folders).drop("commit")
        # The base commit holds most of the data. It is not shuffled as long as the delta keys can be broadcast.
        base_df = scan([base_folder])
        delta_df = scan(delta_folders)
        unchanged_df = base_df.join(
            delta_df,
            [base_df[name].eqNullSafe(delta_df[name]) for name in self.key],
            "left_anti",
        )
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("commit"))
        )
        latest_df = (
            delta_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
            if delta_folders[1:]
            else delta_df
        )
        return unchanged_df.union(latest_df).drop("commit")

    def _scan(self, folders: list[str]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField("commit", LongType())])
        folders_by_base: dict[str, list[str]] = {}
        for folder in folders:
            folders_by_base.setdefault(folder.rpartition("/commit=")[0], []).append(
                folder
            )
        scans = (
            self.spark.read.load(
                folders_by_base[base], "parquet", read_schema, basePath=base
            )
            for base in folders_by_base
        )
        return reduce(DataFrame.union, scans)

    def _data_folders(self, commits: list[Commit]) -> list[str]:
        return [self._folders[commit.number] for commit in commits]

    def _check_stored_schema(self, folder: str) -> None:
        stored_schema = (
            self.spark.read.option("basePath", folder.partition("/ist_day=")[0])
            .parquet(folder)
            .schema
        )
        self.schema = self.schema or stored_schema
        require_columns(stored_schema, self.schema, folder)


class DailyTable(VersionedTable):
    """A versioned table partitioned by its last column, ``ist_day``."""

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the day partitions present in ``rows``, skipping those that are unchanged."""
        if batch_id in self.batches:
            return
        supersedes = False
        if self._commits:
            stored_digests_df = self._digests(self.read(), "ist_day").withColumnRenamed(
                "digest", "stored"
            )
            comparison_df = self._digests(rows, "ist_day").join(
                stored_digests_df, "ist_day", "left"
            )
            # Safe to collect: at most one row per day, regardless of table size.
            changed_days = comparison_df.filter("!(digest <=> stored)").collect()
            if not changed_days and batch_id is None:
                return
            rows = rows.filter(
                col("ist_day").isin([day.ist_day for day in changed_days])
            )
            supersedes = any(day.stored is not None for day in changed_days)
        self._commit(rows, batch_id, "part", supersedes)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Rebalance so that low-volume days produce one file and high-volume days are split across tasks.
        rows.hint("rebalance", "ist_day").write.partitionBy("ist_day").parquet(folder)

    def _data_folders(self, commits: list[Commit]) -> list[str]:
        latest_partition_paths = {
            name: f"{folder}/{name}"
            for folder in super()._data_folders(commits)
            for name in list_directory(self.spark, folder)
            if name.startswith("ist_day=")
        }
        return list(latest_partition_paths.values())


class CsvExport(VersionedTable):
    """A versioned CSV export with headers, always written as a full overwrite."""

    def _write(self, rows: DataFrame, folder: str) -> None:
        write_csv(rows, folder)

    def _scan(self, folders: list[str]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (read_csv(self.spark, folder, self.schema) for folder in folders),
        )

    def _check_stored_schema(self, folder: str) -> None:
        """No-op: CSV headers are validated on read."""


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the non-empty commits that have not been superseded."""
    active_commits: list[Commit] = []
    for commit in commits:
        if commit.extent != "empty":
            active_commits = [
                *(
                    prior
                    for prior in active_commits
                    if prior.number < commit.replaces_from
                ),
                commit,
            ]
    return active_commits
