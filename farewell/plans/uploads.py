"""Load profile metrics from CSV files whose columns, column order and quoting vary from file to file."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from farewell.functions.measures import total
from farewell.operators import uploads
from farewell.operators.skew import MaterializedLookup
from farewell.schemas import LONG, PROFILE_SCHEMA, STRING, schema_of
from farewell.session import checkpoint, map_concurrently, resolve_output_dir
from farewell.sources.csv_files import read_lines, read_records
from farewell.sources.tables import read_table
from farewell.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RESTORED_PROFILE_SCHEMA = StructType(
    [*schema_of(origin=STRING), *PROFILE_SCHEMA, *schema_of(days_since_reg=LONG)]
)
_FILE_CHECKSUM_SCHEMA = schema_of(file_name=STRING, digest=LONG)


class UploadTables:
    """The loader's tables: accepted ``records``, the ``quarantine``, the ``load_log`` and the ``refused`` files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: uploads.TargetSchema = uploads.KEY_METRICS_TARGET,
    ):
        self.target = target
        self.records = VersionedTable(spark, f"{folder}/records", target.schema)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", uploads.REJECTED_SCHEMA
        )
        self.load_log = VersionedTable(
            spark, f"{folder}/load_log", uploads.LOAD_LOG_SCHEMA
        )
        self.refused = VersionedTable(spark, f"{folder}/refused", _FILE_CHECKSUM_SCHEMA)

    def load(self, lines: DataFrame, **constant_columns: str) -> None:
        """Load the files not yet in the load log, setting ``constant_columns`` on every accepted record.

        The load log is written last, so it acts as each file's commit marker.
        """
        if self.load_log.batches:
            self._refuse_changed_files(lines)
            lines = _exclude_files(lines, self.load_log.read())
        parsed = checkpoint(uploads.parse_lines(lines, self.target))
        # Attempts at the same load share a prefix, so a retry can find rows written by an interrupted attempt.
        load_prefix = f"load-{sum(map(bool, self.load_log.batches)) + 1}-"
        attempt_id = load_prefix + uuid.uuid4().hex
        accepted = uploads.get_accepted_records(parsed).withColumns(
            {name: lit(value) for name, value in constant_columns.items()}
        )
        outputs = {
            self.records: accepted,
            self.quarantine: uploads.get_rejected_records(parsed),
        }

        def append_output(table: VersionedTable) -> None:
            rows = outputs[table]
            for interrupted_batch in [
                batch for batch in table.batches if batch.startswith(load_prefix)
            ]:
                rows = _exclude_files(rows, table.read_batch(interrupted_batch))
            table.add(rows, attempt_id)

        map_concurrently(lines.sparkSession, append_output, outputs)
        self.load_log.add(uploads.load_log(parsed), attempt_id)
        counts = (
            self.load_log.read_batch(attempt_id)
            .agg(total("loaded"), count("*"), total("rejected"))
            .first()
        )
        log.info("loaded %d records from %d files, and rejected %d", *counts)

    def _refuse_changed_files(self, lines: DataFrame) -> None:
        """Idempotently quarantine all lines of files that changed since loading, as they may duplicate loaded rows."""
        loaded_checksums = self.load_log.read().select(_FILE_CHECKSUM_SCHEMA.names)
        incoming_checksums = (
            lines.groupBy("file_name")
            .agg(uploads.content_checksum())
            .join(loaded_checksums, "file_name", "left_semi")
        )
        changed = MaterializedLookup(
            incoming_checksums.subtract(loaded_checksums.union(self.refused.read()))
        )
        if changed.bytes:
            batch_id = f"refusal-{changed.rows.agg(bit_xor(xxhash64('*'))).first()[0]}"
            reason_columns = {
                "reason": lit("name_already_loaded"),
                "bad_column": lit(None).cast(STRING),
            }
            self.quarantine.add(
                changed.join(lines, "file_name", "left_semi").withColumns(
                    reason_columns
                ),
                batch_id,
            )
            self.refused.add(changed.rows)
            log.warning(
                "refused %d changed files, such as %s",
                changed.rows.count(),
                changed.rows.first().file_name,
            )


def csv_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Append valid uploaded records to ``<output_dir>/records`` and quarantine invalid ones, loading each file once.

    Reads the files at ``csv_path`` if given, otherwise the lines in ``profile_upload``. A file re-uploaded with
    different content is quarantined in full and must be resubmitted under a new name. Returns the records table.
    """
    tables = UploadTables(spark, resolve_output_dir(spark, output_dir))
    tables.load(_read_uploads(spark, data_dir, csv_path))
    return tables.records.read()


def csv_reject_report(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Validate uploads without loading them, and return each record that would be rejected with its reason."""
    return uploads.get_rejected_records(
        uploads.parse_lines(_read_uploads(spark, data_dir, csv_path))
    )


def restore_csv_export(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    *,
    origin: str | None = None,
    columns: str | None = None,
) -> DataFrame:
    """Losslessly load exported CSV files into ``<output_dir>/records``, matching columns by header name.

    An existing table's schema takes precedence. A new table uses the DDL string ``columns``, such as
    "rider_id string, age int", or defaults to the profile export schema plus ``origin``, which records each row's
    source. Columns missing from a file are null. Otherwise behaves like ``csv_table_load``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    stored_schema = VersionedTable(spark, f"{base_dir}/records", None).schema
    schema = stored_schema or (
        StructType.fromDDL(columns) if columns else RESTORED_PROFILE_SCHEMA
    )
    value_types = {
        field.name: field.dataType
        for field in schema
        if field.name not in uploads.TargetSchema({}).schema.names
    }
    tables = UploadTables(
        spark, base_dir, uploads.TargetSchema(value_types, exported=True)
    )
    tables.load(read_records(spark, csv_path), **({"origin": origin} if origin else {}))
    return tables.records.read().select(
        *{"origin"} & set(value_types),
        "rider_id",
        *(n for n in value_types if n != "origin"),
    )


def _read_uploads(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    return (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "profile_upload")
    )


def _exclude_files(rows: DataFrame, processed_files: DataFrame) -> DataFrame:
    return MaterializedLookup(processed_files.select("file_name").distinct()).join(
        rows, "file_name", "left_anti"
    )
