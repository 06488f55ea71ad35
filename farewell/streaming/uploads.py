"""Load CSV uploads as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from farewell.plans.uploads import UploadTables
from farewell.session import resolve_output_dir
from farewell.sources.tables import read_stream
from farewell.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Load each upload exactly once into the ``csv_table_load`` tables and return the per-file load log.

    All lines of an upload must arrive in the same micro-batch. A redelivered upload is ignored, or quarantined if its
    content has changed.
    """
    tables = UploadTables(spark, resolve_output_dir(spark, output_dir))
    lines = read_stream(spark, data_dir, "profile_upload", pace.files_per_batch)
    run_stream(
        lines, lambda batch_df, _: tables.load(batch_df), tables.load_log.path, pace
    )
    return tables.load_log.read().drop("digest")
