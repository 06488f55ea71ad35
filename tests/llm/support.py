"""Small test corpora and pure-Python reference implementations shared by the operator tests."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, length: int = 80) -> str:
    """Generate deterministic text of ``length`` synthetic words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)
    )


LONG_TEXT = prose(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", "web"),
    (4, "Lonely", None, "web"),
    (5, "lonely ", "en", None),
    (6, "ÉCOLE ΟΔΟΣ İstanbul no break 😀 é \x00 \x1c", "fr", "books"),
    (7, "éCOLE ΟΔΟΣ İstanbul no break 😀 é \x00 \x1c", "fr", "books"),
    (8, prose(1), "en", "web"),
    (8, prose(1), "en", "web"),
    (9, prose(1), "de", "books"),
    (9, prose(2), "de", "books"),
    (None, prose(2), "en", "web"),
    (None, prose(3), "en", "web"),
    (-10, LONG_TEXT, "en", "web"),
    (2**62, LONG_TEXT + " more", "en", "web"),
    (11, "x" * 30_000, "en", "web"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def uses_python_execution(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
