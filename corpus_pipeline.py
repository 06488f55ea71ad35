"""Pipeline that turns raw documents into shuffled, tokenized training shards.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from farewell.llm import bpe, exact_dedup, jobs, mixing, near_dedup, toxicity
from farewell.llm.corpus import resolve_tokenizer_path
from farewell.session import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labels in ``sf_dir``.

    Null and empty texts are kept. If there are no labels, nothing is dropped.
    """
    return toxicity.drop_toxic(docs, jobs.fit_toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Texts with no words are always kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.Similarity(words=5, percent=80)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet its source's target, and shuffle the row order.

    Null is treated as a source of its own.
    """
    # Pack the row into a struct so that an input column named "shard" is preserved.
    packed_df = docs.select("doc_id", "source", struct("*").alias("row"))
    return mixing.mix_sources(
        packed_df, jobs.TRAINING_MIX, mixing.word_count("row.text")
    ).rows.select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded``. A null text produces no tokens."""
    encoded_df = bpe.encode_texts(
        docs, resolve_tokenizer_path(jobs.ENCODING_TOKENIZER), decode=True
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet under ``output_dir`` or the shared directory."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
