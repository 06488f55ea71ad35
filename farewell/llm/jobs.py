"""Jobs that run the corpus operators with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``files`` (doc_id, path, text). Each job reads its full input table and returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from farewell.llm import (
    bpe,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from farewell.llm.corpus import resolve_tokenizer_path
from farewell.llm.licenses import scan_licenses
from farewell.operators.skew import skew_aware_join
from farewell.session import checkpoint
from farewell.sources.files import get_directory_size
from farewell.sources.tables import table_path

SMALL_TABLE_BYTES = 64 << 20
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
# Target 1.5 times the corpus word count, using each document at most twice.
TRAINING_MIX = mixing.MixConfig(
    mixing.repeating_weights(3, 1, 2), scale=1.5, max_passes=2
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it if it is too small to use every core, since text processing is expensive."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        len(df._jdf.inputFiles()) < parallelism
        and get_directory_size(spark, path) < SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    similarity = near_dedup.Similarity(shingle_words, percent)
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir), similarity
    ).drop("text_sha256")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit the toxicity model on the labelled documents, up to the ``max_examples`` training limit."""
    return toxicity.fit_from_binary_labels(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, from 0 to 3, and whether it is rejected."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, fit_toxicity_model(spark, data_dir)).drop(
        "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans. An assignment span covers the keyword and value.

    ``base_sha256`` covers only the known secret formats, so it does not depend on the model.
    """
    docs = read_corpus_table(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.FORMS
        ),
        sha2(format_spans(filter_spans(*secret_scan.FORMS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's licence from its own notice, falling back to the nearest licence file up the tree."""
    return scan_licenses(read_corpus_table(spark, data_dir, "files"))


def source_mix(
    spark: SparkSession, data_dir: str, seed: int = TRAINING_MIX.seed
) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes = checkpoint(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    mix = mixing.mix_sources(sizes, TRAINING_MIX._replace(seed=seed), col("size"))
    join_key = struct("doc_id", "source", "size").alias("row")
    passes = mix.rows.groupBy(join_key).agg((F.max("pass_number") + 1).alias("passes"))
    docs_with_passes = skew_aware_join(sizes.select(join_key), passes, "row").select(
        "row.*", "passes"
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return docs_with_passes.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * zeroifnull("passes")).alias("taken"),
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.encode_texts(
        read_corpus_table(spark, data_dir), tokenizer_path, decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy word pieces in each document, for token budgeting before encoding."""
    vocabulary = token_counts.load_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.evaluate_quality(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )
