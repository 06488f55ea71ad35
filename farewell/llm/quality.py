"""Quality filters with adaptive thresholds per language and source, using only Spark SQL.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a journal. Each signal
therefore gets a quantile sketch per group, and a document fails if it is far outside its group's interquartile range
(IQR). Unlike a fixed percentile cutoff, IQR thresholds drop nothing from a group that has no outliers.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from farewell.llm import quantile_sketch
from farewell.llm.corpus import (
    WORD_PATTERN,
    filter_by_verdicts,
    let,
    extract_matches,
    text_digest,
    text_or_empty,
    expand_struct,
)
from farewell.operators.skew import MaterializedLookup
from farewell.session import checkpoint, compact_checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class QualitySignal(NamedTuple):
    """A ratio of two text metrics. ``min_spread`` is a floor on the IQR for groups with nearly identical values."""

    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, has_lower_limit=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.1),
}


class OutlierConfig(NamedTuple):
    """Configuration for outlier detection. Thresholds are ``reach`` times the IQR below Q1 and above Q3.

    A group smaller than ``min_documents`` falls back to a coarser group's thresholds, dropping ``groups`` columns from
    the right.
    """

    groups: Sequence[str] = ("lang", "source")
    signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    min_documents: int = 200


def evaluate_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, text metrics, ``base_failed``, ``outliers`` and ``kept`` for each input row.

    See ``compute_text_metrics`` for the metrics. A text fails the base rules if it is too short or mostly repetitive.
    ``outliers`` lists the signals outside the group's thresholds, and a value exactly at a threshold passes. Null or
    empty text has all-zero metrics and fails the base rules. A null language or source is treated as a regular group.
    Duplicate rows each count toward the sketches and get the same result. Other columns are ignored.
    """
    group_key = array(*(col(name).cast("string") for name in config.groups)).cast(
        "array<string>"
    )
    texts = docs.select(
        "doc_id", "text", text_digest().alias("text_sha256"), group_key.alias("group")
    )
    metrics = checkpoint(
        expand_struct(texts, compute_text_metrics(text_or_empty())).drop("text")
    )
    ratios = {
        name: try_divide(signal.numerator, signal.denominator)
        for name, signal in config.signals.items()
    }
    signal_values = metrics.select(
        "group", *(ratio.alias(name) for name, ratio in ratios.items())
    )
    signal_values = signal_values.unpivot("group", list(ratios), "signal", "value")
    sketches = quantile_sketch.build_sketch(signal_values, ["group", "signal"], "value")

    def flag_outlier(name: str) -> Column:
        limits = col("limits")[name]
        return when(
            (ratios[name] < limits["low"]) | (ratios[name] > limits["high"]), name
        )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        MaterializedLookup(compute_group_limits(compact_checkpoint(sketches), config))
        .join(metrics, "group")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("outliers", array_compact(array(*map(flag_outlier, ratios))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("group", "limits")
    )


def drop_low_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the documents kept by ``evaluate_quality``, with all their columns and duplicate rows removed."""
    return filter_by_verdicts(docs, evaluate_quality(docs, config))


def compute_group_limits(sketches: DataFrame, config: OutlierConfig) -> DataFrame:
    """Return a map of ``limits`` by signal for each ``group``, using the finest rollup level with enough documents."""
    scopes = explode(
        array(*(F.slice("group", 1, depth) for depth in range(len(config.groups) + 1)))
    ).alias("scope")
    merged = quantile_sketch.merge(sketches.select("*", scopes), ["scope", "signal"])
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
    )

    def get_signal_setting(field: str) -> Column:
        values = [getattr(signal, field) for signal in config.signals.values()]
        return map_from_arrays(lit(list(config.signals)), lit(values))[col("signal")]

    margin = config.reach * greatest(
        col("q3") - col("q1"), get_signal_setting("min_spread")
    )
    low = when(get_signal_setting("has_lower_limit"), col("q1") - margin)
    high = col("q3") + margin
    entry = struct("signal", struct(low.alias("low"), high.alias("high")))
    eligible_quartiles = quartiles.filter(
        (col("n") >= config.min_documents) | (size("scope") == 0)
    )
    limits = eligible_quartiles.groupBy("scope").agg(
        collect_list(entry).alias("entries")
    )
    candidates = MaterializedLookup(limits).join(
        sketches.select("group").distinct().select("group", scopes), "scope", "inner"
    )
    return candidates.groupBy("group").agg(
        map_from_entries(max_by("entries", size("scope"))).alias("limits")
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    * ``n_words`` and ``word_chars``: tokens delimited by ASCII whitespace, and their total length in code points.
    * ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier one.
    * ``n_repeat_words``: words covered by any trigram that occurs more than once.
    """

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(
            extract_matches(text, WORD_PATTERN).alias("words"), lines.alias("lines")
        ),
        build_metrics,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent in O(n log n) for any text."""
    num_trigrams = size(words) - 2
    trigrams = transform(
        sequence(lit(0), num_trigrams - 1),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("window"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), num_trigrams - 1),
            lambda i: sorted_trigrams[i]["window"] == sorted_trigrams[i - 1]["window"],
        )
        word_positions = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(word_positions)))

    return let(sort_array(trigrams), count_covered_words)
