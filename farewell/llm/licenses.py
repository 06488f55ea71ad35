"""Detect the license of each file in a directory tree using only Spark SQL.

Notices and license files are matched against templates by cosine similarity of sparse TF-IDF vectors, computed with a
join on shared terms. A file without its own notice inherits from the license file in its nearest ancestor directory.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from farewell.llm.corpus import let, extract_matches, text_or_empty
from farewell.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from farewell.operators.skew import MaterializedLookup
from farewell.session import checkpoint

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*|\.lesser)?(\.(md|rst|txt))?$"
)
# A passage must contain one of these keywords to be considered a license notice.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights\W+reserved|public\W+domain|redistribut|permission|cc0 1"
MIN_SIMILARITY = 0.5
# A file declares its own license before those of bundled code, so the first passage to reach this threshold is used.
HIGH_CONFIDENCE_SIMILARITY = 0.85
# Maximum number of keyword-matching paragraphs that the first license in a multi-license file may span.
OPENING_PARAGRAPHS = 8
# The SPDX value for a license that is present but not recognized.
UNRECOGNIZED = "NOASSERTION"

# One or more lines without a letter or digit, such as lines containing only a comment marker.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path`` for each input row.

    ``templates`` holds (license, template text) pairs. ``origin`` is ``notice``, ``license_file`` or ``inherited``,
    and ``license_path`` is the file that declares the license. All license columns are null if none is found. A
    license file that matches no template is ``NOASSERTION`` and still overrides those in parent directories. If a text
    has several high-confidence matches, the earliest is used. Remaining ties are broken by license name, then path.

    Null or empty text has no notice, and a null path has no directory to inherit from. Duplicate rows get the same
    result. Other columns are ignored.
    """
    text = text_or_empty()
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    scanned = checkpoint(
        files.select(
            monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            is_license_file.alias("is_license_file"),
            when(
                is_license_file | text.rlike(LICENSE_KEYWORD_PATTERN),
                _extract_candidate_passages(text, is_license_file),
            ).alias("passages"),
        )
    )
    passages = scanned.select("file", posexplode("passages").alias("passage", "text"))
    matches = _cosine_similarities(passages, templates).filter(
        col("similarity") >= min_similarity
    )
    is_high_confidence = col("similarity") >= HIGH_CONFIDENCE_SIMILARITY
    priority_keys = (~is_high_confidence, when(is_high_confidence, col("passage")))
    best_matches = matches.groupBy("file").agg(
        _best_match("license", "similarity", ahead=priority_keys).alias("match")
    )

    license = coalesce("match.license", when(col("is_license_file"), UNRECOGNIZED))
    origin = when(col("is_license_file"), "license_file").otherwise("notice")
    own_license = struct(
        license.alias("license"),
        "match.similarity",
        origin.alias("origin"),
        col("path").alias("license_path"),
    )
    folder = array_remove(extract_matches(col("path"), "([^/]*+)/", 1), "")
    columns = {"folder": folder, "own": when(license.isNotNull(), own_license)}
    file_licenses = checkpoint(
        scanned.drop("passages")
        .join(best_matches, "file", "left")
        .withColumns(columns)
        .drop("file", "match")
    )
    resolved = MaterializedLookup(_resolve_inherited_licenses(file_licenses)).join(
        file_licenses, "folder"
    )
    return resolved.withColumn("covering", coalesce("own", "inherited")).select(
        "doc_id", "path", "covering.*"
    )


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate license notices from anywhere in a text, ordered by start position, then longest first.

    Candidates are the full text of a license file, all keyword-matching paragraphs combined, the first few of those
    combined, each such paragraph, and each keyword-matching line.
    """

    def split_and_filter(content: Column, separator: str) -> Column:
        return F.filter(
            split(content, separator),
            lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN),
        )

    def build_passages(paragraphs: Column) -> Column:
        prefixes = [
            paragraphs,
            *(
                F.slice(paragraphs, 1, length)
                for length in range(OPENING_PARAGRAPHS, 1, -1)
            ),
        ]
        leading_passages = array(
            when(is_license_file, text),
            *(array_join(prefix, "\n") for prefix in prefixes)
        )
        paragraphs_and_lines = transform(
            paragraphs,
            lambda paragraph: array_prepend(
                split_and_filter(paragraph, "\n"), paragraph
            ),
        )
        return array_distinct(
            concat(array_compact(leading_passages), flatten(paragraphs_and_lines))
        )

    return let(split_and_filter(text, _PARAGRAPH_BREAK), build_passages)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear term frequencies for unigrams and bigrams of words and version numbers."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            F.slice(words, 2, size(words)),
            lambda word, i: concat_ws(" ", words[i], word),
        )
        return concat(words, bigrams)

    terms = let(extract_matches(lower("text"), r"\p{L}+|\d+(?:\.\d+)?"), append_bigrams)
    term_counts = (
        texts.select(*keys, explode(terms).alias("term")).groupBy(*keys, "term").count()
    )
    return term_counts.select(*keys, "term", (1 + log("count")).alias("tf"))


def _cosine_similarities(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the cosine similarity of every passage and template that share a term.

    IDF is computed over the templates, since terms that are rare among them distinguish one license from another.
    The templates are an in-memory argument rather than a dataset, so their vectors are safe to broadcast.
    """
    template_records = [
        {"template": n, "license": license, "text": text}
        for n, (license, text) in enumerate(templates)
    ]
    template_array = from_json(
        lit(json.dumps(template_records)),
        "array<struct<template int, license string, text string>>",
    )
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        inline(template_array)
    )

    idf = 1 + log((1 + len(templates)) / (1 + zeroifnull("holders")))
    template_weights = (
        _term_frequencies(templates_df, "template", "license")
        .withColumn("holders", count("*").over(Window.partitionBy("term")))
        .withColumn("weight", col("tf") * idf)
        .withColumn(
            "unit",
            col("weight")
            / sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template"))),
        )
    )
    postings = collect_list(struct("template", "license", "unit"))
    inverted_index = template_weights.groupBy("term", "holders").agg(
        postings.alias("uses")
    )

    weight = col("tf") * idf
    shared_term = when(col("uses").isNotNull(), struct(weight.alias("weight"), "uses"))
    return (
        _term_frequencies(passages.repartition("file", "passage"), "file", "passage")
        .join(broadcast(inverted_index), "term", "left")
        .groupBy("file", "passage")
        .agg(
            sqrt(F.sum(weight**2)).alias("norm"),
            collect_list(shared_term).alias("shared"),
        )
        .select("file", "passage", "norm", inline("shared"))
        .select(
            "file",
            "passage",
            (col("weight") / col("norm")).alias("weight"),
            inline("uses"),
        )
        .groupBy("file", "passage", "template", "license")
        .agg(F.round(F.sum(col("weight") * col("unit")), 6).alias("similarity"))
    )


def _best_match(*columns: str, ahead: Sequence[Column] = ()) -> Column:
    """Select the best match by the ``ahead`` sort keys, then highest similarity. "All rights reserved" ranks last."""
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        *ahead,
        -zeroifnull("similarity"),
        *columns
    )
    return min_by(struct(*columns), sort_key)


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Resolve the inherited license once per distinct directory, so directories with many files cost no more."""
    folder_licenses = (
        file_licenses.filter("is_license_file")
        .select(col("folder").alias("ancestor"), "own.*")
        .withColumn("origin", lit("inherited"))
        .groupBy("ancestor")
        .agg(
            _best_match("license", "similarity", "origin", "license_path").alias(
                "declared"
            )
        )
    )
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = (
        file_licenses.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_license = max_by("declared", size("ancestor"))
    return (
        MaterializedLookup(folder_licenses)
        .join(folder_ancestors, "ancestor", "inner")
        .groupBy("folder")
        .agg(nearest_license.alias("inherited"))
    )
