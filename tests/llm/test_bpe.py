"""Test the backtracking BPE encoder and the decoder against the pairwise-merge implementation in ``tokenizers``."""

import json
import random
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farewell.llm import bpe, jobs
from farewell.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    sha256,
    with_conflicting_columns,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def both(name):
    path = resolve_tokenizer_path(name)
    return bpe.Tokenizer(
        json.loads(Path(path).read_text())
    ), tokenizers.Tokenizer.from_file(path)


def reference_round_trip(name, text):
    reference_tokenizer = both(name)[1]
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, reference_tokenizer.decode(token_ids, skip_special_tokens=False)


def assert_matches_reference(name, texts):
    token_ids = both(name)[0].encode(pa.array(texts))
    actual = zip(token_ids.to_pylist(), both(name)[0].decode(token_ids).to_pylist())
    assert [
        ascii(text)
        for text, result in zip(texts, actual)
        if result != reference_round_trip(name, text)
    ] == []


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text("aAbeht's!. \n1é")
    | st.text(st.characters(max_codepoint=0x7FF, exclude_categories=["Cn"]))
)
@example(text="a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext| it'S")
@example(text="ab" * 3_000 + " " * 500 + "!" * 3_001)
def test_matches_reference_on_arbitrary_text(name, text):
    assert_matches_reference(name, [text])


@parametrize_tokenizers
def test_matches_reference_on_assigned_unicode_characters(name):
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    assert_matches_reference(
        name,
        [
            "a".join(assigned_chars[start : start + 64])
            for start in range(0, len(assigned_chars), 64)
        ],
    )


@pytest.mark.parametrize("seed", range(5))
def test_handles_overlapping_and_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        pair = rng.choice(tokens), rng.choice(tokens[:6])
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {
        token: token_id for token_id, token in enumerate([*alphabet, *tokens[2:]])
    }
    encoder = bpe.BacktrackingEncoder(vocabulary, merges, "")
    reference_model = tokenizers.models.BPE(vocabulary, merges)
    for word in ("".join(rng.choices(tokens, k=4)) for _ in range(300)):
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]


@parametrize_tokenizers
def test_matches_reference_on_edge_case_rows(spark, name):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "token_ids decoded _fields"
    )
    encoded = bpe.encode_texts(docs, resolve_tokenizer_path(name), decode=True)
    actual = encoded.select("doc_id", "token_ids", "decoded", "_fields")
    assert sort_rows(actual.collect()) == sort_rows(
        (row[0], *reference_round_trip(name, row[1]), "mine") for row in EDGE_CASE_ROWS
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    decoded = bpe.decode_tokens(
        bpe.encode_texts(create_documents_df(spark, EDGE_CASE_ROWS), path), path
    ).collect()
    assert len(decoded) == len(EDGE_CASE_ROWS) and all(
        row.decoded == (row.text or "") for row in decoded
    )
    assert (
        bpe.decode_tokens(
            bpe.encode_texts(create_documents_df(spark, []), path), path
        ).collect()
        == []
    )


def test_decode_handles_nulls_unknown_ids_and_truncated_utf8(spark):
    token_ids_df = spark.sql(
        "VALUES (NULL), (array(64, NULL, -1, 999999, 65)), (array(127)) AS t (token_ids)"
    )
    decoded = bpe.decode_tokens(
        token_ids_df, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_rejects_unsupported_tokenizer_before_any_task_runs(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"pre_tokenizer": {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError, match="Metaspace"):
        bpe.encode_texts(create_documents_df(spark, []), f"{tmp_path}/other.json")


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, sample_dir):
    def build_expected_row(row):
        token_ids, decoded = reference_round_trip(jobs.ENCODING_TOKENIZER, row["text"])
        return (
            row["doc_id"],
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(decoded),
        )

    assert sort_rows(jobs.bpe_round_trip(spark, sample_dir).collect()) == sort_rows(
        map(build_expected_row, read_rows(sample_dir))
    )
