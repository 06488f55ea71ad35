"""Tests for longest-match automaton token counts against a greedy tokenizer that materializes every token."""

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from farewell.llm import jobs
from farewell.llm.batches import BoundedCache
from farewell.llm.corpus import resolve_tokenizer_path
from farewell.llm.token_counts import (
    LongestMatchAutomaton,
    Vocabulary,
    count_tokens,
    load_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
    split_words,
)

MAX_PIECE_LENGTH = 130

spellings = st.text("abc", min_size=1, max_size=5).map(str.encode)


def greedy_tokenize(vocabulary, word):
    remaining, pieces, valid_pieces = (
        vocabulary.marker + word,
        [],
        vocabulary.beginnings,
    )
    while remaining:
        piece = next(
            (
                remaining[:end]
                for end in range(min(len(remaining), MAX_PIECE_LENGTH), 0, -1)
                if remaining[:end] in valid_pieces
            ),
            None,
        )
        if piece is None:
            return []
        remaining, valid_pieces = remaining[len(piece) :], vocabulary.continuations
        pieces.append(piece)
    return pieces


def counts(vocabulary, text):
    tokens_per_word = [
        len(greedy_tokenize(vocabulary, word.encode())) for word in split_words(text)
    ]
    return (
        len(tokens_per_word),
        sum(tokens_per_word) + tokens_per_word.count(0),
        tokens_per_word.count(0),
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.frozensets(spellings, min_size=1),
    st.frozensets(spellings, min_size=4),
    st.data(),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(
    initial_pieces, continuation_pieces, data
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    suffix_strategy = st.lists(
        st.sampled_from(sorted(continuation_pieces)) | spellings, max_size=6
    )
    word = data.draw(st.sampled_from(sorted(initial_pieces))) + b"".join(
        data.draw(suffix_strategy)
    )
    assert LongestMatchAutomaton(vocabulary).count(word) == len(
        greedy_tokenize(vocabulary, word)
    )


@pytest.mark.parametrize("file", ["vocab.txt", "tokenizer.json"])
def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path, file):
    entries = "[UNK] a un unaff é ##a ##aff ##able ##ab ##l ##é".split()
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece({entry: n for n, entry in enumerate(entries)})
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "vocab.txt").write_text("\n".join(entries) + "\n")
    texts = ["unaffable", "unaffabl ééa", "unaffablx able", "##aff una è"]
    result_df = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        load_vocabulary(f"{tmp_path}/{file}"),
    ).orderBy("doc_id")
    expected_tokens = [tokenizer.encode(text).tokens for text in texts]
    assert result_df.select("n_tokens", "n_unknown_words").collect() == [
        (len(tokens), tokens.count("[UNK]")) for tokens in expected_tokens
    ]


def test_handles_edge_cases_and_empty_input(spark):
    vocabulary = load_vocabulary(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
    result_df = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS), "n_tokens"
        ),
        vocabulary,
    )
    expected = sort_rows(
        (row[0], *counts(vocabulary, row[1])) for row in EDGE_CASE_ROWS
    )
    assert (
        sort_rows(
            result_df.select(
                "doc_id", "n_words", "n_tokens", "n_unknown_words"
            ).collect()
        )
        == expected
    )
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_cache_stays_within_byte_limit_for_long_words():
    cache = BoundedCache(len, max_bytes=100_000)
    assert [cache["x" * length] for length in range(5_000, 5_100)] == list(
        range(5_000, 5_100)
    )
    assert sum(map(len, cache)) < 100_000


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="start of a word"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    vocabulary = load_vocabulary(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
    expected = sort_rows(
        (row["doc_id"], *counts(vocabulary, row["text"]))
        for row in read_rows(sample_dir)
    )
    assert sort_rows(jobs.word_piece_counts(spark, sample_dir).collect()) == expected
