"""Count greedy WordPiece tokens in a single pass over each word, without materializing them (Song et al., 2021).

Greedy matching takes the longest token at the start of a word, then the longest continuation token, and so on. A
naive implementation rescans bytes after every token. Here each node of a vocabulary trie precomputes what happens on
a mismatch: the number of tokens greedy matching would emit from the bytes read so far (the *failure pops*), and the
node that represents the remaining bytes (the *failure link*).
"""

import json
from collections import deque
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farewell.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    split_words,
    with_computed_columns,
)
from farewell.llm.bpe import token_bytes

# Per-worker memory budget for caching token counts by word.
WORD_CACHE_BYTES = 96 << 20

_WORD_START, _CONTINUATION, _NOWHERE = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation tokens. ``marker`` is prepended to each word before matching."""

    beginnings: frozenset[bytes]
    continuations: frozenset[bytes]
    marker: bytes = b""


def load_vocabulary(path: str) -> Vocabulary:
    """Read a WordPiece ``vocab.txt``, or a ``tokenizer.json`` with a WordPiece or byte-level vocabulary.

    A byte-level vocabulary begins its words with a space, and can spell any of them.
    """
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return _build_wordpiece_vocabulary(content.split("\n"), "##")
    config = json.loads(content)
    model = config["model"]
    if model["type"] == "WordPiece":
        return _build_wordpiece_vocabulary(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel" or model.get(
        "end_of_word_suffix"
    ):
        raise ValueError(
            f"{path} has neither word pieces nor byte-level pieces that mark the start of a word"
        )
    special_tokens = {token["content"] for token in config["added_tokens"]}
    tokens = frozenset(
        token_bytes(token) for token in model["vocab"] if token not in special_tokens
    )
    return Vocabulary(tokens, tokens, b" ")


def _build_wordpiece_vocabulary(entries: list[str], prefix: str) -> Vocabulary:
    continuations = (
        entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
    )
    return Vocabulary(
        frozenset(map(str.encode, entries)), frozenset(map(str.encode, continuations))
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` for the full text, splitting words on ASCII whitespace.

    A word that greedy matching cannot fully tokenize is unknown and counts as one token. Word length is unlimited.
    Null or empty text yields zeros. Rows are counted independently, including duplicates. Existing columns with
    these names are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        words = split_words(texts)
        token_counts = np.fromiter(
            map(
                _build_cached_counter(broadcast_vocab.value).__getitem__,
                words.vocabulary,
            ),
            np.int64,
        )[words.codes]
        return {
            "n_words": pa.array(np.diff(words.offsets)),
            "n_tokens": pa.array(
                np.diff(lengths_to_offsets(np.maximum(token_counts, 1))[words.offsets])
            ),
            "n_unknown_words": pa.array(
                np.diff(lengths_to_offsets(token_counts == 0)[words.offsets])
            ),
        }

    return with_computed_columns(
        docs, "text", count_batch, "n_words long, n_tokens long, n_unknown_words long"
    )


class LongestMatchAutomaton:
    """A trie with failure links and two roots: one for word-initial tokens and one for continuation tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.marker = vocabulary.marker
        self.children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, token) for token in vocabulary.beginnings if token
        }
        terminal_nodes |= {
            self._insert(_CONTINUATION, token)
            for token in vocabulary.continuations
            if token
        }
        self.failure, self.pops = [_NOWHERE] * len(self.children), [0] * len(
            self.children
        )
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _CONTINUATION, 1
                    continue
                fallback = self.failure[parent]
                pops = self.pops[parent]
                while fallback != _NOWHERE and byte not in self.children[fallback]:
                    fallback, pops = self.failure[fallback], pops + self.pops[fallback]
                if fallback != _NOWHERE:
                    self.failure[node], self.pops[node] = (
                        self.children[fallback][byte],
                        pops,
                    )

    def _insert(self, node: int, token: bytes) -> int:
        for byte in token:
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
            node = self.children[node][byte]
        return node

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, n_tokens = _WORD_START, 0
        for byte in self.marker + word:
            while (child := children[node].get(byte)) is None:
                node, n_tokens = failure[node], n_tokens + pops[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node != _CONTINUATION:
            node, n_tokens = failure[node], n_tokens + pops[node]
            if node == _NOWHERE:
                return 0
        return n_tokens


@lru_cache(maxsize=1)
def _build_cached_counter(vocabulary: tuple) -> BoundedCache:
    return BoundedCache(
        LongestMatchAutomaton(Vocabulary(*vocabulary)).count, WORD_CACHE_BYTES
    )
