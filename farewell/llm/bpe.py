"""Linear-time backtracking byte-pair encoding (BPE), with decoding through an offset table.

A token sequence matches standard BPE output if and only if every adjacent pair is *compatible*: running BPE on the
pair's bytes alone yields the same two tokens. The encoder therefore never applies merges. At each position it takes
the longest match from an Aho-Corasick automaton, tries shorter prefixes until one is compatible with the previous
token, and backtracks if none is. Only one valid sequence can reach a given position, so no position is tried twice.
"""

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from farewell.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    to_string_array,
    with_computed_columns,
)

# Per-worker cache size limits for encoded pieces and token pair compatibility checks.
PIECE_CACHE_BYTES = 56 << 20
PAIR_CACHE_BYTES = 24 << 20

# Default byte-level pre-tokenizer pattern, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files map printable Latin-1 bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each full text into ``token_ids``. If ``decode`` is set, also add ``decoded`` in the same pass.

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json`` on the driver. Special tokens are recognized in the text
    but never inserted. A null or empty text produces no tokens. Rows are encoded independently, including duplicates.
    Existing columns with the output names are replaced.
    """
    definition = _broadcast_definition(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        tokenizer = _load_tokenizer(definition.value)
        ids = tokenizer.encode(texts)
        return {"token_ids": ids} | (
            {"decoded": tokenizer.decode(ids)} if decode else {}
        )

    return with_computed_columns(
        docs,
        "text",
        encode_batch,
        "token_ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_tokens(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null lists count as empty; null and unknown ids are skipped."""
    definition = _broadcast_definition(encoded_df, tokenizer_path)

    def decode_batch(ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": _load_tokenizer(definition.value).decode(ids)}

    return with_computed_columns(
        encoded_df, "token_ids", decode_batch, "decoded string"
    )


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


class BacktrackingEncoder:
    """BPE encoder for a single pre-tokenized piece, such as a word.

    Tokens are represented as strings with one symbol per byte. If the vocabulary has an end-of-word suffix, a word's
    last byte is offset by 256 to make it a distinct symbol.
    """

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word_suffix: str,
    ):
        self.word_end = end_of_word_suffix
        self.size = max(vocabulary.values()) + 1
        # Each token's merge rank and the pair it was merged from. Single-byte base tokens have rank -1.
        self.rank, self.parts = [-1] * self.size, [(-1, -1)] * self.size
        self.merge_ranks: dict[int, int] = {}
        token_symbols = {}
        for character in map(chr, [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES]):
            token_symbols[vocabulary[character + end_of_word_suffix]] = chr(
                token_bytes(character)[0] + 256
            )
            token_symbols[vocabulary[character]] = chr(token_bytes(character)[0])
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            # Skip unreachable merges, whose two parts can never be adjacent.
            if (
                left in token_symbols
                and right in token_symbols
                and self._is_compatible(left * self.size + right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self.rank[token], self.parts[token] = rank, (left, right)
                self.merge_ranks[left * self.size + right] = rank

        self.automaton = ahocorasick.Automaton()
        self.length, self.shorter = [0] * self.size, [-1] * self.size
        for token, symbols in sorted(
            token_symbols.items(), key=lambda item: len(item[1])
        ):
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            self.shorter[token] = next(
                (self.automaton.get(p)[0] for p in prefixes if p in self.automaton), -1
            )
            self.length[token] = len(symbols)
            self.automaton.add_word(symbols, (token, len(symbols) - 1))
        self.automaton.make_automaton()
        # Pair compatibility is computed lazily and cached.
        self.compatible = BoundedCache(self._is_compatible, PAIR_CACHE_BYTES)

    def _is_compatible(self, pair_key: int) -> bool:
        """Undo the merges at the token boundary in reverse order, checking that no merge across it takes priority."""
        (left, right), rank_limit = divmod(pair_key, self.size), float("inf")
        while self.merge_ranks.get(left * self.size + right, rank_limit) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins the tie.
                rank_limit = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        symbols = piece.encode().decode("latin-1")
        if self.word_end and symbols:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        # Longest token starting at each position, set to None once the search backtracks from that position.
        longest_match: list[int | None] = [0] * (len(symbols) + 1)
        for end_index, (token, offset) in self.automaton.iter(symbols):
            longest_match[end_index - offset] = token

        length = self.length
        next_prefix = self.shorter
        compatible = self.compatible
        vocab_size = self.size
        tokens, position, token = [], 0, longest_match[0]
        while position < len(symbols):
            end = position + length[token]
            if longest_match[end] is not None and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while next_prefix[token] < 0:
                longest_match[position] = None
                token = tokens.pop()
                position -= length[token]
            token = next_prefix[token]
        return tokens


class Tokenizer:
    """A byte-level BPE tokenizer, from the contents of its ``tokenizer.json``. Other kinds raise ``ValueError``."""

    def __init__(self, definition: dict):
        _validate_definition(definition)
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self.pieces = BoundedCache(
            lambda piece: array("i", encoder.encode(piece)).tobytes(), PIECE_CACHE_BYTES
        )
        self.normalizers = [
            _build_normalizer(step)
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
        ]
        self.pattern = _build_pretokenizer_pattern(definition)
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        alternation = "|".join(
            map(regex.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = regex.compile(f"({alternation or '(?!)'})")

        # If no decoder is configured, vocabulary entries are emitted verbatim, separated by spaces.
        self.separator = b"" if definition["decoder"] else b" "
        to_bytes = token_bytes if definition["decoder"] else str.encode
        entries = {
            token_id: to_bytes(token) + self.separator
            for token, token_id in model["vocab"].items()
        }
        entries |= {
            token_id: token.encode() + self.separator
            for token, token_id in self.added.items()
        }
        ordered_entries = [
            entries.get(token_id, b"") for token_id in range(max(entries) + 2)
        ]
        self.spellings = np.frombuffer(b"".join(ordered_entries), np.uint8)
        self.offsets = lengths_to_offsets([len(entry) for entry in ordered_entries])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        rows = [self._encode_text(text) for text in to_string_array(texts)]
        offsets = lengths_to_offsets([len(row) // 4 for row in rows]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(rows), np.int32)
        )

    def _encode_text(self, text: str) -> bytes:
        packed_ids: list[bytes] = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                packed_ids.append(array("i", [self.added[part]]).tobytes())
                continue
            for normalize in self.normalizers:
                part = normalize(part)
            packed_ids.extend(
                map(
                    self.pieces.__getitem__,
                    self.pattern.findall(part, concurrent=False),
                )
            )
        return b"".join(packed_ids)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode a batch with one vectorized gather: token ``t`` maps to ``spellings[offsets[t]:offsets[t + 1]]``."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.offsets) - 2
        ids = np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        output_offsets = lengths_to_offsets(lengths)
        byte_indices = (starts - output_offsets[:-1]).astype(np.int32).repeat(lengths)
        byte_indices += np.arange(len(byte_indices), dtype=np.int32)
        buffer = self.spellings[byte_indices].tobytes()
        row_offsets = output_offsets[
            lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        ]
        texts = (
            buffer[start:end].removesuffix(self.separator)
            for start, end in zip(row_offsets, row_offsets[1:])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _broadcast_definition(df: DataFrame, path: str):
    """Broadcast the tokenizer definition (a fixed size of a few megabytes), validating it first to fail fast."""
    definition = Path(path).read_text(encoding="utf-8")
    _validate_definition(json.loads(definition))
    return df.sparkSession.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(json.loads(definition))


def _validate_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and definition["normalizer"] else []
        )
    if model["type"] != "BPE" or decoder["type"] != "ByteLevel" or unsupported:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: {model['type']}, {decoder['type']}, {unsupported}"
        )
    _build_pretokenizer_pattern(definition)
    for step in _get_stage_steps(definition["normalizer"], "normalizers"):
        _build_normalizer(step)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercase per character: str.lower() alone would convert a word-final sigma to its final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"String": old}, "content": new}:
            return lambda text: text.replace(old, new)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": new}:
            return partial(
                regex.compile(pattern).sub, new.replace("\\", r"\\"), concurrent=False
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _build_pretokenizer_pattern(definition: dict) -> regex.Pattern:
    match _get_stage_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise ValueError(f"unsupported pre-tokenizer: {definition['pre_tokenizer']}")
