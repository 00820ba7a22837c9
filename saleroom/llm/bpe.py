"""Linear-time byte-pair encoding with backtracking, and decoding through an offset table.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is *compatible*: encoding
the pair's text alone yields the same pair (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
Merges therefore need not be replayed. The encoder takes the longest token that an Aho-Corasick automaton matches at
the current position, tries shorter ones until one is compatible with the previous token, and backtracks if none
is. Each prefix of a word has exactly one encoding, so no position is visited twice.

Vocabularies are byte-level BPE files from the `tokenizers` library, used here only to normalize and pre-tokenize.
Token ids are packed as little-endian unsigned 32-bit integers in one binary value per document.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Hashable, Iterator, Sequence
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from saleroom.llm.workers import (
    chunk_text,
    cache_per_worker,
    iter_batches,
    iter_utf8_bytes,
)

ID_BYTES = 4
# Words are matched as strings of one character per byte. This offset is added to the last byte to mark the word end.
WORD_END_SHIFT = 0x100
MEMO_ENTRIES = 300_000
BATCH_BYTES = 1 << 20
BATCH_ROWS = 4096
# Bytes that map to themselves in the byte-level alphabet. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)).difference(PRINTABLE_BYTES)), start=0x100)
)
# Byte-level pre-tokenization pattern, used when the tokenizer file does not specify one.
DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin script, dashes and quotes. None are combining characters, and all regex engines and
# Unicode versions agree on which of them are letters, digits and whitespace.
LATIN_CHARS = frozenset(map(chr, (*range(0x250), *range(0x2010, 0x2028))))
# Normalizers that map each Latin character independently, and the one that only collapses whitespace.
PER_CHAR_NORMALIZERS = ("NFC", "Lowercase")
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
UNSUPPORTED_SETTINGS = (
    *("dropout", "ignore_merges", "continuing_subword_prefix"),
    *("add_prefix_space", "single_word", "lstrip", "rstrip"),
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carried` columns and `token_ids` for each row, and optionally the round-tripped `decoded` text.

    Texts are encoded in full, with no tokens added, truncation or padding; special tokens in a text map to their ids.
    Null and empty texts yield no tokens. Duplicate rows and null ids pass through. No shuffle is needed.
    Equal-rank merges apply leftmost first. Other columns are ignored regardless of name. Empty input yields no rows.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, tokenizer_json)
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, tokenizer_json)

    def encode_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        encoded = [get_encoder().encode(text) for text in texts]
        decoded = {"decoded": get_decoder().decode_all(encoded)} if with_decoded else {}
        return {"token_ids": pa.array(encoded, pa.binary()), **decoded}

    added_schema = (
        "token_ids binary, decoded string" if with_decoded else "token_ids binary"
    )
    return _map_in_batches(docs.select(*carried, "text"), encode_batch, added_schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the text `decoded` from `token_ids`, including special tokens. Null ids yield empty text."""
    get_decoder = cache_per_worker(
        encoded.sparkSession, Decoder, read_tokenizer_json(tokenizer_path)
    )
    rows = encoded.select("doc_id", "token_ids")
    return _map_in_batches(
        rows, lambda ids: {"decoded": get_decoder().decode_all(ids)}, "decoded string"
    )


def read_tokenizer_json(tokenizer_path: str) -> str:
    """Return the JSON text of a local tokenizer file. Raise ValueError if the encoder does not support its settings."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    steps = _get_pre_tokenizers(config)
    sections = (config["model"], *_get_pre_tokenizers(config), *config["added_tokens"])
    is_byte_level = [step["type"] for step in steps] in (
        ["ByteLevel"],
        ["Split", "ByteLevel"],
    )
    if config["model"]["type"] != "BPE" or not is_byte_level:
        raise ValueError(f"{tokenizer_path} is no byte-level BPE vocabulary")
    if unsupported := [
        name
        for name in UNSUPPORTED_SETTINGS
        if any(section.get(name) for section in sections)
    ]:
        raise ValueError(
            f"{tokenizer_path} uses {', '.join(unsupported)}, which is not supported"
        )
    return tokenizer_json


def _get_pre_tokenizers(config: dict) -> list[dict]:
    return (
        config["pre_tokenizer"].get("pretokenizers", [config["pre_tokenizer"]])
        if config["pre_tokenizer"]
        else []
    )


def _get_normalizers(config: dict) -> list[dict]:
    return (
        config["normalizer"].get("normalizers", [config["normalizer"]])
        if config["normalizer"]
        else []
    )


def _map_in_batches(
    rows: DataFrame,
    convert: Callable[[list[bytes]], dict[str, pa.Array]],
    added_schema: str,
) -> DataFrame:
    """Replace the last column with the output of `convert`, in small batches since that is several times larger."""
    *passthrough_fields, input_field = rows.schema

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for values in iter_batches(
                iter_utf8_bytes(batch[input_field.name]), BATCH_BYTES, BATCH_ROWS
            ):
                passthrough = {
                    field.name: batch[field.name].slice(offset, len(values))
                    for field in passthrough_fields
                }
                yield pa.record_batch(passthrough | convert(values))
                offset += len(values)

    return rows.mapInArrow(
        convert_batches,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


class BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordEncoder:
    """BPE encoder for single words. Internally, tokens are identified by their rank in merge order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str] | str],
        end_of_word_suffix: str,
    ):
        self._marks_ends = bool(end_of_word_suffix)
        tokens = [
            token
            for token in vocabulary
            if len(token.removesuffix(end_of_word_suffix)) == 1
        ]
        symbols = [token.translate(NON_PRINTABLE_BYTES) for token in tokens]
        patterns = [
            symbol if len(symbol) == 1 else _mark_word_end(symbol[0])
            for symbol in symbols
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._is_compatible(pair):
                ranks[left + right] = self._merged[pair] = len(tokens)
                self._parts[len(tokens)] = pair
                tokens.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, rank)
        self._automaton.make_automaton()
        self._lengths = [len(pattern) for pattern in patterns]
        self._next_shorter = [
            self._longest_proper_prefix(pattern) for pattern in patterns
        ]
        self._packed_ids = [struct.pack("<I", vocabulary[token]) for token in tokens]
        self._compatible = BoundedCache(
            lambda pair_key: self._is_compatible(divmod(pair_key, len(self._lengths)))
        )

    def encode(self, word: str) -> bytes:
        """Encode a non-empty word as packed token ids."""
        word = word.encode().decode("latin-1")
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_match_at = [0] * len(word)
        for end_index, token in self._automaton.iter(
            _mark_word_end(word) if self._marks_ends else word
        ):
            longest_match_at[end_index + 1 - lengths[token]] = token

        tokens, position, vocab_size = [], 0, len(lengths)
        while position < len(word):
            token = longest_match_at[position]
            while tokens and not compatible[tokens[-1] * vocab_size + token]:
                while next_shorter[token] is None:
                    token = tokens.pop()
                    position -= lengths[token]
                token = next_shorter[token]
            tokens.append(token)
            position += lengths[token]
        return b"".join([self._packed_ids[token] for token in tokens])

    def _is_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary would apply earlier."""
        left, right = pair
        if pair in self._merged:
            return False
        while (max_rank := max(left, right)) in self._parts:
            # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie only against the right token.
            if left > right:
                left, rank_limit = self._parts[left][1], max_rank
            else:
                right = self._parts[right][0]
                rank_limit = max_rank + 1
            if self._merged.get((left, right), rank_limit) < rank_limit:
                return False
        return True

    def _longest_proper_prefix(self, pattern: str) -> int | None:
        prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
        return next(
            (
                self._automaton.get(prefix)
                for prefix in prefixes
                if prefix in self._automaton
            ),
            None,
        )


class Encoder:
    """BPE encoder for whole texts that caches the encoding of each distinct word.

    Latin text takes a fast path: a translation table normalizes it and one regex pass splits it into words. Other text
    needs the tokenizer's own slower normalizer and pre-tokenizer, with the Unicode tables they expect. It is first
    split at spaces, which no word spans, so that each distinct piece is processed only once.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        steps = _get_normalizers(config)
        is_per_char = all(
            step["type"] in PER_CHAR_NORMALIZERS
            or (end_of_word_suffix and step == WHITESPACE_NORMALIZER)
            for step in steps
        )
        normal_forms = (
            {char: self._normalise(char) for char in LATIN_CHARS} if is_per_char else {}
        )
        latin_forms = {
            char: form for char, form in normal_forms.items() if form in LATIN_CHARS
        }
        self._normal_forms = str.maketrans(
            "".join(latin_forms), "".join(latin_forms.values())
        )
        self._is_latin = re.compile(
            f"[{re.escape(''.join(latin_forms))}]*+" if latin_forms else ""
        ).fullmatch
        pattern = next(
            (step["pattern"]["Regex"] for step in _get_pre_tokenizers(config)[:-1]),
            DEFAULT_WORD_PATTERN,
        )
        self._find_words = regex.compile(pattern).findall
        # Vocabularies with an end-of-word suffix drop whitespace. In the others, a space belongs to the next word.
        self._cut_pieces = (
            bytes.split if end_of_word_suffix else re.compile(rb"(?<=[!-~])(?= )").split
        )
        self._special = {
            token["content"]: struct.pack("<I", token["id"])
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._words = BoundedCache(
            WordEncoder(model["vocab"], model["merges"], end_of_word_suffix).encode
        )
        self._pieces = BoundedCache(self._encode_piece)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return b"".join(map(self._encode_chunk, chunk_text(text)))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if self._is_latin(chunk.decode(errors="replace")):
            return self._encode_piece(chunk)
        return b"".join(map(self._pieces.__getitem__, self._cut_pieces(chunk)))

    def _encode_piece(self, piece: bytes) -> bytes:
        encoded = []
        for part in self._cut_special(piece.decode(errors="replace")):
            if part in self._special:
                encoded.append(self._special[part])
            else:
                encoded += map(self._words.__getitem__, self._normal_words(part))
        return b"".join(encoded)

    def _normal_words(self, text: str) -> list[str]:
        if self._is_latin(text):
            return self._find_words(text.translate(self._normal_forms))
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._pre_tokenize(self._normalise(text))
        ]


class Decoder:
    """BPE decoder that gathers each token's bytes from a single buffer, using an offset table indexed by id.

    If the tokenizer file specifies no decoder, the raw token strings are joined with spaces.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        token_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._separator = b"" if config["decoder"] else b" "
        token_bytes = [b""] * (max(token_to_id.values()) + 1)
        for name, token_id in token_to_id.items():
            token_bytes[token_id] = (
                _token_to_bytes(name) if config["decoder"] else name.encode()
            ) + self._separator
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        self._table = pa.Array.from_buffers(
            pa.large_binary(), len(token_bytes), buffers
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token ids to text, replacing invalid UTF-8 with U+FFFD."""
        gathered = self._table.take(np.frombuffer(packed_ids, "<u4")).buffers()[2]
        return (
            gathered.to_pybytes().removesuffix(self._separator).decode(errors="replace")
        )

    def decode_all(self, encoded: list[bytes]) -> pa.Array:
        """Decode the packed token ids of multiple documents into a string array."""
        return pa.array(map(self.decode, encoded), pa.string())


def _token_to_bytes(name: str) -> bytes:
    return name.translate(NON_PRINTABLE_BYTES).encode("latin-1")


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)
