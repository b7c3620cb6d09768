"""Batch tokenization that returns the same token ids as a direct library call, several times faster.

Texts are split into pieces at boundaries the tokenizer never merges across: before whitespace that follows a
visible character, and between an ASCII letter or digit and ASCII punctuation. Nearly all pieces are repeats,
so they are served from a fixed-size cache and the library encodes only the cache misses.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from crowdtape.llm.arrays import (
    BATCH_BYTES,
    sliding_byte_view,
    slice_by_size,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)

# Pre-tokenizer pattern and normalizers for which splitting is known to be safe, as written in tokenizer files.
SAFE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Non-ASCII whitespace characters, as UTF-8 bytes packed into big-endian integers.
MULTIBYTE_SPACES = np.array(
    [
        int.from_bytes(chr(code).encode())
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ]
)

# Bit flags. Two bytes are split if the end flags of the first share a bit with the start flags of the second.
BEFORE_SPACE, BEFORE_PUNCTUATION = 1, 2

# Latin, Greek and Cyrillic letters are below this code point. None of them composes with a preceding letter.
ALPHABETS_END = 0x530

KEY_BYTES = 23
KEY_MASKS = np.tril(np.full((KEY_BYTES + 2, 24), 0xFF, np.uint8), -1).view(np.uint64)
KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
IDS_PER_SLOT = 4
LIBRARY_CALL_BYTES = 2**12


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _is_split_safe(config: dict) -> bool:
    """Return whether this tokenizer config produces the same ids for a whole text as for its pieces."""
    pre_tokenizers = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in _steps(config["pre_tokenizer"], "pretokenizers")
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": SAFE_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        pre_tokenizers
        in (
            [{**byte_level, "use_regex": True}],
            [regex_split, {**byte_level, "use_regex": False}],
        )
        and all(
            step in SAFE_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


class SplitPointFinder:
    """Finds safe split points in a text. Never splits inside one of the `special_tokens`."""

    def __init__(self, special_tokens: list[str]):
        protected_chars = {
            char
            for token in special_tokens
            for prev, char in pairwise(token)
            if prev.isalnum()
        }
        self._endings = bytearray(256)
        self._openings = bytearray(256)
        for byte in range(0x21, 0x100):
            self._endings[byte] = BEFORE_SPACE | (
                BEFORE_PUNCTUATION if bytes([byte]).isalnum() else 0
            )
        for char in string.whitespace:
            self._openings[ord(char)] = BEFORE_SPACE
        for char in set(string.punctuation) - protected_chars:
            self._openings[ord(char)] = BEFORE_PUNCTUATION

    def find(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the piece offsets for a buffer of concatenated texts."""
        raw = data.tobytes()
        end_flags, start_flags = (
            np.frombuffer(raw.translate(table), np.uint8)
            for table in (self._endings, self._openings)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = end_flags[:-1] & start_flags[1:]
        after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
        prev_bytes = sum(
            data.take(after_multibyte - lag, mode="clip").astype(np.int64)
            << 8 * (lag - 1)
            for lag in (1, 2, 3)
        )
        is_split[
            after_multibyte[
                np.isin(prev_bytes, MULTIBYTE_SPACES)
                | np.isin(prev_bytes & 0xFFFF, MULTIBYTE_SPACES)
            ]
        ] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


class PieceEncoder:
    """Encodes pieces with a split-safe tokenizer, passing plain words directly to the tokenizer's model.

    Normalization and pre-tokenization dominate the library's run time, but for a plain word they reduce to a
    per-character mapping. That mapping is precomputed once from the library.
    """

    def __init__(self, tokenizer, special_tokens: list[str]):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            code: "".join(self._split(chr(code))) for code in range(ALPHABETS_END)
        }
        letters = "".join(
            chr(code)
            for code, mapped in self._spelling.items()
            if chr(code).isalpha() and self._split(f"a{chr(code)}a") == [f"a{mapped}a"]
        )
        match_plain_word = re.compile(f" ?[{letters}]+").fullmatch
        self._is_plain = (
            (lambda piece: False)
            if any(map(match_plain_word, special_tokens))
            else match_plain_word
        )

    def _split(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        tokenize = self._model.tokenize
        char_map = self._spelling
        return [
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if self._is_plain(piece)
                else self._tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece in pieces
        ]


class Encoder:
    """A `tokenizers` (.json) or `sentencepiece` (.model) encoder that neither adds special tokens nor truncates.

    Tokenizers that are not known to be split-safe receive whole texts. The piece cache has 2 ** `slot_bits`
    slots of about 48 bytes each. Lookups compare the full piece, so a hash collision never causes a false hit.
    """

    def __init__(self, path: str, slot_bits: int = 21):
        self._cuts = None
        if path.endswith(".model"):
            self._load_sentencepiece(path)
        else:
            self._load_tokenizers(path)
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._pool = np.empty(IDS_PER_SLOT * len(self._slots) + BATCH_BYTES, np.uint32)
        self._used = 0

    def _load_sentencepiece(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        self.vocabulary_size = processor.vocab_size()
        self._library = lambda texts: processor.encode(texts, num_threads=1)

    def _load_tokenizers(self, path: str) -> None:
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._library = lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        config = json.loads(tokenizer.to_str())
        if _is_split_safe(config):
            special_tokens = [token["content"] for token in config["added_tokens"]]
            self._cuts, self._library = SplitPointFinder(special_tokens), PieceEncoder(
                tokenizer, special_tokens
            )

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text without gathering the token ids."""
        data, piece_offsets, text_piece_offsets = self._cut(texts)
        counts = [
            batch_counts
            for _, batch_counts in self._locate_all(data, piece_offsets, batch_bytes)
        ]
        return segment_sums(
            np.concatenate([np.empty(0, np.int64), *counts]), text_piece_offsets
        )

    def ids(
        self, texts: pa.Array, end_id: int, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text offsets."""
        data, piece_offsets, text_piece_offsets = self._cut(texts)
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for pool_starts, batch_counts in self._locate_all(
            data, piece_offsets, batch_bytes
        ):
            ids.append(self._pool.take(concat_ranges(pool_starts, batch_counts)))
            counts.append(batch_counts)
        lengths = segment_sums(np.concatenate(counts), text_piece_offsets)
        return np.insert(
            np.concatenate(ids), np.cumsum(lengths), end_id
        ), sizes_to_offsets(lengths + 1)

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into pieces. Return the bytes, the piece offsets in bytes and the text offsets in pieces."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = (
            self._cuts.find(data, text_offsets)
            if self._cuts
            else np.unique(text_offsets)
        )
        return data, piece_offsets, np.searchsorted(piece_offsets, text_offsets)

    def _locate_all(
        self, data: np.ndarray, piece_offsets: np.ndarray, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_by_size(np.diff(piece_offsets), batch_bytes):
            offsets = piece_offsets[batch.start : batch.stop + 1]
            yield self._locate(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def _locate(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's offset in the id pool and its token count. Valid only until the next call."""
        if self._used > IDS_PER_SLOT * len(self._slots):
            self._slots[:], self._used = 0, 0
        # A cache key is the piece's zero-padded bytes followed by its length.
        sizes = np.minimum(np.diff(piece_offsets), KEY_BYTES + 1)
        keys = (
            sliding_byte_view(data, "V24")[piece_offsets[:-1]]
            .view(np.uint64)
            .reshape(-1, 3)
        )
        keys &= KEY_MASKS.take(sizes, axis=0)
        keys.view(np.uint8)[:, -1] = sizes
        slot_indices = ((keys @ KEY_MULTIPLIERS) >> self._shift).view(np.int64)
        cached = self._slots.take(slot_indices, axis=0)
        packed_spans = cached[:, 3].astype(np.int64)

        misses = np.flatnonzero(
            (cached[:, 0] != keys[:, 0])
            | (cached[:, 1] != keys[:, 1])
            | (cached[:, 2] != keys[:, 2])
        )
        packed_spans[misses] = self._encode(
            data.tobytes(), piece_offsets[misses], piece_offsets[misses + 1]
        )
        cacheable = misses[sizes[misses] <= KEY_BYTES]
        self._slots[slot_indices[cacheable]] = np.column_stack(
            [keys[cacheable], packed_spans[cacheable].view(np.uint64)]
        )
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def _encode(self, raw: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Encode each distinct piece into the id pool. Return a bit-packed (offset, count) per input piece."""
        piece_to_index: dict[bytes, int] = {}
        inverse = [
            piece_to_index.setdefault(raw[start:stop], len(piece_to_index))
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        texts = [piece.decode(errors="replace") for piece in piece_to_index]
        pool_start, counts = self._used, []
        for batch in slice_by_size(
            np.fromiter(map(len, piece_to_index), np.int64), LIBRARY_CALL_BYTES
        ):
            encoded = self._library(texts[batch])
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            if self._used + len(ids) > len(self._pool):
                self._pool = np.resize(self._pool, self._used + len(ids) + BATCH_BYTES)
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            counts.extend(map(len, encoded))
        return (
            (pool_start + sizes_to_offsets(counts)[:-1]) << 32
            | np.array(counts, np.int64)
        )[inverse]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder, cached per worker. The file must exist at `path` on every executor."""
    return Encoder(path)
