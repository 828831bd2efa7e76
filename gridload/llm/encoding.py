"""Batch-encode texts to token ids using a `tokenizers` file, at a fraction of the cost of encoding each text.

A byte-level tokenizer never merges across the end of a word, so texts are split there, each distinct piece is encoded
once, and the ids are gathered with NumPy. Other tokenizers fall back to encoding whole texts. Either way, the ids
match those from encoding each text directly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cache, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridload.llm.arrays import concat_ranges, start_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger blocks have fewer distinct pieces per byte, but intermediate arrays take about 40 times the block size.
BLOCK_BYTES = 1 << 21

_MAX_CACHED_PIECES = 500_000
# Letters through the Cyrillic block, which are classified identically by all Unicode versions in use.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks. `path` must exist on every executor."""
    return Encoder(path, special_as_text)


class Encoder:
    """A caching batch encoder that adds no special tokens.

    With `special_as_text`, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_at_words = _splits_at_words(self._tokenizer)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        split_offsets = self._cuts(data, text_bounds)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()

        get_cached = self._cache.get
        encoded = [
            get_cached(piece) or self._learn(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        piece_idx = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)[
            concat_ranges(start_offsets(counts)[piece_idx], counts[piece_idx])
        ]
        return (
            ids,
            np.append(0, np.cumsum(counts[piece_idx]))[
                np.searchsorted(split_offsets, text_bounds)
            ],
        )

    def _cuts(self, data: bytes, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words and len(data) > 2:
            prev_pair_masks, next_byte_masks = _build_token_boundary_masks()
            byte_pairs = np.ndarray(len(data) - 2, "<u2", data, strides=(1,))
            is_boundary[2:-1] = (
                prev_pair_masks[byte_pairs]
                & np.frombuffer(data.translate(next_byte_masks), np.uint8)[2:]
            )
            for token in self._added:
                for match in re.finditer(re.escape(token), data):
                    is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._splits_at_words and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    piece.decode("latin-1").translate(_bytes_to_unicode())
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) < 64 and len(self._cache) < _MAX_CACHED_PIECES:
            self._cache[piece] = packed
        return packed


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens cannot affect word or space splits."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer_config.items()
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _PLAIN_WORD.fullmatch(f"{token.content}a") for token in added_tokens
        )
    )


@cache
def _build_token_boundary_masks() -> tuple[np.ndarray, bytes]:
    """Build bitmask lookup tables indexed by the two bytes before a position and by the byte after it.

    If the two masks share a bit, no token spans that position. This holds between a letter and a following ASCII
    non-letter, and where ASCII whitespace begins.
    """
    word_end_bit, space_start_bit = 1, 2
    prev_pair_masks = np.full((256, 256), space_start_bit, np.uint8)
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]
    for characters, bits in ((_LETTERS, word_end_bit | space_start_bit), (spaces, 0)):
        for character in characters:
            prev_pair_masks[tuple(character.encode()[::-1][:2])] = bits
    next_byte_masks = [
        word_end_bit * (not chr(byte).isalpha())
        | space_start_bit * bytes([byte]).isspace()
        for byte in range(128)
    ]
    return prev_pair_masks.ravel(), bytes(next_byte_masks) + bytes(128)


@cache
def _bytes_to_unicode() -> list[int]:
    """Map each byte to its code point in a byte-level vocabulary. Space and non-printable bytes map above 255."""
    spare_code_points = iter(range(256, 512))
    return [
        (
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(spare_code_points)
        )
        for byte in range(256)
    ]
