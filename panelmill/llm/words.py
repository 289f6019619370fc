"""Vectorized word tokenization and hashing for batches of text, with no Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelmill.llm.arrays import combine_hashes, splitmix64
from panelmill.llm.batches import get_text_buffers

# Regex matching the same words as :meth:`Words.between_spaces`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Non-ASCII whitespace and punctuation: Latin-1 symbols, general punctuation, CJK punctuation.
_MULTIBYTE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_PUNCTUATION_LEAD_BYTES = (0xC2, 0xE2, 0xE3)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated text bytes, with a space after each text.
        offsets: The start offset of each text in ``data``, followed by the total length.
        starts, ends: The byte range of each word in ``data``.
        bounds: Word offsets. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace without normalizing."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Split into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
        return cls._split(pc.ascii_lower(texts), _ALPHANUMERIC)

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Split into lowercase words in any script, dropping ASCII and typographic punctuation."""
        data, _ = get_text_buffers(texts)
        if any((data == lead_byte).any() for lead_byte in _PUNCTUATION_LEAD_BYTES):
            texts = pc.replace_substring_regex(texts, _MULTIBYTE_PUNCTUATION, " ")
        return cls._split(pc.utf8_lower(texts), _ALPHANUMERIC)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        padded, offsets = get_text_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = padded.tobytes()
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window within a single text."""
        text_end = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(width, len(self) + width) <= text_end)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(splitmix64(first_chunk), lengths)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
