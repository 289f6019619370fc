"""Count byte-level BPE tokens without materializing them.

Each word's symbols are stored in a linked list, with a heap of mergeable adjacent pairs. The
lowest-ranked pair is merged until none remain; the token count is the bytes minus the merges.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from panelmill.llm.arrays import lengths_to_offsets
from panelmill.llm.batches import (
    map_text,
    broadcast_with_code,
    get_text_buffers,
    sanitize_text,
)
from panelmill.paths import SharedPath

MAX_VOCABULARY_BYTES = 128 << 20
MAX_REMEMBERED_PIECES = 600_000

_LONGEST_REMEMBERED_PIECE = 48
_SLICE_BYTES = 4 << 20
_MERGED_AWAY = -1

# Bytes that map to themselves in a byte-level vocabulary. The rest are remapped starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    docs: DataFrame, vocabulary_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full text, without a shuffle.

    BOS and EOS tokens are not added, and a special token within a text counts as one token. Both
    counts are 0 for null or empty text. Rows are processed independently, so duplicates are kept
    and other columns may be null. Existing ``n_bytes`` and ``n_tokens`` columns are replaced.

    Args:
        vocabulary_file: Any Spark-readable path to a byte-level BPE ``.json`` file in the
            ``tokenizers`` format. The file must not exceed ``MAX_VOCABULARY_BYTES``.
    """
    file = SharedPath(docs.sparkSession, vocabulary_file)
    if file.size() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
    counter = broadcast_with_code(
        docs.sparkSession, TokenCounter(json.loads(file.read_text()))
    )
    n_tokens = map_text(
        text, lambda texts: counter.value.count(texts), "long", _SLICE_BYTES
    )
    n_bytes = F.octet_length(sanitize_text(text)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class TokenCounter:
    """Counts tokens using a vocabulary's merge ranks and a bounded cache of per-piece counts."""

    def __init__(self, tokenizer: dict):
        _validate_byte_level_tokenizer(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        remapped = {byte: 256 + i for i, byte in enumerate(unprintable)}
        self._byte_symbols = [
            vocab[chr(remapped.get(byte, byte))] for byte in range(256)
        ]
        # _ranks[left][right] is a pair's merge rank. The extra last entry is for _MERGED_AWAY (-1).
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged: list[int] = []
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, reusing cached counts for repeated pieces."""
        pieces, bounds = _split_before_spaces(texts)
        encoded = pieces.dictionary_encode()
        get_cached = self._known.get
        counts = [
            get_cached(piece) or self._learn(piece)
            for piece in encoded.dictionary.to_pylist()
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[encoded.indices.to_numpy()]
        )
        return pa.array(np.diff(cumulative_counts[bounds]))

    def _learn(self, piece: str) -> int:
        if piece.removeprefix(" ").isalpha() and not self._special.search(piece):
            return self._count_word(piece)
        parts = self._special.split(piece)
        count = len(parts) - 1
        for part in parts:
            for _, (start, end) in self._splitter.pre_tokenize_str(part):
                count += self._known.get(part[start:end]) or self._count_word(
                    part[start:end]
                )
        return self._remember(piece, count)

    def _count_word(self, word: str) -> int:
        data = word.encode()
        return self._remember(word, len(data) - self._count_merges(data))

    def _remember(self, piece: str, count: int) -> int:
        if len(self._known) >= MAX_REMEMBERED_PIECES:
            self._known.clear()
        if len(piece) <= _LONGEST_REMEMBERED_PIECE:
            self._known[piece] = count
        return count

    def _count_merges(self, word: bytes) -> int:
        """Count merges applied by rank, leftmost first. Heap entries are ``rank * size + pos``."""
        ranks, size = self._ranks, len(word)
        symbols = [self._byte_symbols[byte] for byte in word]
        # One sentinel covers both ends: it follows the last symbol and, at -1, precedes the first.
        symbols.append(_MERGED_AWAY)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            successor = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[successor]) != rank:
                continue
            n_merges += 1
            symbol = symbols[pos] = self._merged[rank]
            symbols[successor] = _MERGED_AWAY
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, rank * size + pos)
        return n_merges


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries and return the pieces and each text's piece offsets.

    Splits before every space that follows a visible ASCII character or one in U+00C0 to U+07FF.
    None of these is whitespace, so both sides tokenize the same as they would in the full text.
    """
    data, offsets = get_text_buffers(texts)
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _validate_byte_level_tokenizer(tokenizer: dict) -> None:
    """Raise ``ValueError`` for settings that would make the counts differ from the tokenizer's."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    valid_model = model.get("type") == "BPE" and not any(
        model.get(name) for name in unsupported_options
    )
    valid_pre_tokenizer = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    valid_special_tokens = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in tokenizer["added_tokens"]
    )
    if tokenizer.get("normalizer") or not (
        valid_model and valid_pre_tokenizer and valid_special_tokens
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or added spaces is supported"
        )
