"""Split a CSV file into blocks on record boundaries, allowing for newlines in quoted fields.

A block contains the lines that start within a byte range. Whether its first line continues a quoted
field is derived from the preceding blocks: each reports its end quote state for both start states.
"""

import codecs
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

from panelmill.paths import resolve_arrow_path

COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")

_CHUNK_BYTES = 1 << 20
# Matches unquoted text, closed quoted fields, and mid-field quotes, which are treated as literals.
_BALANCED_QUOTES_PATTERN = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)


def open_file(location: str) -> BinaryIO:
    """Open a binary stream, decompressing by file extension. Compressed files are not seekable."""
    file_system, path = resolve_arrow_path(location)
    if path.endswith(COMPRESSED_EXTENSIONS):
        return io.BufferedReader(file_system.open_input_stream(path))
    return io.BufferedReader(file_system.open_input_file(path))


def read_header(file: BinaryIO) -> tuple[bytes, int]:
    """Return the first record (empty if there is none) and its end offset, reading no further."""
    offset = 0
    while line := file.readline():
        header = line if offset else line.removeprefix(codecs.BOM_UTF8)
        offset += len(line)
        if header.rstrip(b"\r\n"):
            remainder = _read_rest_of_record(file, _ends_in_quotes(header, False))
            return header + remainder, offset + len(remainder)
    return b"", offset


def scan_end_quote_states(file: BinaryIO, start: int, end: int) -> list[bool]:
    """Return whether a block ends inside quotes, for an unquoted and a quoted start respectively."""
    end_states, offset = [False, True], _seek_line(file, start)
    while offset < end and (lines := _read_lines(file, end - offset)):
        transitions = {
            state: _ends_in_quotes(lines, state) for state in set(end_states)
        }
        end_states, offset = [transitions[state] for state in end_states], offset + len(
            lines
        )
    return end_states


def read_records(
    file: BinaryIO, start: int, end: int, in_quotes: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield the records that start in a block as ``(offset, chunk)`` pairs of about 1 MB each."""
    offset = _seek_line(file, start) + len(_read_rest_of_record(file, in_quotes))
    while offset < end and (lines := _read_lines(file, end - offset)):
        chunk = lines + _read_rest_of_record(file, _ends_in_quotes(lines, False))
        yield offset, chunk
        offset += len(chunk)


def _seek_line(file: BinaryIO, start: int) -> int:
    """Advance a newly opened file to the first line starting at or after ``start`` (must be > 0)."""
    if file.seekable():
        file.seek(start - 1)
    else:
        file.read(start - 1)
    return start - 1 + len(file.readline())


def _read_lines(file: BinaryIO, size: int) -> bytes:
    """Read the complete lines that start within the next ``min(size, _CHUNK_BYTES)`` bytes."""
    chunk = file.read(min(size, _CHUNK_BYTES))
    return chunk if chunk.endswith(b"\n") else chunk + file.readline()


def _read_rest_of_record(file: BinaryIO, in_quotes: bool) -> bytes:
    lines = []
    while in_quotes and (line := file.readline()):
        lines.append(line)
        in_quotes = _ends_in_quotes(line, True)
    return b"".join(lines)


def _ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in lines:
        return starts_in_quotes
    text = b'"' + lines if starts_in_quotes else lines
    return _BALANCED_QUOTES_PATTERN.match(text).end() < len(text)
