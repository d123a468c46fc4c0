"""Parse CSV files into records and fields.

Spark's CSV reader is unsuitable here: it applies one schema to all files, whereas each export has its own header, and
it cannot distinguish a missing field from an empty one.
"""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# A field is either quoted, with embedded quotes doubled, or extends to the next comma or line ending. Possessive
# quantifiers prevent backtracking, so fields of any length match in linear time.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSING_QUOTE_PATTERN = r'"(?![^,\r\n]|\r(?!\n))'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN})?+{_UNQUOTED_CONTENT_PATTERN}'
# Like _FIELD_PATTERN, but the closing quote or the bytes after it may be beyond the end of the current buffer.
_PARTIAL_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:{_CLOSING_QUOTE_PATTERN}|"?\r?\Z))?+{_UNQUOTED_CONTENT_PATTERN}'
_RECORD, _RECORD_SO_FAR = (
    re.compile(rf"({pattern}(?:,{pattern})*+)(\r?\n)?".encode())
    for pattern in (_FIELD_PATTERN, _PARTIAL_FIELD_PATTERN)
)

READ_BYTES = 4 * 2**20
MAX_RECORD_BYTES = 128 * 2**20
_SCAN_BYTES = 4096


class OversizedRecord(NamedTuple):
    """The byte offset and size of a record that is too large to load into memory."""

    start: int
    size: int


def split_records(
    file: BinaryIO, read_bytes: int = READ_BYTES, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[bytes | OversizedRecord]:
    """Yield the records of a seekable file of any size, skipping the byte-order mark and empty lines.

    A quote that is not closed at the end of a field is treated as a literal character. Record boundaries do not depend
    on ``read_bytes`` or ``max_bytes``: a record larger than ``max_bytes`` is scanned to its end and yielded as an
    :class:`OversizedRecord`.
    """
    read_bytes = min(read_bytes, max_bytes)
    start = (
        len(codecs.BOM_UTF8)
        if _read_range(file, 0, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        else 0
    )
    while buffer := _read_range(file, start, read_bytes):
        is_eof, pos = len(buffer) < read_bytes, 0
        while pos < len(buffer):
            match = (_RECORD if is_eof else _RECORD_SO_FAR).match(buffer, pos)
            if not (is_eof or match[2]):
                break
            if match[1]:
                yield match[1]
            pos = match.end()
        if pos == 0:
            size = _find_record_end(file, start) - start
            if size:
                yield (
                    _read_range(file, start, size)
                    if size <= max_bytes
                    else OversizedRecord(start, size)
                )
            pos = size or 1
        start += pos


def _find_record_end(file: BinaryIO, at: int) -> int:
    """Return the end offset of a record that exceeds the read buffer, without holding the record in memory."""
    while True:
        if _read_range(file, at, 1) == b'"':
            quote_offset = _find_match_end(file, at + 1, _QUOTED_CONTENT_PATTERN)
            if re.match(
                _CLOSING_QUOTE_PATTERN.encode(), _read_range(file, quote_offset, 3)
            ):
                at = quote_offset + 1
        at = _find_match_end(file, at, _UNQUOTED_CONTENT_PATTERN)
        if _read_range(file, at, 1) != b",":
            return at
        at += 1


def _find_match_end(file: BinaryIO, at: int, run: str) -> int:
    while True:
        buffer = _read_range(file, at, _SCAN_BYTES)
        # Defer a trailing carriage return to the next read, since it may be the start of a CRLF.
        length = re.match(run.encode(), buffer.removesuffix(b"\r") or buffer).end()
        if not length:
            return at
        at += length


def _read_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), F.length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"') & cell.endswith('"'), unquoted)
        .otherwise(cell)
    )
