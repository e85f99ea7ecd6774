"""Word access shared by the text operators.

A word is a longest run of bytes other than space and the control characters
9 to 13 (tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
BLOCK_BYTES = 1 << 20


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def word_blocks(text: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """All words in order, in lists that cover about ``block_bytes`` each.

    A very long text never has all of its words in memory at once.
    """
    if len(text) <= block_bytes:
        yield text.split()
        return
    start = 0
    while start < len(text):
        end = start + block_bytes
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[start:end].split()
        start = end
