"""Streaming reader for uncompressed or gzipped archives that skips only the records affected by corruption."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum size of a single value in a Spark row.
MAX_BLOCK_BYTES = (1 << 31) - 1
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_PADDING = re.compile(rb"\0*")
_CHUNK_BYTES = 1 << 14
_CORRUPT_MEMBER = object()


class ArchiveReader:
    """An archive's lines and blocks, unpacked as they are asked for. None of them spans broken compression.

    Attributes:
        offset: The number of unpacked bytes that have been passed.
        breaks: The offsets at which broken compression was skipped.
    """

    def __init__(self, content: memoryview) -> None:
        self.offset, self.breaks = 0, set()
        self._pieces = (
            _iter_decompressed_chunks(content)
            if _GZIP_MAGIC.match(content)
            else _iter_chunks(content)
        )
        self._ahead, self._at_break = bytearray(), False

    def line(self) -> bytes:
        """Read the next line, including its line break. Return empty bytes at EOF."""
        scanned_bytes = 0
        while (end := self._ahead.find(b"\n", scanned_bytes)) < 0:
            scanned_bytes = len(self._ahead)
            if self._at_break:
                self._take(scanned_bytes)
                self.breaks.add(self.offset)
                self._at_break, scanned_bytes = False, 0
            elif not self._look_further() and not self._at_break:
                return self._take(scanned_bytes)
        return self._take(end + 1)

    def block(self, length: int, closed: bool = True) -> bytes | None:
        """Read the next ``length`` bytes, or return None without consuming any input if the length is invalid.

        If ``closed`` is true, the block must be followed by a line break or EOF.
        """
        if length > MAX_BLOCK_BYTES:
            return None
        while len(self._ahead) <= length and self._look_further():
            pass
        if len(self._ahead) > length:
            is_valid_length = not closed or self._ahead[length] in b"\r\n"
        else:
            is_valid_length = len(self._ahead) == length and not (
                closed and self._at_break
            )
        return self._take(length) if is_valid_length else None

    def _look_further(self) -> bool:
        chunk = _CORRUPT_MEMBER if self._at_break else next(self._pieces, None)
        self._at_break = chunk is _CORRUPT_MEMBER
        if chunk is None or self._at_break:
            return False
        self._ahead += chunk
        return True

    def _take(self, length: int) -> bytes:
        data = bytes(memoryview(self._ahead)[:length])
        del self._ahead[:length]
        self.offset += length
        return data


def _iter_chunks(content: memoryview) -> Iterator[memoryview]:
    return (
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    )


def _iter_decompressed_chunks(content: memoryview) -> Iterator[object]:
    """Decompress each gzip member in chunks. On corruption, yield ``_CORRUPT_MEMBER`` and scan for the next member."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        end = start
        pending_chunk = b""
        try:
            for compressed in _iter_chunks(content[start:]):
                # Buffer the last chunk until the member's checksum has been verified.
                if chunk := decompressor.decompress(compressed):
                    yield pending_chunk
                    pending_chunk = chunk
                end += len(compressed) - len(decompressor.unused_data)
                if decompressor.eof:
                    break
        except zlib.error:
            pending_chunk = b""
        yield pending_chunk
        if decompressor.eof:
            start = _PADDING.match(content, end).end()
        else:
            yield _CORRUPT_MEMBER
            next_header = _GZIP_MAGIC.search(content, start + 1)
            start = next_header.start() if next_header else len(content)
