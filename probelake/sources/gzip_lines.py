"""Read complete lines from a gzip stream, up to the first decompression error."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

MISSING = "missing"
TRUNCATED = "truncated"
CORRUPT = "corrupt"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_GZIP_ONLY = 16 + zlib.MAX_WBITS
_FIRST_READ_BYTES = 32 << 10


class CorruptFileError(OSError):
    """Raised when a file cannot be fully read. The arguments are the fault type and the reason."""


def _read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Yield growing chunks, since each read allocates its full size and most files are small."""
    read_size = _FIRST_READ_BYTES
    while chunk := stream.read(min(read_size, chunk_bytes)):
        yield chunk
        read_size += len(chunk)


def _decompress_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Decompress all gzip members in a stream, yielding at most ``chunk_bytes`` at a time."""
    decompressor = None
    compressed = b""
    input_chunks = _read_chunks(stream, chunk_bytes)
    while (compressed := compressed or next(input_chunks, b"")) or decompressor:
        decompressor = decompressor or zlib.decompressobj(_GZIP_ONLY)
        try:
            chunk = decompressor.decompress(compressed, chunk_bytes)
        except zlib.error as error:
            raise CorruptFileError(CORRUPT, str(error)) from error
        if decompressor.eof:
            decompressor, compressed = None, decompressor.unused_data.lstrip(b"\0")
        elif compressed or chunk:
            compressed = decompressor.unconsumed_tail
        else:
            raise CorruptFileError(
                TRUNCATED, "the compressed stream stops before its end"
            )
        yield chunk


def read_line_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield batches of lines without line endings. Errors are raised after prior complete lines."""
    remainder, bom = b"", _BYTE_ORDER_MARK
    for chunk in _decompress_chunks(stream, chunk_bytes):
        *lines, remainder = (remainder + chunk).split(b"\n")
        if lines:
            lines[0], bom = lines[0].removeprefix(bom), b""
            yield [line.removesuffix(b"\r") for line in lines]
    if remainder := remainder.removeprefix(bom):
        yield [remainder.removesuffix(b"\r")]
