"""Binary framing for one token sequence in a record file. All numbers are little-endian.

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload uint8 bytes per token id (2 or 4), uint8 has-doc_id flag, int64 doc_id, token ids
    uint32  masked CRC-32 of the payload

The length has its own checksum so that readers can detect corruption before using it.
"""

import struct
import zlib
from typing import BinaryIO, NamedTuple

import numpy as np

_HEADER_FORMAT = "<B?q"
_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
# Standard offset for CRC masking.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, missing, or fails checksum validation."""


class Record(NamedTuple):
    """A document's token ids."""

    doc_id: int | None
    ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset to stay reliable for data with embedded checksums."""
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def serialize_record(doc_id: int | None, packed_ids: bytes, bytes_per_id: int) -> bytes:
    """Serialize one record to its on-disk format."""
    payload = (
        struct.pack(_HEADER_FORMAT, bytes_per_id, doc_id is not None, doc_id or 0)
        + packed_ids
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def _read_checked(stream: BinaryIO, size: int, field: str) -> bytes:
    data = stream.read(size)
    if len(data) < size or stream.read(_CHECKSUM_BYTES) != masked_checksum(data):
        raise CorruptRecordError(
            f"a record's {field} is cut off or does not match its checksum"
        )
    return data


def read_record(stream: BinaryIO) -> Record:
    """Read and verify the record at the current stream position."""
    length = int.from_bytes(_read_checked(stream, _LENGTH_BYTES, "length"), "little")
    payload = _read_checked(stream, length, "payload")
    bytes_per_id, has_doc_id, doc_id = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return Record(doc_id if has_doc_id else None, token_ids)
