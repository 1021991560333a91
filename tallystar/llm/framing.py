"""Binary format of a token record. All integers are little-endian.

======== ==========================================
8 bytes  payload length
4 bytes  masked CRC-32 of the length field
payload  1 byte for the id width (2 or 4), then the unsigned token ids
4 bytes  masked CRC-32 of the payload
======== ==========================================

The length has its own checksum, so a reader never uses a corrupt length. Checksums are masked
(rotated and offset) because a plain CRC is weak on data that itself contains CRCs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_BYTES = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_record(token_ids: np.ndarray) -> bytes:
    """Encode token ids as a record, using the smallest id width that fits them."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = bytes([width]) + token_ids.astype(f"<u{width}").tobytes()
    length_bytes = _LENGTH_STRUCT.pack(len(payload))
    return b"".join(
        (
            length_bytes,
            _masked_checksum(length_bytes),
            payload,
            _masked_checksum(payload),
        )
    )


def decode_records(data: bytes) -> Iterator[np.ndarray]:
    """Yield the token ids of each record in ``data``. All records must be complete and valid."""
    view, offset = memoryview(data), 0
    while offset < len(view):
        (length,) = _LENGTH_STRUCT.unpack(
            _read_verified(view, offset, _LENGTH_STRUCT.size)
        )
        payload = _read_verified(view, offset + _HEADER_BYTES, length)
        yield np.frombuffer(payload[1:], f"<u{payload[0]}")
        offset += _HEADER_BYTES + length + _CHECKSUM_STRUCT.size


def _read_verified(view: memoryview, start: int, size: int) -> memoryview:
    end = start + size
    if view[end : end + _CHECKSUM_STRUCT.size] != _masked_checksum(view[start:end]):
        raise CorruptRecordError(
            f"the {size} bytes at {start} are damaged or incomplete"
        )
    return view[start:end]


def _masked_checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)
