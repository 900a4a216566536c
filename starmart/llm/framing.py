"""Length-delimited records with masked checksums, using TFRecord framing.

A record consists of the 8-byte payload length, the checksum of that length, the payload and the
payload checksum. Integers are little-endian.
"""

import struct

import numpy as np

# The reversed Castagnoli polynomial, and the constant that the format adds to mask a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_HEADER = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")
_BLOCK_BYTES = 128


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def _build_crc_table() -> np.ndarray:
    """Build a lookup table of CRC contributions, indexed by block position and byte value."""
    values, rows = np.arange(256, dtype=np.uint32), []
    for _ in range(_BLOCK_BYTES):
        for _ in range(8):
            values = values >> 1 ^ (values & 1) * np.uint32(_POLYNOMIAL)
        rows.append(values)
    return np.array(rows[::-1])


_CRC_TABLE = _build_crc_table()
_ROW_OFFSETS = np.arange(_BLOCK_BYTES) * 256
_FIRST, _SECOND, _THIRD, _FOURTH, _LAST = _CRC_TABLE[[0, 1, 2, 3, -1]].tolist()


def crc32c(data: bytes) -> int:
    """Compute the CRC-32C checksum. CRC is linear, so NumPy can reduce each block independently."""
    crc = 0xFFFFFFFF
    prefix_len = len(data) % _BLOCK_BYTES
    for byte in data[:prefix_len]:
        crc = crc >> 8 ^ _LAST[crc & 255 ^ byte]
    if len(data) >= _BLOCK_BYTES:
        blocks = np.frombuffer(data, np.uint8, offset=prefix_len).reshape(
            -1, _BLOCK_BYTES
        )
        for block_crc in np.bitwise_xor.reduce(
            _CRC_TABLE.take(blocks + _ROW_OFFSETS), axis=1
        ).tolist():
            carry = (
                _FIRST[crc & 255] ^ _SECOND[crc >> 8 & 255] ^ _THIRD[crc >> 16 & 255]
            )
            crc = block_crc ^ carry ^ _FOURTH[crc >> 24]
    return crc ^ 0xFFFFFFFF


def masked_checksum(data: bytes) -> int:
    """Return the CRC rotated and offset, so it stays robust on data with embedded checksums."""
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length and checksums."""
    header = _HEADER.pack(
        len(payload), masked_checksum(len(payload).to_bytes(8, "little"))
    )
    return header + payload + _CHECKSUM.pack(masked_checksum(payload))


def decode_record(record: bytes) -> bytes:
    """Validate a complete record's length and both checksums, and return its payload."""
    payload = record[_HEADER.size : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise CorruptRecordError("A record does not match its length or its checksums")
    return payload
