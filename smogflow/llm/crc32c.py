"""CRC-32C of byte strings, worked out for many bytes at a time.

The checksum is linear, so each byte of a block adds its own table entry, and
blocks are joined by shifting the left one past the right one.
"""

from __future__ import annotations

import functools

import numpy as np

_POLYNOMIAL, _BLOCK = 0x82F63B78, 1024
_PLACES = np.arange(0, _BLOCK * 256, 256)


def _table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ _POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


_BYTE = _table()


def _past_zero(x: np.ndarray) -> np.ndarray:
    """Registers ``x`` after one more zero byte."""
    return _BYTE[x & 0xFF] ^ x >> 8


@functools.cache
def _by_place() -> np.ndarray:
    """What a byte at each place of a block adds to the block's register."""
    places = [_BYTE]
    while len(places) < _BLOCK:
        places.append(_past_zero(places[-1]))
    return np.concatenate(places[::-1])


@functools.cache
def _shift() -> list[list[int]]:
    """For each byte of a register, its part of the register a block of zero bytes later."""
    parts = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_BLOCK):
        parts = _past_zero(parts)
    return parts.tolist()


def crc32c(data: bytes) -> int:
    """The CRC-32C (Castagnoli) of ``data``."""
    # The usual start value is the same as inverting the first four bytes of the
    # message, and leading zero bytes leave a zero register as it is.
    if len(data) < 4:
        register = 0xFFFFFFFF
        for byte in data:
            register = int(_BYTE[(register ^ byte) & 0xFF]) ^ register >> 8
        return register ^ 0xFFFFFFFF
    blank = -len(data) % _BLOCK
    block = np.zeros(blank + len(data), np.uint8)
    block[blank:] = np.frombuffer(data, np.uint8)
    block[blank : blank + 4] ^= 0xFF
    parts = _by_place()[block.reshape(-1, _BLOCK) + _PLACES]
    low, second, third, high = _shift()
    register = 0
    for part in np.bitwise_xor.reduce(parts, axis=1).tolist():
        register = low[register & 255] ^ second[register >> 8 & 255] ^ third[register >> 16 & 255] ^ high[register >> 24] ^ part
    return register ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    """The checksum turned and offset, as stored beside data that may itself hold checksums."""
    crc = crc32c(data)
    return (crc >> 15 | crc << 17 & 0xFFFFFFFF) + 0xA282EAD8 & 0xFFFFFFFF
