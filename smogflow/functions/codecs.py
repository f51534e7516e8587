"""Byte layouts of the topic records, as Spark column expressions.

Keys are UTF-8 text, readings and means are 8-byte big-endian IEEE 754
doubles, and the windowed key is the UTF-8 city followed by the window start
as 8-byte big-endian signed epoch milliseconds.

Spark has no cast between a double and its bits, so the conversions below
rebuild them from sign, exponent and mantissa with integer and power-of-two
arithmetic.  Every step is exact, the expressions are deterministic and they
stay inside whole-stage code generation (no reflection, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = (1 << 52) - 1
_EXP_MASK = 0x7FF
_CANONICAL_NAN_BITS = 0x7FF8000000000000
_INF_BITS = 0x7FF0000000000000
_TWO_52 = float(1 << 52)
_HALF_SUBNORMAL_SCALE = 2.0 ** 537  # 2^537 * 2^537 = 2^1074, the subnormal unit


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_long(b: str | Column) -> Column:
    """Big-endian signed 64-bit integer of a binary value of 8 bytes."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("bigint")


def long_to_bytes(x: str | Column) -> Column:
    """The 8 big-endian bytes of a 64-bit integer."""
    return F.unhex(F.lpad(F.hex(_col(x).cast("bigint")), 16, "0"))


def bits_to_double(bits: str | Column) -> Column:
    """IEEE 754 double whose raw bits are the given 64-bit integer."""
    b = _col(bits)
    sign = F.when(b < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(b, 52).bitwiseAND(F.lit(_EXP_MASK))
    mantissa = b.bitwiseAND(F.lit(_MANTISSA_MASK)).cast("double")
    normal = (mantissa + F.lit(_TWO_52)) * F.pow(F.lit(2.0), exponent - F.lit(1075))
    subnormal = (mantissa / F.lit(_HALF_SUBNORMAL_SCALE)) / F.lit(_HALF_SUBNORMAL_SCALE)
    return (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when((exponent == _EXP_MASK) & (mantissa != 0), F.lit(float("nan")))
        .when(exponent == _EXP_MASK, sign * F.lit(float("inf")))
        .when(exponent == 0, sign * subnormal)
        .otherwise(sign * normal)
    )


def double_to_bits(x: str | Column) -> Column:
    """Raw 64-bit pattern of a double; every NaN gives the canonical 0x7FF8000000000000."""
    v = _col(x).cast("double")
    a = F.abs(v)
    negative = (v < 0) | ((v == 0) & v.cast("string").startswith("-"))
    sign_bits = F.when(negative, F.lit(-(1 << 63))).otherwise(F.lit(0)).cast("bigint")
    e0 = F.floor(F.log2(a)).cast("int")
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    normal_mantissa = ((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_TWO_52)).cast("bigint")
    normal = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(normal_mantissa)
    subnormal = ((a * F.lit(_HALF_SUBNORMAL_SCALE)) * F.lit(_HALF_SUBNORMAL_SCALE)).cast("bigint")
    magnitude = (
        F.when(a == F.lit(float("inf")), F.lit(_INF_BITS))
        .when(a == 0, F.lit(0))
        .when(a < F.lit(2.0 ** -1022), subnormal)
        .otherwise(normal)
    ).cast("bigint")
    return (
        F.when(v.isNull(), F.lit(None).cast("bigint"))
        .when(F.isnan(v), F.lit(_CANONICAL_NAN_BITS))
        .otherwise(sign_bits.bitwiseOR(magnitude))
    )


def encode_double(x: str | Column) -> Column:
    """8 big-endian IEEE 754 bytes of a double (null stays null)."""
    return long_to_bytes(double_to_bits(x))


def decode_double(b: str | Column) -> Column:
    """Double from 8 big-endian bytes; null unless the value is exactly 8 bytes."""
    c = _col(b)
    return F.when(F.octet_length(c) == 8, bits_to_double(bytes_to_long(c)))


def encode_text(s: str | Column) -> Column:
    """UTF-8 bytes of a string; an empty string gives empty bytes, not null."""
    return _col(s).cast("binary")


def decode_text(b: str | Column) -> Column:
    """UTF-8 text of a binary value, byte for byte."""
    return _col(b).cast("string")


def encode_window_key(city: str | Column, window_start_ms: str | Column) -> Column:
    """Windowed key: UTF-8 city, then the window start as 8 big-endian epoch-ms bytes."""
    return F.concat(encode_text(city), long_to_bytes(window_start_ms))


def window_key_city(key: str | Column) -> Column:
    """City part of a windowed key: every byte but the last 8, as UTF-8."""
    k = _col(key)
    return decode_text(k.substr(F.lit(1), F.octet_length(k) - F.lit(8)))


def window_key_start_ms(key: str | Column) -> Column:
    """Window start of a windowed key: its last 8 bytes as signed epoch ms."""
    k = _col(key)
    return bytes_to_long(k.substr(F.octet_length(k) - F.lit(7), F.lit(8)))
