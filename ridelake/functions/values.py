"""Safe casts for strings and numbers. Invalid or out-of-range values become null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BASE64_MAX_8_BYTES_PATTERN = r"\A(([A-Za-z0-9+/]{4}){1,2}|([A-Za-z0-9+/]{4}){0,2}([A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==))\z"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def int64(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def int32(number: Column) -> Column:
    """Truncate a number towards zero to a 32-bit integer; null on overflow."""
    return F.when((number > -(2**31) - 1) & (number < 2**31), number).cast("int")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column) -> Column:
    """Parse decimal notation as a finite double. Literals such as ``NaN`` become null."""
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def flag(text: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case and surrounding spaces."""
    return text.try_cast("boolean")


def captured_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decode a CDC decimal from either a numeric string or its binary encoding.

    The binary encoding is base64 of the unscaled value in big-endian two's complement, so ``AZ8=``
    is 4.15 at scale 2. Ambiguous input is parsed as a numeric string and rounded half up.
    """
    decimal_type = f"decimal({precision}, {scale})"
    hex_digits = F.hex(F.try_to_binary(text, F.lit("base64")))
    sign_extension = F.when(hex_digits >= "8", "F").otherwise("0")
    unscaled = F.conv(F.lpad(hex_digits, 16, sign_extension), 16, -10).try_cast(
        "decimal(19, 0)"
    )
    scaled = unscaled * F.lit(Decimal(1).scaleb(-scale))
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type)).when(
        text.rlike(_BASE64_MAX_8_BYTES_PATTERN), scaled.try_cast(decimal_type)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only strings.
    translated = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
