"""Decode decimal, date and timestamp logical types from JSON using their field descriptors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampType

from rowtide.functions.documents import bind

_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_INTEGER = DecimalType(38, 0)
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))
_MICROS_PER_DAY = 86_400_000_000
# Microseconds per unit for each timestamp logical type.
_MICROS_PER_UNIT = {"Timestamp": 1000, "MicroTimestamp": 1}


def decode_logical(text: Column, descriptor: Column, target_type: DataType) -> Column:
    """Decode text to ``target_type``; return null unless the descriptor matches and the value fits exactly."""
    logical_type = descriptor["name"]
    number = text.try_cast("bigint")
    if isinstance(target_type, DecimalType):
        return F.when(
            logical_type == "Decimal",
            _decode_decimal(text, descriptor["parameters"]["scale"], target_type),
        )
    if isinstance(target_type, DateType):
        is_valid = (logical_type == "Date") & number.between(_FIRST_DAY, _LAST_DAY)
        return F.when(is_valid, F.date_from_unix_date(number.try_cast("int")))
    if isinstance(target_type, TimestampType):
        micros_per_unit = F.coalesce(
            *(
                F.when(logical_type == encoding, factor)
                for encoding, factor in _MICROS_PER_UNIT.items()
            )
        )
        micros = F.try_multiply(number, micros_per_unit)
        is_valid = micros.between(
            _FIRST_DAY * _MICROS_PER_DAY, (_LAST_DAY + 1) * _MICROS_PER_DAY - 1
        )
        return F.when(is_valid, F.timestamp_micros(micros))
    raise ValueError(f"{target_type.simpleString()} does not travel encoded")


def _decode_decimal(
    text: Column, scale_text: Column, target_type: DecimalType
) -> Column:
    """Decode a decimal from a Base64 big-endian two's complement unscaled value (up to 38 digits)."""
    scale = F.when(scale_text.rlike(r"\A\d+\z"), scale_text.try_cast("smallint"))

    def decode_unscaled(hex_digits: Column) -> Column:
        is_negative = hex_digits >= "8"

        def accumulate_byte(acc: Column, hex_byte: Column) -> Column:
            byte = F.conv(hex_byte, 16, 10).cast("int")
            magnitude = F.when(is_negative, 255 - byte).otherwise(byte)
            return F.try_add(F.try_multiply(acc, F.lit(256)), magnitude)

        hex_bytes = F.regexp_extract_all(hex_digits, F.lit(".."), 0)
        total = F.aggregate(hex_bytes, F.lit(0).cast(_INTEGER), accumulate_byte)
        return (
            F.when(is_negative, F.try_subtract(F.lit(-1), total))
            .otherwise(total)
            .cast("string")
        )

    def apply_scale(unscaled: Column) -> Column:
        trailing_zeros = F.length(F.regexp_extract(unscaled, "0*$", 0))
        is_exact = (unscaled == "0") | (scale - trailing_zeros <= target_type.scale)
        return F.when(
            is_exact,
            F.concat(unscaled, F.lit("E-"), scale.cast("string")).try_cast(target_type),
        )

    is_valid_base64 = (text != "") & text.rlike(_BASE64)
    return F.when(
        is_valid_base64,
        bind(
            bind(F.hex(F.try_to_binary(text, F.lit("base64"))), decode_unscaled),
            apply_scale,
        ),
    )
