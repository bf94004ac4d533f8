"""Strict JSON parsing: input is valid only if it is exactly one complete JSON object.

Spark's JSON functions stop at the end of the first value, so they accept ``{"a":1} junk``, and
they do not distinguish a type mismatch from a truncated document. This module parses the input as
the first element of an array that ends in a sentinel. The sentinel is the second element only if
the input is one complete value, so a single pass validates the document and extracts its fields.
"""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Callable
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Randomized so that input documents cannot spoof the sentinel.
_SENTINEL = f"end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "trouble"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Match the text before the next number that may not fit a 64-bit integer, then the number itself.
_UP_TO_NUMBER = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d{1,18}+(?![\d.eE]))*+)"""
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
_QUOTED_NUMBER = f'"{_SENTINEL}([^"]*)"'
_MAX_PLAIN_DIGITS = 1000


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a column's expression into every filter on that column, which
    would parse a document once per condition. Generator output is not inlined.
    """
    return F.explode_outer(F.array(value))


def _parse_with_sentinel(
    text: Column, schema: DataType, prefix: str = "", suffix: str = ""
) -> Column:
    trailer = f',{{"{_SENTINEL}":true}}]{suffix}'
    wrapped_json = F.concat(F.lit(f"{prefix}["), text.cast("string"), F.lit(trailer))
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _sentinel_array_type(schema: StructType) -> ArrayType:
    return ArrayType(StructType([*schema, StructField(_SENTINEL, BooleanType())]))


def _is_complete_parse(pair: Column) -> Column:
    return (F.size(pair) == 2) & F.get(pair, 0).isNotNull() & F.get(pair, 1)[_SENTINEL]


def is_json_object(text: Column) -> Column:
    """Return whether the text is one complete JSON object. The result is never null."""
    return bind(
        _parse_with_sentinel(text, _sentinel_array_type(StructType())),
        _is_complete_parse,
    ).eqNullSafe(True)


def parse_json_object(
    text: Column, schema: StructType, note_skips: bool = False
) -> Column:
    """Parse the fields in ``schema``, returning null unless the text is one complete JSON object.

    Missing fields and type mismatches yield null. A string field accepts any JSON value.
    ``note_skips`` adds a ``has_skips`` flag indicating whether any field failed to parse.
    """

    def extract_document(parsed: Column) -> Column:
        # Spark skips unreadable fields for both type mismatches and syntax errors. A second pass
        # to tell them apart is needed only when a field was skipped.
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text)
        pair = parsed["pair"]
        fields = F.get(pair, 0).dropFields(_SENTINEL)
        if note_skips:
            fields = fields.withField(
                "has_skips", parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
            )
        return F.when(_is_complete_parse(pair) & is_valid, fields)

    wrapper_schema = (
        StructType()
        .add("pair", _sentinel_array_type(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return bind(
        _parse_with_sentinel(text, wrapper_schema, '{"pair":', "}"), extract_document
    )


def parse_variant(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is one complete JSON object."""

    def extract_document(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(F.get(pair, 1), f"$.{_SENTINEL}", "boolean")
        return F.when((F.size(pair) == 2) & has_sentinel, F.get(pair, 0))

    starts_with_brace = F.ltrim(text.cast("string"), F.lit(" \t\r\n")).startswith("{")
    return F.when(
        starts_with_brace,
        bind(_parse_with_sentinel(text, ArrayType(VariantType())), extract_document),
    )


def quote_numbers(text: Column) -> Column:
    """Quote and tag numbers that could lose precision when parsed. JSON validity is unchanged."""
    return F.regexp_replace(
        text.cast("string"), _UP_TO_NUMBER + _NUMBER, f'$1"{_SENTINEL}$2"'
    )


def unquote_numbers(text: Column) -> Column:
    """Restore the original numeric literals in a fragment of ``quote_numbers`` output."""
    return F.replace(F.regexp_replace(text, _QUOTED_NUMBER, "$1"), F.lit(_SENTINEL))


def parse_with_quoted_numbers(text: Column, schema: StructType) -> Column:
    """Compute ``parse_json_object(quote_numbers(text), schema)``, avoiding a full scan for numbers.

    The scan starts at the first occurrence of a field name from ``schema``. Earlier text cannot
    appear in the result. In an envelope this skips the embedded schema, which is most of the text.
    """
    text = text.cast("string")
    full_scan_result = parse_json_object(quote_numbers(text), schema)
    if not all(name.isidentifier() for name in schema.names):
        # A field name such as "," would also match the delimiter between two strings.
        return full_scan_result

    def quote_after_prefix(prefix: Column) -> Column:
        suffix = F.substr(text.cast("binary"), F.octet_length(prefix) + 1)
        # An escape sequence could hide a requested field name or make the suffix start mid-string.
        return F.when(~prefix.contains("\\"), F.concat(prefix, quote_numbers(suffix)))

    prefixes = F.array(
        *(F.substring_index(text, f'"{name}"', 1) for name in schema.names)
    )
    partial_scan_result = parse_json_object(
        bind(F.array_min(prefixes), quote_after_prefix), schema
    )
    # Fall back to a full scan on failure: the parser accepts very long numbers only when quoted.
    return F.coalesce(partial_scan_result, full_scan_result)


def canonical_json(text: Column) -> Column:
    """Canonicalize JSON by removing whitespace and recursively sorting keys by code point.

    Two documents produce the same text if and only if they are equal: ``1.50``, ``1.5`` and
    ``15e-1`` normalize identically, and no precision is lost. Serializing a variant also sorts
    keys, but by UTF-16 code unit, and is several times slower than this function.
    """
    sentinel = _SENTINEL
    quoted_number_pattern = re.compile(_QUOTED_NUMBER)

    def normalize_number(token: str) -> int | str:
        sign, digits, exponent = Decimal(token).as_tuple()
        significand = tuple(bytes(digits).rstrip(b"\0"))
        exponent += len(digits) - len(significand)
        value = Decimal((sign, significand, exponent if significand else 0))
        if not significand or 0 <= exponent <= _MAX_PLAIN_DIGITS - len(significand):
            return int(value)
        return f"{sentinel}{value}".lower()

    @F.arrow_udf(StringType())
    def canonicalize_batch(documents: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_float=normalize_number).decode
        encoder_options = {
            "sort_keys": True,
            "separators": (",", ":"),
            "ensure_ascii": False,
        }
        encode = json.JSONEncoder(
            allow_nan=False, check_circular=False, **encoder_options
        ).encode

        def canonicalize_fields(document: bytes) -> dict[str, str] | None:
            try:
                parsed = decode(document.decode())
                return {
                    name: f"{encode(name)}:{encode(value)}"
                    for name, value in parsed.items()
                }
            except (ValueError, ArithmeticError, AttributeError, RecursionError):
                return None

        canonicalize_fields_cached = lru_cache(canonicalize_fields)

        def canonicalize_document(document: bytes | None) -> bytes | None:
            # Cache the embedded schema: it is most of an envelope and repeats across messages.
            prefix, separator, suffix = (document or b"").partition(b',"payload":')
            prefix_fields = canonicalize_fields_cached(prefix + b"}")
            suffix_fields = canonicalize_fields(b"{" + separator[1:] + suffix)
            fields = (
                prefix_fields | suffix_fields
                if prefix_fields and suffix_fields
                else canonicalize_fields(document or b"")
            )
            if fields is None:
                return None
            serialized = "{" + ",".join(fields[name] for name in sorted(fields)) + "}"
            if sentinel in serialized:
                serialized = quoted_number_pattern.sub(r"\1", serialized)
            # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
            return serialized.encode(errors="backslashreplace")

        return pa.array(map(canonicalize_document, documents.to_pylist()), pa.string())

    return canonicalize_batch(text.cast("binary"))
