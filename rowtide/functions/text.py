"""Normalization functions for names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim spaces and apply Unicode lowercasing. Accents and other whitespace are preserved."""
    return F.lower(F.trim(text))


def _substring_after_last(text: Column, separator: str) -> Column:
    return F.when(text.contains(separator), F.substring_index(text, separator, -1))


def email_domain(email: Column) -> Column:
    """Return the normalized domain after the last ``@``, or an empty string if there is none."""
    return F.coalesce(normalize_text(_substring_after_last(email, "@")), F.lit(""))


def email_tld(email: Column) -> Column:
    """Return the lowercased suffix starting at the last ``.``, or an empty string if absent."""
    return F.coalesce(
        F.concat(F.lit("."), F.lower(_substring_after_last(email, "."))), F.lit("")
    )
