"""Destination dimension rules: names, country repairs and airport codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.text import object_text, trim_spaces


def name_parts(public_name: Column) -> Column:
    """Parse the name object text into ``struct<dutch, english>``."""
    return object_text(public_name, ("dutch", "english"))


def dutch_name(parts: Column) -> Column:
    """Dutch name of parsed name parts, trimmed of spaces."""
    return trim_spaces(parts["dutch"])


def english_name(parts: Column) -> Column:
    """English name of parsed name parts, trimmed of spaces."""
    return trim_spaces(parts["english"])


def country_normalize(country: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Trim U+0020 spaces, then repair the known misspellings (whole value)."""
    trimmed = trim_spaces(country)
    expr = None
    for wrong, right in rules.country_fixes:
        expr = (F.when if expr is None else expr.when)(trimmed == F.lit(wrong), F.lit(right))
    return expr.otherwise(trimmed)


def iata_normalize(iata: Column) -> Column:
    """Trim U+0020 spaces and upper-case; idempotent."""
    return F.upper(trim_spaces(iata))
