"""Portable hash holdout: every poll of one flight id lands in the same split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules


def holdout_bucket(flight_id: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """First 8 hex digits of md5(salt + id) as an unsigned integer, modulo 100."""
    digest = F.md5(F.concat(F.lit(rules.holdout_salt), flight_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(100)


def is_test_row(flight_id: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """True for test ids; NULL ids train."""
    return F.coalesce(holdout_bucket(flight_id, rules) >= F.lit(100 - rules.holdout_percent), F.lit(False))
