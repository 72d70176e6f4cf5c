"""Readers for list and object texts embedded in raw string fields.

The feed stores nested values as text. Current records hold JSON
(``["4","5"]``); legacy records hold single-quoted text (``['4', '5']``,
``{'iataMain': 'X', 'iataSub': None}``). Spark's JSON reader accepts single
quotes as string quotes, so one ``from_json`` handles both; anything that is
not a readable list or object gives NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"allowSingleQuotes": "true"}


# A quoted string with its escapes, or null. Possessive, so that long texts need no backtracking.
_LIST_MEMBER = r""""[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|null"""


# Plain codes in double quotes need no JSON reader, which costs several times as much as cutting the text.
_PLAIN = r'"[\w.-]*+"'
_PLAIN_LIST = rf'^\[{_PLAIN}(?:, ?{_PLAIN})*+\]\z'


def list_text(text: Column) -> Column:
    """Parse a list text into ``array<string>``.

    Unreadable text, members that are no strings, and anything after the list give NULL.
    """
    return F.when(text.rlike(_PLAIN_LIST), F.split(F.translate(text, '[]" ', ""), ",")).otherwise(_any_list(text))


def _any_list(text: Column) -> Column:
    bare = F.regexp_replace(text, _LIST_MEMBER, "")
    return F.from_json(F.when(bare.rlike(r"^\s*\[[\s,]*\]\s*$"), text), "array<string>", _JSON_OPTIONS)


def object_text(text: Column, members: tuple[str, ...]) -> Column:
    """Parse an object text into a struct of string members.

    A missing or null member is NULL; text that is not such an object (the bare
    word ``None`` and an object with text after it included) gives NULL for
    every member.
    """
    plain = r"^\{" + ", ?".join(f'"{re.escape(m)}": ?{_PLAIN}' for m in members) + r"\}\z"
    cut = F.split(text, '"')
    return F.when(text.rlike(plain), F.struct(*[F.get(cut, F.lit(4 * i + 3)).alias(m) for i, m in enumerate(members)])).otherwise(
        _any_object(text, members))


def _any_object(text: Column, members: tuple[str, ...]) -> Column:
    ddl = ", ".join(f"`{m}`: string" for m in members)
    # Read as a list that ends in an empty object: text after the object spoils the list or makes it longer.
    held = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{ddl}>>", _JSON_OPTIONS)
    return F.when(F.size(held) == 2, F.get(held, F.lit(0)))


def map_value(map_col: Column, key: str) -> Column:
    """Value under ``key`` of a string map; NULL for a NULL map or missing key."""
    return F.try_element_at(map_col, F.lit(key))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (other white space stays)."""
    return F.trim(text)
