"""Keep a table's own columns out of the way of those that an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_USED = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as they are, and all other columns in one struct ``aside``, whatever their names."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in _USED]
    return docs.select(*[c for c in docs.columns if c in _USED], F.struct(F.lit(0).alias("c"), *others).alias("aside"))


def bring_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order, from what became of ``set_aside(docs)``."""
    return found.select(*[F.col(c) if c in _USED else F.col(f"aside.c{i}").alias(c) for i, c in enumerate(docs.columns)])
