"""Left joins with a side that has one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_unique(big: DataFrame, small: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Left join ``big`` with a key-unique ``small`` side; the row count of ``big`` is kept.

    Spark broadcasts the side or shuffles both, by its size. Nothing is kept
    between calls, so each join sees the files that are there when it runs.
    """
    if not null_safe:
        return big.join(small, on=keys, how="left")
    side = small.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in small.columns])
    equal = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    return big.join(side, on=equal, how="left").drop(*[f"__r_{k}" for k in keys])
