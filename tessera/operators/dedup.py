"""One row per key: keep the best row of each group.

Each operator is a single aggregation of a struct that holds the ordering
fields followed by the row. The aggregate combines partially on the map side,
so a key holding a third of all rows reaches the shuffle as one row per map
partition, never as one huge group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[Column], largest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_order{i}") for i, o in enumerate(order)] + [F.col(c) for c in payload]
    agg = F.max if largest else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def keep_largest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the whole row whose ``order`` tuple is greatest (NULL is lowest)."""
    return _keep(df, keys, order, largest=True)


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the whole row whose ``order`` tuple is smallest (NULL is lowest)."""
    return _keep(df, keys, order, largest=False)


def keep_latest(df: DataFrame, keys: Sequence[str], date_col: str, position_col: str) -> DataFrame:
    """Per key, the row with the latest date; NULL dates lose; ties to the first position."""
    d = F.col(date_col)
    return keep_largest(df, keys, [d.isNotNull(), d, -F.col(position_col)])


def keep_first(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Per key, the first row in file order."""
    return keep_smallest(df, keys, [F.col(position_col)])


def latest_value_per_key(
    df: DataFrame, key: str, value: str, time_col: str, tie_col: str
) -> DataFrame:
    """Per key, ``value`` from the most recent row; ties go to the largest ``tie_col``."""
    best = df.groupBy(key).agg(
        F.max(F.struct(F.col(time_col), F.col(tie_col), F.col(value))).alias("_best")
    )
    return best.select(key, F.col(f"_best.{value}").alias(value))


def most_frequent_per_key(
    df: DataFrame, key: str, candidates: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Per key, the candidate tuple with the largest count; ties to the smallest tuple.

    ``df`` holds one row per (key, candidate) with its count, already
    aggregated, so every group here is small.
    """
    best = df.groupBy(key).agg(
        F.min(F.struct((-F.col(count_col)).alias("neg"), *[F.col(c) for c in candidates])).alias("_best")
    )
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in candidates])
