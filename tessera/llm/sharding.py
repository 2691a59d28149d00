"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import number_rows

# The multiplier of the 64-bit linear congruential generator that decides the jumps.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key.

    Each key jumps ahead through growing shard counts and stops before the jump
    that would leave the range, so going from n to n + 1 shards moves one key in
    n + 1, always into the new shard. No table of shards is kept.
    """
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * MULTIPLIER + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a null key is a key of its own."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (the shard after adding one more) and ``slot``.

    The shard depends on the key and the number of shards alone, so repeated
    keys lie together. Slots number the rows of a shard from 0 without gaps.
    ``docs`` is read twice and carried through a shuffle: pass narrow rows.
    """
    placed = docs.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    return number_rows(placed, ["shard"], [key], "slot", spread=256)


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id") -> None:
    """Write whole documents as Parquet under ``path``, one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)
