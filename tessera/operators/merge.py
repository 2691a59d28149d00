"""Keyed writes on immutable tables: upsert, insert-if-absent, surrogate keys.

Parquet has no MERGE, so a merge computes the whole new table as a DataFrame;
the warehouse writes it as a new version next to the old one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_TARGET = "_in_target"
_IN_SOURCE = "_in_source"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of matched keys.

    A matched row takes each update column from the source even when it is
    NULL, and keeps every other column. Keys only in the target stay as they
    are: nothing is deleted, and an empty source changes nothing. Columns of
    the target missing from the source get ``insert_values`` on new rows
    (NULL by default). ``source`` must hold one row per key.

    Columns are chosen by which side the key came from, not by ``coalesce``,
    so a NULL in the source can overwrite a value.
    """
    insert_values = dict(insert_values or {})
    t = target.withColumn(_IN_TARGET, F.lit(True))
    s = source.withColumn(_IN_SOURCE, F.lit(True))
    joined = t.alias("t").join(s.alias("s"), list(keys), "full")
    in_target = F.col(_IN_TARGET).isNotNull()
    in_source = F.col(_IN_SOURCE).isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        src = F.col(f"s.{c}") if c in source.columns else insert_values.get(c, F.lit(None))
        if c in update_cols:
            expr = F.when(in_source, src).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_target, F.col(f"t.{c}")).otherwise(src)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key the target does not hold yet."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key_col: str,
    start: int,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``start``, ``start + 1`` ... in ``order_cols`` order.

    The rows are range-partitioned and sorted on ``order_cols``, then
    checkpointed so the partition boundaries cannot move between passes. Each
    partition's row count gives its offset (one small number per partition
    reaches the driver), and a row's key is its partition's offset plus its
    position in the partition. No single task ever sees all rows, and the
    result equals a global ``row_number`` over ``order_cols``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    )
    counts = dict(
        ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    )
    offsets, running = [], start
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.withColumn(key_col, F.lit(None).cast("bigint"))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    return ranged.withColumn(key_col, offset + position)
