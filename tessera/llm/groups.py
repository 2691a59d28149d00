"""Helpers for work on groups of any size: numbering, components, hot buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written once to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, spread: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps in column ``name``.

    A group is dealt over ``spread`` parts by a hash of its ordering columns;
    each part is numbered on its own and starts where the parts before it end,
    so one group holding a third of all rows never meets in one task. Group
    columns hold no nulls. ``df`` is read twice: pass stored rows or a cheap plan.
    """
    keys = [*groups, "_part"]
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread)))
    starts = (
        dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_rows"))
        .drop("_rows")
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    # Joined on the keys the rows are already dealt by, so they move only once.
    return (
        dealt.withColumn("_inside", inside).join(starts, keys)
        .select(*[c for c in df.columns if c != name], (F.col("_inside") + F.col("_start")).alias(name))
    )


def split_hot_buckets(rows: DataFrame, bucket: str, unit: Column, limit: int) -> DataFrame:
    """Deal the rows of each bucket to cells of at most about 2 x ``limit`` rows.

    Adds ``part`` (the row's share of its bucket) and the cell's ``low`` and
    ``high`` part. Buckets up to ``limit`` rows are one cell (0, 0). A larger
    one is cut into parts, and each pair of parts gets a cell, so any two rows
    of a bucket still meet: rows of one part in the cell low = high, rows of
    different parts in exactly one other cell.
    """
    hot = rows.groupBy(bucket).agg(F.count("*").alias("_rows")).where(F.col("_rows") > limit)
    hot = hot.select(bucket, F.ceil(F.col("_rows") / limit).cast("int").alias("_parts"))
    return (
        rows.join(hot, bucket, "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(unit, F.lit(1)), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("low", F.least("part", "_other"))
        .withColumn("high", F.greatest("part", "_other"))
        .drop("_parts", "_other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two long columns, in any order and with repeats; the result
    has ``node`` and ``component``. Each round joins every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, until only
    stars remain; a round's links are stored in the shared checkpoint folder,
    and no node's neighbours are ever gathered.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        raised = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = raised.groupBy("u").agg(F.min("v").alias("m"))
        lowered = raised.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(lowered.union(lowest).distinct())
