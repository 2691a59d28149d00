"""Mixing sources to target weights down a tree such as domain, language, source, in SQL functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.groups import stored
from tessera.session import written

# Bits of the seeded order that cut a leaf into slices; only one slice of each leaf is sorted.
SLICE_BITS = 12


def count_words(text: Column) -> Column:
    """Size of a text for budgeting: its runs of non-blank characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_layout(text: Column) -> Column:
    """The domain of a text by its layout: ``table`` for rows of cells, else ``prose``."""
    return F.when(text.contains(" | "), "table").otherwise("prose")


def share_budget(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Add ``given``: each parent's ``budget`` split by ``weight``, no child above its ``room``.

    What a child has no room for goes to its siblings by their weights. With the
    children in order of room per weight, the share per weight that remains when
    all earlier ones are full rises until it fits and falls after that, so the
    highest one is the level to which every child is filled.
    """
    siblings = Window.partitionBy(*parents)
    ordered = siblings.orderBy(F.col("room") / F.col("weight"), "node")
    filled = F.coalesce(F.sum("room").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("_level", (F.col("budget") - filled) / weight_left)
    level = F.max("_level").over(siblings)
    return levels.withColumn("given", F.least("room", level * F.col("weight"))).drop("_level")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight set for a level's value; null if none is."""
    if not weights:
        return F.lit(None).cast("double")
    named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return named[F.col(level)].cast("double")


def _or_token_share(weight: Column, parents: Sequence[str]) -> Column:
    """The weight, or where it is null one that gives the node its share of its siblings' tokens."""
    siblings = Window.partitionBy(*parents)
    named_tokens = F.sum(F.when(weight.isNotNull(), F.col("tokens"))).over(siblings)
    return F.coalesce(weight, F.col("tokens") * F.coalesce(F.sum(weight).over(siblings) / named_tokens, F.lit(1.0)))


def plan_leaves(sized: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                budget_share: float, max_epochs: int) -> DataFrame:
    """The tokens ``given`` to each leaf of the tree, from its own ``tokens`` and the weights above it."""
    leaves = sized.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
    for level in levels:
        leaves = leaves.where(F.coalesce(_weight(level, weights.get(level, {})), F.lit(1.0)) > 0)
    leaves = stored(leaves)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    plan = None
    above: list[str] = []
    for level in levels:
        nodes = leaves.groupBy(*above, level).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumns({
            "room": F.col("tokens") * max_epochs, "node": F.col(level),
            "weight": _or_token_share(_weight(level, weights.get(level, {})), above)})
        if plan is None:
            nodes = nodes.withColumn("budget", F.lit(total * budget_share))
        else:
            nodes = nodes.join(plan.select(*above, F.col("given").alias("budget")), above)
        above.append(level)
        plan = share_budget(nodes, above[:-1]).select(*above, "tokens", "given")
    return plan


def mix_sources(docs: DataFrame, levels: Sequence[str] = ("domain", "lang", "source"),
                weights: Mapping[str, Mapping[str, float]] | None = None, budget_share: float = 1.5,
                max_epochs: int = 2, seed: int = 17, id_col: str = "doc_id", size_col: str = "tokens") -> DataFrame:
    """Repeat or leave out documents so that the tree's nodes reach their target weights.

    The budget is ``budget_share`` times all tokens. Each node passes its budget
    on by the weights of its children. A child has room for ``max_epochs`` passes
    over its documents; a shortage goes to its siblings first and, when they are
    full too, to the siblings of its ancestors. A leaf takes whole epochs and then
    a prefix of the next one, in an order seeded by ``seed`` and the epoch.

    Returns the chosen rows of ``docs`` once per epoch, with ``epoch`` from 1. A
    value that ``weights`` does not name keeps its share of its siblings' tokens;
    only values set to 0 and leaves without tokens are left out. Null values of a
    level are a node named "". Rows with the same id are taken together.
    """
    weights = weights or {}
    names = {level: f"_{level}" for level in levels}
    keyed = docs.drop("epoch").withColumns({
        own: F.coalesce(F.col(level).cast("string"), F.lit("")) for level, own in names.items()})
    keys = list(names.values())
    sized = stored(keyed.select(F.col(id_col).alias("_id"), F.col(size_col).alias("tokens"), *keys))
    leaves = stored(plan_leaves(sized, keys, {names[k]: v for k, v in weights.items()}, budget_share, max_epochs)
                    .withColumn("_full", F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int"))
                    .select(*keys, "_full", (F.col("given") - F.col("_full") * F.col("tokens")).alias("_rest")))

    def place(full: Column, row_id: Column) -> Column:
        return F.xxhash64(F.lit(seed), full, row_id)

    # Whole slices of a leaf's order are added up first; only the slice in which its budget ends is sorted.
    ordered = sized.join(leaves, keys).withColumn("_place", place(F.col("_full"), F.col("_id")))
    ordered = ordered.withColumn("_slice", F.shiftright("_place", 64 - SLICE_BITS))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    slices = ordered.groupBy(*keys, "_slice", "_rest").agg(F.sum("tokens").alias("_sum"))
    slices = slices.withColumn("_before", F.sum("_sum").over(by_slice) - F.col("_sum"))
    last = slices.where("_before <= _rest AND _before + _sum > _rest").select(*keys, "_slice", "_before")
    by_place = Window.partitionBy(*keys).orderBy("_place")
    ends = ordered.join(last, [*keys, "_slice"]).groupBy(*keys, "_place", "_rest", "_before").agg(
        F.sum("tokens").alias("_sum"))
    ends = ends.withColumn("_upto", F.col("_before") + F.sum("_sum").over(by_place))
    ends = ends.where("_upto > _rest").groupBy(*keys).agg(F.min("_place").alias("_end"))
    plan = written(leaves.join(ends, keys, "left").drop("_rest"), "mix-plan")
    more = place(F.col("_full"), F.col(id_col)) < F.col("_end")
    epochs = F.col("_full") + F.coalesce(more, F.lit(False)).cast("int")
    return (
        keyed.join(plan, keys).withColumn("_epochs", epochs).where("_epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_epochs"))))
        .drop(*keys, "_full", "_end", "_epochs")
    )
