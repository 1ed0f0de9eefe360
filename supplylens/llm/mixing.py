"""Mixing sources to target weights over a tree of groups, such as domain, language and source.

A token budget flows down the tree. The children of a group share its budget by
weight; a child that can't supply its share gives the shortage to its siblings, and
only what a whole group can't supply goes back to the siblings of an ancestor. Each
leaf then takes a prefix of its documents in a seeded random order, over again in
further epochs when its budget exceeds its tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.frames import saved, with_plain_names

ROWS_PER_SLICE = 2048
MAX_BROADCAST_LEAVES = 100_000


def count_words(text: Column) -> Column:
    """Words separated by white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def weight_of(level: str, weights: Mapping[str, float] | None, default: float = 1.0) -> Column:
    """The weight of a group among its siblings, by its name; ``default`` for names without one."""
    if not weights:
        return F.lit(float(default))
    named = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, float(v))])
    return F.coalesce(F.try_element_at(named, F.col(level).cast("string")), F.lit(float(default)))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float, max_epochs: float) -> DataFrame:
    """``leaves`` (one row each, with ``tokens``) with ``budget``, the tokens that each is to give.

    ``weights`` maps a level to the weights of its groups. At each level the groups
    that are short of their share give all they have; the others split the rest by
    weight. The windows run over groups, not over documents.
    """
    out = leaves.withColumn("_supply", F.col("tokens") * F.lit(float(max_epochs)))
    out = out.withColumn("_given", F.least(F.lit(float(budget)), F.sum("_supply").over(Window.partitionBy(F.lit(0)))))
    for depth, level in enumerate(levels):
        parents, names = list(levels[:depth]), list(levels[: depth + 1])
        groups = out.groupBy(*names).agg(F.sum("_supply").alias("_can"), F.first("_given").alias("_all"))
        groups = groups.withColumn("_weight", weight_of(level, weights.get(level))).withColumn(
            "_full_at", F.when(F.col("_weight") > 0, F.col("_can") / F.col("_weight")).otherwise(F.lit(float("inf"))))
        siblings = Window.partitionBy(*(parents or [F.lit(0)])).orderBy("_full_at", level)
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        after = siblings.rowsBetween(0, Window.unboundedFollowing)
        whole = siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        groups = groups.withColumn("_rate", F.try_divide(
            F.col("_all") - F.coalesce(F.sum("_can").over(before), F.lit(0.0)), F.sum("_weight").over(after)))
        groups = groups.withColumn("_short", F.col("_full_at") <= F.coalesce(F.col("_rate"), F.lit(0.0)))
        rate = F.first(F.when(~F.col("_short"), F.col("_rate")), ignorenulls=True).over(whole)
        groups = groups.withColumn("_next", F.when(F.col("_short"), F.col("_can")).otherwise(
            F.col("_weight") * F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0))))
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in names]
        shares = groups.select(*[F.col(c).alias(f"_of_{c}") for c in names], "_next")
        condition = same[0]
        for more in same[1:]:
            condition = condition & more
        out = out.join(shares, condition).withColumn("_given", F.col("_next")).drop(
            "_next", *[f"_of_{c}" for c in names])
    return out.withColumn("budget", F.col("_given")).drop("_given", "_supply")


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                budget: float | None = None, budget_share: float = 0.5, max_epochs: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents with the columns of ``docs`` and ``epoch``, from 0.

    ``budget`` is the total number of words; if None, ``budget_share`` of all there
    are. A leaf takes whole documents in the seeded order until its budget is reached,
    so it exceeds the budget by less than one document. Each epoch repeats the order.

    Nulls in a level form a group of their own. Documents without words cost nothing:
    they go with the prefix that they fall in. Rows that repeat an id fall together.
    A column of ``docs`` named ``epoch`` is replaced.
    """
    plain, names = with_plain_names(docs.drop("epoch"))
    mixed = _mixed(plain, [names[c] for c in levels], {names[c]: w for c, w in weights.items() if c in names}, budget,
                   budget_share, max_epochs, seed, names[id_col], names[text_col])
    return mixed.toDF(*names, "epoch")


def _mixed(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None,
           budget_share: float, max_epochs: float, seed: int, id_col: str, text_col: str) -> DataFrame:
    order = F.struct(F.xxhash64(F.lit(seed), F.col(id_col)).alias("h"), F.col(id_col).alias("id"))
    leaf = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in levels])
    slim = saved(docs.select(*levels, leaf.alias("_leaf"), order.alias("_order"),
                             count_words(F.col(text_col)).alias("_words")))
    leaves = slim.groupBy("_leaf", *levels).agg(F.sum("_words").alias("tokens"), F.count("*").alias("_rows"))
    if budget is None:
        budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = saved(share_budget(leaves, levels, weights, budget, max_epochs).select(
        "_leaf", "_rows", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .otherwise(0).cast("int").alias("_epochs"), "tokens", "budget").withColumn(
            "_rest", F.greatest(F.col("budget") - F.col("_epochs") * F.col("tokens"), F.lit(0.0))))
    cuts = saved(_prefix_ends(slim, plan))
    small = cuts.count() <= MAX_BROADCAST_LEAVES
    rows = docs.select("*", leaf.alias("_leaf"), order.alias("_order"))
    chosen = rows.join(F.broadcast(cuts) if small else cuts, "_leaf")
    times = F.col("_epochs") + F.when(F.col("_order") <= F.col("_end"), 1).otherwise(0)
    return (chosen.withColumn("_times", times).filter("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select(*docs.columns, "epoch"))


def _prefix_ends(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """For each leaf, its full epochs and the place in the order where the last, partial one ends.

    The order is cut into slices of about ``ROWS_PER_SLICE`` documents. Their sums show
    in which slice the budget is reached, and only that slice is ordered row by row, so
    a leaf with a third of all rows is never sorted in one task.
    """
    known = plan.select("_leaf", "_epochs", "_rest", F.ceil(F.col("_rows") / ROWS_PER_SLICE).alias("_slices"))
    small = plan.count() <= MAX_BROADCAST_LEAVES
    share = F.col("_order.h").cast("double") / F.lit(2.0**64) + F.lit(0.5)
    placed = (slim.join(F.broadcast(known) if small else known, "_leaf").filter("_rest > 0")
              .withColumn("_slice", F.least(F.floor(share * F.col("_slices")), F.col("_slices") - 1)))
    sums = placed.groupBy("_leaf", "_slice").agg(F.sum("_words").alias("_in"), F.first("_rest").alias("_rest"))
    before = Window.partitionBy("_leaf").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0)))
    last = sums.filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in") >= F.col("_rest")))
    ends = placed.drop("_rest").join(last.select("_leaf", "_slice", "_before", "_rest"), ["_leaf", "_slice"])
    running = Window.partitionBy("_leaf", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ends.withColumn("_at", F.col("_before") + F.coalesce(F.sum("_words").over(running), F.lit(0)))
            .filter(F.col("_at") < F.col("_rest")).groupBy("_leaf").agg(F.max("_order").alias("_end")))
    return plan.select("_leaf", "_epochs").join(ends, "_leaf", "left")
