"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows are the leaves of one tree for each group, say each source, and the groups' roots
are the leaves of the tree above. Every 16 nodes in a row become their parent. Leaves
are dealt into aligned blocks of 256, so two levels of the tree lie within a block, each
as one string of fixed-width digests: a parent is the digest of a substring, and the
siblings of a node are what stands on either side of it. The blocks' roots are the
leaves of the next round, until every tree has one root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import saved
from supplylens.operators.windows import sequence_numbers

FAN_OUT = 16
BLOCK = FAN_OUT**2
#: Characters of a digest as hexadecimal text.
WIDTH = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 of some values: each is its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _parents(level: Column) -> Column:
    """The level above: the digests of each run of nodes, as one string again."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN_OUT * WIDTH)).cast("int"))
    digests = F.transform(runs, lambda r: F.sha2(F.substring(level, r * FAN_OUT * WIDTH + 1, F.lit(FAN_OUT * WIDTH)), 256))
    return F.array_join(digests, "").cast("binary")


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after a node within its run."""
    own = node % FAN_OUT
    return F.struct(F.substring(level, (node - own) * WIDTH + 1, own * WIDTH).alias("before"),
                    F.substring(level, (node + 1) * WIDTH + 1, (FAN_OUT - 1 - own) * WIDTH).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, digest, row) as blocks: (tree, block, rows, low, high, root).

    ``low`` and ``high`` are the levels of the block that have parents in it; a tree that
    fits into one block stops at its root. ``rows`` are in the order of ``place``.
    """
    rows = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(rows.alias("rows"))
    size = F.size("rows")
    # Any block but the first, and a first one that is full, has a whole block's levels.
    whole = (F.col("block") > 0) | (size == BLOCK)
    blocks = blocks.withColumn("first", F.array_join("rows.digest", "").cast("binary"))
    blocks = blocks.withColumn("second", F.when(whole | (size > 1), _parents(F.col("first"))))
    blocks = blocks.withColumn("third", F.when(whole | (size > FAN_OUT), _parents(F.col("second"))))
    return blocks.select("tree", "block", F.transform("rows", lambda r: r["row"]).alias("rows"),
                         F.when(F.col("second").isNotNull(), F.col("first")).alias("low"),
                         F.when(F.col("third").isNotNull(), F.col("second")).alias("high"),
                         F.coalesce("third", "second", "first").cast("string").alias("root"))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, from the leaves up to one block for each tree."""
    rounds = [saved(_blocks(nodes))]
    while not rounds[-1].filter("block > 0").isEmpty():
        rounds.append(saved(_blocks(rounds[-1].select(
            "tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("row")))))
    return rounds


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, row, path, subroot, root) for every leaf; ``above`` has (tree, path, subroot, root) for the trees' roots.

    ``path`` holds the siblings at each level from the leaf up to ``root``.
    """
    above = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds):
        nodes = blocks.drop("root").join(above, ["tree", "block"]).select("*", F.posexplode("rows").alias("node", "row"))
        own = F.array_compact(F.array(
            F.when(F.col("low").isNotNull(), _siblings(F.col("low"), F.col("node"))),
            F.when(F.col("high").isNotNull(), _siblings(F.col("high"), F.floor(F.col("node") / FAN_OUT).cast("int")))))
        above = nodes.select("tree", (F.col("block") * BLOCK + F.col("node")).alias("block"), "row",
                             F.concat(own, "path").alias("path"), "subroot", "root")
        if blocks is not rounds[0]:
            above = saved(above.drop("row"))
    return above.drop("block")


def proofs(rows: DataFrame, leaf: str, group: str, order_by: Sequence[str]) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` and ``root``; ``leaf`` is the column of digests.

    ``order_by`` orders the leaves of a group; rows equal in it follow by digest. Groups
    are ordered by name, null first. ``proof`` is an array of (``before``, ``after``), the
    siblings at each level. Columns of ``rows`` with the names of the new ones are replaced.
    An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("proof", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    plain = rows.select(tree.alias("tree"), *[F.col(c).alias(f"key{n}") for n, c in enumerate(order_by)],
                        F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    keys = [f"key{n}" for n in range(len(order_by))]
    numbered = sequence_numbers(saved(plain), [*keys, "digest"], ["tree"], name="place")
    rounds = _rounds(numbered.select("tree", (F.col("place") - 1).alias("place"), "digest", "row"))
    none = F.array().cast("array<struct<before: binary, after: binary>>")
    groups = saved(rounds[-1].select(F.col("tree").alias("name"), F.col("root").alias("digest")))
    ordered = sequence_numbers(groups, ["name"], name="place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.struct("name", "digest").alias("row"))
    upper = _rounds(ordered)
    top = upper[-1].select("tree", none.alias("path"), F.lit(None).cast("string").alias("subroot"), "root")
    above = saved(_paths(upper, top).select(F.col("row.name").alias("tree"), "path", F.col("row.digest").alias("subroot"), "root"))
    return _paths(rounds, above).select("row.*", F.col("path").alias("proof"), "subroot", "root")


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node.cast("binary"), s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the lowest level up and from left to right."""
    levels = F.transform(proof, lambda s: F.concat(s["before"], s["after"]).cast("string"))
    return F.sha2(F.array_join(levels, "").cast("binary"), 256)
