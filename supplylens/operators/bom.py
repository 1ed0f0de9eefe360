"""Bill-of-materials explosion.

The bill of materials is a reference table (thousands of rows) while sales lines
grow with the business, so the BOM side is expanded and broadcast when its size is
proven small, and sales are aggregated to (product, site, month) before any
multi-level explosion.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import zero_if_null
from supplylens.operators.lines import broadcast_if_bounded, settled

BOM_BROADCAST_ROWS = 2_000_000


def explode_bom(lines: DataFrame, bom_line: DataFrame, extra_line_cols: Sequence[str] = (),
                extra_bom_cols: Sequence[str] = ()) -> DataFrame:
    """One row per sales line and matching BOM row at the fulfilling plant.

    Matches on product and site = order location. required_quantity =
    trunc(quantity x component_quantity_per) (NULL quantity gives NULL). A component
    listed twice yields two rows; lines without a bill are left out.
    """
    bom = broadcast_if_bounded(bom_line.select(
        "product_id", F.col("site_id").alias("location_id"), "bom_id", "component_product_id",
        "component_quantity_per", *extra_bom_cols), BOM_BROADCAST_ROWS)
    joined = lines.join(bom, ["product_id", "location_id"], "inner")
    required = (F.col("quantity") * F.col("component_quantity_per")).cast("bigint")
    return joined.select("order_id", "line_number", "product_id", F.col("location_id").alias("site_id"), "bom_id",
                         "component_product_id", required.alias("required_quantity"), *extra_line_cols,
                         *extra_bom_cols)


def lines_without_bom(lines: DataFrame, bom_line: DataFrame) -> DataFrame:
    """Sales lines whose product has no bill of materials at the fulfilling plant."""
    keys = bom_line.select("product_id", F.col("site_id").alias("location_id")).distinct()
    return lines.join(broadcast_if_bounded(keys, BOM_BROADCAST_ROWS), ["product_id", "location_id"], "left_anti")


class BomCycleError(ValueError):
    """The bill of materials contains a cycle, so it cannot be fully expanded."""


def assembly_levels(bom_line: DataFrame) -> list[DataFrame]:
    """The items with components of their own as (site_id, item), in an order that puts every item after all that contain it.

    Each element holds the items that only items of earlier elements contain. Raises
    ``BomCycleError`` when the items left over contain each other.
    """
    left = settled(bom_line.select("site_id", F.col("product_id").alias("item"), F.col("component_product_id").alias("part"))
                    .filter("item IS NOT NULL AND site_id IS NOT NULL").distinct())
    levels = []
    while not left.isEmpty():
        contained = left.select("site_id", F.col("part").alias("item")).distinct()
        tops = settled(left.select("site_id", "item").distinct().join(contained, ["site_id", "item"], "left_anti"))
        if tops.isEmpty():
            some = ", ".join(sorted({row["item"] for row in left.join(contained, ["site_id", "item"], "left_semi").take(10)}))
            raise BomCycleError(f"bill of materials has a cycle; among its items or their parts: {some}")
        levels.append(tops)
        left = settled(left.join(tops, ["site_id", "item"], "left_anti"))
    return levels


def leaf_requirements(needs: DataFrame, bom_line: DataFrame, keys: Sequence[str] = (), part_cols: Sequence[str] = ()) -> DataFrame:
    """Components without components of their own that ``needs`` (site_id, item, quantity) come to, with exact sums.

    Returns ``keys``, site_id, item, ``part_cols`` and quantity. Needs are kept apart by
    ``keys``. ``part_cols`` are columns of the BOM row that lists the component. Items are
    taken apart level by level, each after all that contain it, and equal ones are added
    up first: a part shared by many assemblies is one row, and is taken apart once. Items
    without a bill at their site are left out. Products are exact to twelve decimals.
    """
    levels = assembly_levels(bom_line)
    quantity = "decimal(24,12)"
    group = [*keys, "site_id", "item", *part_cols]
    types = dict(bom_line.dtypes)
    open_needs = needs.select(*keys, "site_id", "item", *[F.lit(None).cast(types[c]).alias(c) for c in part_cols],
                              F.col("quantity").cast(quantity).alias("quantity"))
    if not levels:
        return open_needs.limit(0)
    assemblies = broadcast_if_bounded(settled(reduce(DataFrame.unionByName, [
        level.withColumn("level", F.lit(n)) for n, level in enumerate(levels)])), BOM_BROADCAST_ROWS)
    parts = broadcast_if_bounded(bom_line.select(
        "site_id", F.col("product_id").alias("item"), F.col("component_product_id").alias("part"),
        F.col("component_quantity_per").cast("decimal(13,4)").alias("per"), *[F.col(c).alias(f"part_{c}") for c in part_cols]),
        BOM_BROADCAST_ROWS)
    open_needs = open_needs.join(assemblies, ["site_id", "item"])
    for n in range(len(levels)):
        here = open_needs.filter(F.col("level") == n).drop("level", *part_cols)
        found = (here.join(parts, ["site_id", "item"])
                 .select(*keys, "site_id", F.col("part").alias("item"), *[F.col(f"part_{c}").alias(c) for c in part_cols],
                         (F.col("quantity") * F.col("per")).cast(quantity).alias("quantity"))
                 .join(assemblies, ["site_id", "item"], "left"))
        # Who lists a part matters only where it is taken no further.
        found = found.withColumns({c: F.when(F.col("level").isNull(), F.col(c)) for c in part_cols})
        open_needs = settled(open_needs.filter(F.col("level").isNull() | (F.col("level") > n)).unionByName(found)
                              .groupBy(*group, "level").agg(F.sum("quantity").cast(quantity).alias("quantity")))
    return open_needs.select(*group, "quantity")


def flatten_bom(bom_line: DataFrame) -> DataFrame:
    """(product, site) -> leaf component and total quantity per unit, through every level."""
    one = bom_line.select("product_id", "site_id", F.col("product_id").alias("item"), F.lit(1).alias("quantity")).distinct()
    return leaf_requirements(one, bom_line, ["product_id"]).select(
        "product_id", "site_id", F.col("item").alias("component_product_id"), F.col("quantity").alias("per"))


def multi_level_requirements(lines: DataFrame, bom_line: DataFrame) -> DataFrame:
    """Leaf-component requirements per site, order month and component, exact decimals.

    Sales are first reduced to units per (product, site, month), then joined once
    with the flattened BOM.
    """
    demand = (lines.groupBy("product_id", F.col("location_id").alias("site_id"), "year_month")
              .agg(F.sum(zero_if_null("quantity")).alias("units")))
    flat = broadcast_if_bounded(flatten_bom(bom_line), BOM_BROADCAST_ROWS)
    need = demand.join(flat, ["product_id", "site_id"])
    return (need.groupBy("site_id", "year_month", "component_product_id")
            .agg(F.sum(F.col("units").cast("decimal(13,0)") * F.col("per")).cast("decimal(38,4)").alias("required_quantity")))
