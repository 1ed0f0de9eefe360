"""Effective-dated price lookup (interval join) for sales lines.

A line takes the selling price of the condition with its product and customer whose
inclusive ``valid_from .. valid_to`` interval (NULL ``valid_to`` open) holds its
pricing date. When several match, the earliest ``valid_from`` wins, then the
earliest ``valid_to`` (open last), then the smallest id. Inverted intervals never
match. With a fallback, lines no dealer condition prices take the product's standard
price (customer NULL or ``DEFAULT``).

Plan: the price master is small next to the sales lines and grows with products x
dealers x price versions, not with sales. One running window turns the overlapping
intervals of each (product, customer) into disjoint price steps, kept as a sorted
array. Lines join that table on equality keys only, one match per line, and find their
step by a binary search. So no line is duplicated or scans its prices, no window
re-shuffles the lines to choose a winner, and the join is a broadcast hash join when
the master's size is proven small, else a sort-merge join that adaptive execution
splits on hot (dealer, vehicle) keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.operators.lines import is_bounded

# Customer ids that mark a product's standard price.
DEFAULT_CUSTOMER = "DEFAULT"

# Tables of price steps above this many rows are joined by shuffle, not broadcast.
CONDITION_BROADCAST_ROWS = 1_000_000


LAST_DAY = dt.date(9999, 12, 31)


def price_steps(conditions: DataFrame, keys: list[str]) -> DataFrame:
    """The conditions that ever win among those with equal ``keys``, each with the days ``_from`` .. ``_to`` when it does.

    Conditions are taken by precedence, so each wins from the day after the last one
    that an earlier one covers. The steps of a key don't overlap. Inverted intervals and
    those without a start never win.
    """
    until = F.coalesce(F.col("valid_to"), F.lit(LAST_DAY))
    order = Window.partitionBy(*keys).orderBy(
        "valid_from", F.col("valid_to").isNull(), "valid_to", "price_condition_id", "selling_price_ex_tax",
        "list_price_ex_tax", "minimum_order_quantity").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("_to").over(order)
    start = F.when(covered.isNull(), F.col("valid_from")).otherwise(F.greatest(F.col("valid_from"), F.date_add(covered, 1)))
    return (conditions.withColumn("_to", until).filter(F.col("valid_from") <= F.col("_to"))
            .withColumn("_from", start).filter(F.col("_from") <= F.col("_to")))


def _step() -> Column:
    return F.struct(F.col("_from").alias("from"), F.col("_to").alias("to"), "price_condition_id", "selling_price_ex_tax",
                    "list_price_ex_tax", "minimum_order_quantity")


def _jumps(steps: str) -> Column:
    """The strides of a binary search in an array: the powers of two up to its size, the largest first."""
    bits = F.floor(F.log2(F.greatest(F.size(steps), F.lit(1)))).cast("int")
    return F.transform(F.sequence(bits, F.lit(0), F.lit(-1)), lambda b: F.pow(F.lit(2), b).cast("int"))


def dealer_steps(conditions: DataFrame) -> DataFrame:
    """(product_id, customer_id) -> the sorted price steps, and the strides to search them."""
    keys = ["product_id", "customer_id"]
    return (price_steps(conditions.filter(F.col("customer_id").isNotNull()), keys)
            .groupBy(*keys).agg(F.array_sort(F.collect_list(_step())).alias("dealer_steps"))
            .withColumn("dealer_jumps", _jumps("dealer_steps")))


def default_steps(conditions: DataFrame) -> DataFrame:
    """product_id -> the sorted steps of its standard price, and the strides to search them."""
    standard = conditions.filter(F.col("customer_id").isNull() | (F.col("customer_id") == DEFAULT_CUSTOMER))
    steps = price_steps(standard, ["product_id"]).groupBy("product_id").agg(F.array_sort(F.collect_list(_step())).alias("default_steps"))
    return (conditions.select("product_id").distinct().join(steps, "product_id", "left")
            .select("product_id", "default_steps", _jumps("default_steps").alias("default_jumps"), F.lit(True).alias("has_condition")))


def step_on(steps: str, jumps: str, on_date: Column) -> Column:
    """The step that holds ``on_date``, found by a binary search; NULL when none does."""
    before = F.aggregate(F.col(jumps), F.lit(0), lambda at, jump: F.when(
        F.get(F.col(steps), at + jump - 1)["from"] <= on_date, at + jump).otherwise(at))
    step = F.get(F.col(steps), before - 1)
    return F.when(on_date <= step["to"], step)


def _maybe_broadcast(steps: DataFrame, small: bool | None, conditions: DataFrame, max_rows: int) -> DataFrame:
    # The grouped table never has more rows than the price master, so a bound on the
    # master (a column-free count of the raw table, no aggregation) bounds it too.
    if small is None:
        small = is_bounded(conditions, max_rows)
    return F.broadcast(steps) if small else steps


def attach_dealer_price(lines: DataFrame, conditions: DataFrame, date_col: str = "pricing_date",
                        max_broadcast_rows: int = CONDITION_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Add a ``dealer_price`` struct column: the dealer condition valid on ``date_col``."""
    steps = _maybe_broadcast(dealer_steps(conditions), small, conditions, max_broadcast_rows)
    return (lines.join(steps, ["product_id", "customer_id"], "left")
            .withColumn("dealer_price", step_on("dealer_steps", "dealer_jumps", F.col(date_col)))
            .drop("dealer_steps", "dealer_jumps"))


def attach_default_price(lines: DataFrame, conditions: DataFrame, date_col: str = "pricing_date",
                         max_broadcast_rows: int = CONDITION_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Add ``default_price`` (standard condition valid on the date) and ``has_condition``."""
    steps = _maybe_broadcast(default_steps(conditions), small, conditions, max_broadcast_rows)
    return (lines.join(steps, ["product_id"], "left")
            .withColumn("default_price", step_on("default_steps", "default_jumps", F.col(date_col)))
            .withColumn("has_condition", F.coalesce(F.col("has_condition"), F.lit(False)))
            .drop("default_steps", "default_jumps"))


def price_lines(lines: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each line with the dealer-specific price valid on its pricing date, or NULL.

    Keeps the row count. Adds ``price_condition_id`` and ``selling_price_ex_tax``.
    """
    priced = attach_dealer_price(lines, conditions)
    return (priced.withColumn("price_condition_id", F.col("dealer_price.price_condition_id"))
            .withColumn("selling_price_ex_tax", F.col("dealer_price.selling_price_ex_tax"))
            .drop("dealer_price"))


def price_lines_with_default(lines: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each line priced by the dealer rule, falling back to the standard price.

    Adds ``price_condition_id``, ``selling_price_ex_tax``, ``list_price_ex_tax``,
    ``minimum_order_quantity``, ``price_source`` ('customer', 'default' or NULL) and
    ``has_condition`` (whether the product has any price row at all).
    """
    small = is_bounded(conditions, CONDITION_BROADCAST_ROWS)
    priced = attach_default_price(attach_dealer_price(lines, conditions, small=small), conditions, small=small)
    chosen = F.coalesce(F.col("dealer_price"), F.col("default_price"))
    return (priced.withColumn("_price", chosen)
            .withColumn("price_source", F.when(F.col("dealer_price").isNotNull(), F.lit("customer"))
                        .when(F.col("default_price").isNotNull(), F.lit("default")))
            .withColumn("price_condition_id", F.col("_price.price_condition_id"))
            .withColumn("selling_price_ex_tax", F.col("_price.selling_price_ex_tax"))
            .withColumn("list_price_ex_tax", F.col("_price.list_price_ex_tax"))
            .withColumn("minimum_order_quantity", F.col("_price.minimum_order_quantity"))
            .drop("_price", "dealer_price", "default_price"))


def line_revenue(quantity: str = "quantity", price: str = "selling_price_ex_tax") -> Column:
    """quantity x price; unpriced lines and NULL quantities add 0."""
    return F.coalesce(F.col(quantity) * F.col(price), F.lit(0).cast("decimal(38,2)"))
