"""Dealer price master: list price per version, dealer discount and campaign months.

For every dealer-vehicle pair and price version, the version's list price is the
vehicle's base price times the version factor. A campaign month inside the version
doubles the dealer's discount for that month and splits the version into up to three
intervals (before, during, after), so the result has no gaps and no overlaps within
a version. Selling price = truncate(unrounded list price x (1 - discount)); ids come
from product, customer and start date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import condition_id
from supplylens.operators.lines import broadcast_if_bounded
from supplylens.sources.catalog import table_schema

# Price versions: (first day, last day, list-price factor on the base price). The
# base price is the latest year's; list prices rise 3% a year and are revised every
# two years, so the first version is base / 1.03^3 and the second 6% above it.
PRICE_VERSIONS: tuple[tuple[dt.date, dt.date, Decimal], ...] = (
    (dt.date(2022, 1, 1), dt.date(2023, 12, 31), Decimal(1) / Decimal("1.03") ** 3),
    (dt.date(2024, 1, 1), dt.date(2025, 12, 31), Decimal("1.06") / Decimal("1.03") ** 3),
)
CAMPAIGN_DISCOUNT_MULTIPLIER = 2


def build_price_calendar(pairs: DataFrame, base_prices: DataFrame, dealer_terms: DataFrame, campaigns: DataFrame,
                         versions: Sequence[tuple[dt.date, dt.date, Decimal]] = PRICE_VERSIONS,
                         currency: str = "JPY") -> DataFrame:
    """Price conditions for every (product, dealer) pair over every version.

    pairs        product_id, customer_id (e.g. the eligible dealer-vehicle pairs)
    base_prices  product_id, base_price
    dealer_terms customer_id, discount_rate, minimum_order_quantity
    campaigns    product_id, customer_id, campaign_month (any day of the month); each
                 one inside a version gets an interval of its own
    """
    vers = F.array(*[F.struct(F.lit(f).alias("v_from"), F.lit(t).alias("v_to"),
                              F.lit(k).cast("decimal(20,12)").alias("factor")) for f, t, k in versions])
    rows = (pairs.join(broadcast_if_bounded(base_prices), "product_id")
            .join(broadcast_if_bounded(dealer_terms), "customer_id")
            .select("*", F.explode(vers).alias("v")).select("*", "v.*").drop("v"))
    months = campaigns.select("product_id", "customer_id", F.trunc("campaign_month", "month").alias("c_month"))
    in_version = F.when(F.col("c_month").between(F.col("v_from"), F.col("v_to")), F.col("c_month"))
    chosen = (rows.join(months, ["product_id", "customer_id"], "left")
              .groupBy("product_id", "customer_id", "v_from", "v_to", "factor", "base_price", "discount_rate",
                       "minimum_order_quantity")
              .agg(F.array_sort(F.collect_set(in_version)).alias("months")))
    intervals = F.expr("""concat(
        array(struct(v_from AS f, coalesce(date_sub(get(months, 0), 1), v_to) AS t, false AS promo)),
        flatten(transform(months, (m, i) -> array(
            struct(m AS f, least(last_day(m), v_to) AS t, true AS promo),
            struct(date_add(least(last_day(m), v_to), 1) AS f,
                   coalesce(date_sub(get(months, i + 1), 1), v_to) AS t, false AS promo)))))""")
    parts = (chosen.select("*", F.explode(intervals).alias("i")).filter(F.col("i.f") <= F.col("i.t")))
    unrounded_list = F.col("base_price").cast("decimal(38,12)") * F.col("factor")
    discount = F.when(F.col("i.promo"), F.col("discount_rate") * CAMPAIGN_DISCOUNT_MULTIPLIER).otherwise(
        F.col("discount_rate")).cast("decimal(9,6)")
    values = {
        "price_condition_id": condition_id("product_id", "customer_id", F.col("i.f")),
        "product_id": F.col("product_id"), "customer_id": F.col("customer_id"),
        "list_price_ex_tax": unrounded_list.cast("bigint"),
        "selling_price_ex_tax": (unrounded_list * (F.lit(1) - discount)).cast("bigint"),
        "discount_rate": discount,
        "price_type": F.when(F.col("i.promo"), F.lit("promotional")).otherwise(F.lit("standard")),
        "minimum_order_quantity": F.col("minimum_order_quantity"), "currency": F.lit(currency),
        "valid_from": F.col("i.f"), "valid_to": F.col("i.t"),
    }
    schema = table_schema("price_condition")
    return parts.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
