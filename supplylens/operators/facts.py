"""Monthly facts shared by the KPI and report jobs.

Sales, purchases and payroll have different grains, so each is aggregated to the
output grain (month, or product and month) before any join: no fan-out, and every
aggregation runs with a map-side partial phase before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import norm_text, year_month, zero_if_null
from supplylens.operators.lines import broadcast_if_bounded, order_lines
from supplylens.operators.pricing import line_revenue, price_lines_with_default
from supplylens.sources.catalog import drop_repeats

MONEY = "decimal(38,2)"


def priced_order_lines(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame) -> DataFrame:
    """Order lines priced by the dealer rule with standard-price fallback, plus ``revenue``.

    revenue = quantity x tax-exclusive selling price; unpriced lines add 0.
    """
    lines = order_lines(order_header, order_item)
    return price_lines_with_default(lines, price_condition).withColumn("revenue", line_revenue())


def po_lines(po_header: DataFrame, po_item: DataFrame, columns: list[str],
             header_columns: tuple[str, ...] = ("order_date",)) -> DataFrame:
    """Purchase lines (exact repeats once) joined to their header; headerless lines drop."""
    item = drop_repeats(po_item.select("purchase_order_id", "line_number", *[c for c in columns
                                                                            if c not in ("purchase_order_id",
                                                                                         "line_number")]),
                        "po_item")
    header = po_header.select("purchase_order_id", *header_columns)
    return item.join(header, "purchase_order_id", "inner")


def monthly_spend(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Purchases summed once for every use: (year_month, product_id, material_type, spend), without tax.

    It has a row per vehicle and month, however many purchase lines there are, so
    company, vehicle and material figures are roll-ups of it.
    """
    return (po_lines(po_header, po_item, ["material_type", "product_id", "line_subtotal_ex_tax"])
            .groupBy(year_month("order_date").alias("year_month"), "product_id", "material_type")
            .agg(F.sum("line_subtotal_ex_tax").cast(MONEY).alias("spend")))


def material_spend(spend: DataFrame, material_type: str, by_product: bool = False) -> DataFrame:
    """``monthly_spend`` of one material type by month (and product).

    With ``by_product`` purchases without a vehicle are left out.
    """
    rows = spend.filter(F.col("material_type") == material_type)
    keys = ["year_month"]
    if by_product:
        rows = rows.filter(F.col("product_id").isNotNull())
        keys = ["product_id", "year_month"]
    return rows.groupBy(*keys).agg(F.sum("spend").cast(MONEY).alias("spend"))


def gross_pay(payroll_record: DataFrame) -> DataFrame:
    """Payroll rows (exact repeats once) with gross = base + overtime + allowances (NULL 0)."""
    rows = drop_repeats(payroll_record.select("payroll_id", "employee_id", "department", "payment_period",
                                              "base_salary", "overtime_pay", "allowances", "net_salary"),
                        "payroll_record")
    return rows.withColumn(
        "gross_pay",
        (zero_if_null("base_salary") + zero_if_null("overtime_pay") + zero_if_null("allowances")).cast(MONEY))


def product_names(product_master: DataFrame) -> DataFrame:
    """product_id -> product_name, marked for broadcast when provably small."""
    return broadcast_if_bounded(product_master.select("product_id", "product_name"))


def product_flags(product_master: DataFrame) -> DataFrame:
    """Per product: is_ev (detail category EV) and is_adas (hierarchy ends in /adas)."""
    last_segment = F.element_at(F.split(F.col("item_hierarchy"), "/", -1), -1)
    return broadcast_if_bounded(product_master.select(
        "product_id",
        (F.upper(F.trim(F.col("detail_category"))) == "EV").alias("is_ev"),
        (norm_text(last_segment) == "adas").alias("is_adas"),
    ))
