"""Purchase orders matched with their receipts and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import zero_if_null
from supplylens.plans.sql_common import PO_LINES_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats


def three_way_match(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Every purchase order with ordered and received units, amounts due and paid, and ``match_status``.

    The status names the first discrepancy on the way from order to receipt to payment.
    An order counts as received when each of its lines is. Lines are reduced to one row
    per order before the join, so an order with very many lines is no hot key.
    """
    lines = drop_repeats(po_item.select("purchase_order_id", "line_number", "quantity", "received_quantity",
                                        "line_total_incl_tax"), "po_item")
    per_order = lines.groupBy("purchase_order_id").agg(
        F.sum(zero_if_null("quantity")).alias("_ordered"), F.sum(zero_if_null("received_quantity")).alias("_received"),
        F.sum("line_total_incl_tax").alias("_total"),
        F.min(zero_if_null("received_quantity") >= zero_if_null("quantity")).alias("_complete"))
    rows = (po_header.select("purchase_order_id", "supplier_id", "order_status", "payment_amount")
            .join(per_order, "purchase_order_id", "left"))
    total = F.coalesce("_total", F.lit(0)).cast("decimal(38,2)")
    paid = F.coalesce("payment_amount", F.lit(0)).cast("decimal(18,2)")
    status = (F.when(F.col("_complete").isNull(), "no_lines")
              .when(paid > total, "overpaid")
              .when((paid > 0) & ~F.col("_complete"), "paid_before_receipt")
              .when((paid > 0) & (paid < total), "part_paid")
              .when(F.col("_complete") & (paid == 0) & (total > 0), "unpaid")
              .when(~F.col("_complete"), "open")
              .otherwise("matched"))
    return rows.select("purchase_order_id", "supplier_id", "order_status",
                       F.coalesce("_ordered", F.lit(0)).cast("bigint").alias("ordered_quantity"),
                       F.coalesce("_received", F.lit(0)).cast("bigint").alias("received_quantity"),
                       total.alias("lines_total"), paid.alias("payment_amount"), status.alias("match_status"))


THREE_WAY_MATCH_SQL = with_ctes(PO_LINES_CTE, """
sums AS (SELECT purchase_order_id, SUM(quantity) AS o, SUM(COALESCE(received_quantity, 0)) AS r,
                SUM(line_total_incl_tax) AS t,
                COUNT(*) FILTER (WHERE COALESCE(received_quantity, 0) < quantity) AS missing
         FROM po GROUP BY ALL),
m AS (SELECT h.purchase_order_id, h.supplier_id, h.order_status, COALESCE(o, 0) AS ordered_quantity,
             COALESCE(r, 0) AS received_quantity, COALESCE(t, 0) AS lines_total,
             COALESCE(h.payment_amount, 0) AS payment_amount, missing
      FROM po_header h LEFT JOIN sums s ON s.purchase_order_id = h.purchase_order_id)""") + """
SELECT * EXCLUDE (missing),
       CASE WHEN missing IS NULL THEN 'no_lines' WHEN payment_amount > lines_total THEN 'overpaid'
            WHEN payment_amount > 0 AND missing > 0 THEN 'paid_before_receipt'
            WHEN payment_amount > 0 AND payment_amount < lines_total THEN 'part_paid'
            WHEN missing = 0 AND payment_amount = 0 AND lines_total > 0 THEN 'unpaid'
            WHEN missing > 0 THEN 'open' ELSE 'matched' END AS match_status
FROM m
"""
