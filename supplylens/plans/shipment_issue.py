"""Shipment documents for planned orders: numbered headers and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators.windows import sequence_numbers
from supplylens.plans.sql_common import LINES_CTE, with_ctes

SERIES = ["carrier_id", "transportation_mode", "planned_ship_date"]


def planned_quantities(lines: DataFrame, shipment_plan: DataFrame) -> DataFrame:
    """Each sales line's quantity over the planned shipments of its order.

    All shipments but the last get an equal whole share, the last gets the rest, and
    empty shares are dropped. Orders without a plan and lines without a positive
    quantity are skipped. An order has a handful of shipments, so its plan fits a row.
    """
    plans = shipment_plan.groupBy("order_id").agg(
        F.array_sort(F.collect_set(F.struct("shipment_seq", *SERIES))).alias("_plan"))
    rows = (lines.filter("quantity > 0").join(plans, "order_id")
            .select("*", F.size("_plan").alias("_n"), F.posexplode("_plan").alias("_at", "_shipment")))
    share = F.expr("quantity div _n")
    part = F.when(F.col("_at") == F.col("_n") - 1, F.col("quantity") - share * (F.col("_n") - 1)).otherwise(share)
    return (rows.withColumn("quantity", part.cast("bigint")).filter("quantity > 0")
            .select("order_id", "line_number", "product_id", "quantity", "location_id", "customer_id", "_shipment.*"))


def issue_shipments(lines: DataFrame, shipment_plan: DataFrame, folder: str) -> DataFrame:
    """Write ``folder/headers`` and ``folder/lines``, and return the lines.

    A header has ``shipment_id``, ``location_id`` and ``customer_id``. Ids number the
    shipments of a carrier, mode and date from 1 without gaps, in order of order id and
    sequence. Headers come from the lines, so none is without lines, and the lines are
    written last: a folder with complete lines has complete headers.
    """
    spark = lines.sparkSession
    parts = planned_quantities(lines, shipment_plan)
    documents = parts.select("order_id", "shipment_seq", *SERIES, "location_id", "customer_id").distinct()
    numbered = sequence_numbers(documents, ["order_id", "shipment_seq"], SERIES, name="_number")
    number = F.when(F.col("_number") < 1000, F.lpad(F.col("_number").cast("string"), 3, "0")).otherwise(
        F.col("_number").cast("string"))
    shipment_id = F.concat_ws("-", "carrier_id", "transportation_mode", F.date_format("planned_ship_date", "yyyyMMdd"), number)
    numbered.select(shipment_id.alias("shipment_id"), "order_id", "shipment_seq", "location_id", "customer_id").write.parquet(
        f"{folder}/headers")
    headers = spark.read.parquet(f"{folder}/headers").select("shipment_id", "order_id", "shipment_seq")
    parts.join(headers, ["order_id", "shipment_seq"]).select(
        "shipment_id", "order_id", "shipment_seq", "line_number", "product_id", "quantity", "planned_ship_date").write.parquet(
            f"{folder}/lines")
    return spark.read.parquet(f"{folder}/lines")


ISSUE_SHIPMENTS_SQL = with_ctes(LINES_CTE, """
plan AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY shipment_seq) AS k,
                COUNT(*) OVER (PARTITION BY order_id) AS n FROM (SELECT DISTINCT * FROM shipment_plan)),
parts AS (SELECT l.order_id, l.line_number, l.product_id, p.shipment_seq, p.carrier_id, p.transportation_mode,
                 p.planned_ship_date,
                 CASE WHEN k < n THEN l.quantity // n ELSE l.quantity - (n - 1) * (l.quantity // n) END AS quantity
          FROM lines l JOIN plan p ON p.order_id = l.order_id WHERE l.quantity > 0),
kept AS (SELECT *, dense_rank() OVER (PARTITION BY carrier_id, transportation_mode, planned_ship_date
                                      ORDER BY order_id, shipment_seq) AS number
         FROM parts WHERE quantity > 0)""") + """
SELECT concat_ws('-', carrier_id, transportation_mode, strftime(planned_ship_date, '%Y%m%d'),
                 CASE WHEN number < 1000 THEN lpad(CAST(number AS VARCHAR), 3, '0') ELSE CAST(number AS VARCHAR) END)
         AS shipment_id, order_id, shipment_seq, line_number, product_id, quantity, planned_ship_date
FROM kept
"""
