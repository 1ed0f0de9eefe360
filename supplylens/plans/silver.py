"""The Silver table of sales lines: one clean row per line, and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import dealer_region, vehicle_market
from supplylens.operators.lines import broadcast_if_bounded
from supplylens.plans.sales import LATEST_LINE_VERSION_SQL, latest_line_version
from supplylens.sources.catalog import drop_repeats


def conformed_sales_lines(order_header: DataFrame, order_item: DataFrame, product_master: DataFrame,
                          partner_master: DataFrame) -> DataFrame:
    """One row per order line with its header's data, units in base units, and ``issue``.

    ``issue`` names the first reference rule that a line breaks, and is NULL for clean
    lines. Product ids lose surrounding white space of any script and become upper-case.
    """
    lines = latest_line_version(order_item).withColumn(
        "product_id", F.upper(F.regexp_replace("product_id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    headers = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"), "order_header")
    products = broadcast_if_bounded(product_master.select(
        "product_id", "base_unit_quantity", vehicle_market("import_export_group").alias("_market"), F.lit(True).alias("_product")))
    partners = broadcast_if_bounded(partner_master.select(
        F.col("partner_id").alias("customer_id"), "partner_type", dealer_region("region").alias("_region")))
    rows = (lines.join(headers.withColumn("_header", F.lit(True)), "order_id", "left")
            .join(products, "product_id", "left").join(partners, "customer_id", "left"))
    wrong_market = F.col("_region").isin("domestic", "overseas") & (F.col("_market") != F.col("_region"))
    issue = (F.when(F.col("_header").isNull(), "no_header")
             .when(F.col("_product").isNull(), "unknown_product")
             .when(F.coalesce("quantity", F.lit(0)) <= 0, "bad_quantity")
             .when(F.col("partner_type").isNull(), "unknown_customer")
             .when(F.col("partner_type") != "dealer", "not_a_dealer")
             .when(wrong_market, "wrong_market"))
    return rows.select("order_id", "line_number", "product_id", "quantity",
                       (F.col("quantity") * F.col("base_unit_quantity")).alias("base_units"),
                       F.to_date("order_timestamp").alias("order_date"), "location_id", "customer_id", issue.alias("issue"))


def write_silver_sales_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write conformed lines in one pass, clean ones to ``folder/part=silver`` and others to ``folder/part=quarantine``.

    Returns both, read back.
    """
    part = F.when(F.col("issue").isNull(), "silver").otherwise("quarantine")
    lines.withColumn("part", part).write.partitionBy("part").parquet(folder)
    return lines.sparkSession.read.schema(lines.schema).parquet(folder).select(*lines.columns)


SILVER_SALES_LINES_SQL = f"""
WITH v AS ({LATEST_LINE_VERSION_SQL}),
l AS (SELECT * REPLACE (upper(regexp_replace(product_id, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS product_id) FROM v),
h AS (SELECT DISTINCT order_id, order_timestamp, location_id, customer_id FROM order_header),
p AS (SELECT product_id, base_unit_quantity,
             CASE WHEN lower(trim(import_export_group)) IN ('domestic', '国内') THEN 'domestic'
                  WHEN lower(trim(import_export_group)) IN ('export', '海外') THEN 'overseas' END AS market
      FROM product_master),
c AS (SELECT partner_id, partner_type, lower(trim(region)) AS region FROM partner_master)
SELECT l.order_id, l.line_number, l.product_id, l.quantity, l.quantity * p.base_unit_quantity AS base_units,
       CAST(h.order_timestamp AS DATE) AS order_date, h.location_id, h.customer_id,
       CASE WHEN h.order_id IS NULL THEN 'no_header' WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity' WHEN c.partner_id IS NULL THEN 'unknown_customer'
            WHEN c.partner_type <> 'dealer' THEN 'not_a_dealer'
            WHEN p.market IS NOT NULL AND c.region IN ('domestic', 'overseas') AND p.market <> c.region THEN 'wrong_market'
            END AS issue
FROM l LEFT JOIN h ON h.order_id = l.order_id LEFT JOIN p ON p.product_id = l.product_id
       LEFT JOIN c ON c.partner_id = h.customer_id
"""
