"""Sales lines: joined and priced lines, line versions, eligibility, derived dates and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.calendar import calendar_columns as add_calendar_columns
from supplylens.functions.columns import dealer_region, vehicle_market
from supplylens.operators.lines import broadcast_if_bounded, order_lines
from supplylens.operators.pricing import price_lines, price_lines_with_default
from supplylens.plans.sql_common import DEALER_PRICED_CTE, LINES_CTE, PRICED_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats

ORDER_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT order_id, line_number, product_id, quantity, promised_delivery_date, pricing_date, order_timestamp,
       location_id, customer_id, year_month FROM lines
"""


def dealer_priced_lines(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame) -> DataFrame:
    """Each sales line with the dealer-specific price valid on its pricing date (or NULL)."""
    priced = price_lines(order_lines(order_header, order_item), price_condition)
    return priced.select("order_id", "line_number", "product_id", "customer_id", "quantity", "price_condition_id",
                         "selling_price_ex_tax")


PRICE_LINES_SQL = with_ctes(DEALER_PRICED_CTE) + """
SELECT order_id, line_number, product_id, customer_id, quantity, price_condition_id, selling_price_ex_tax
FROM dealer_priced
"""


def default_priced_lines(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame) -> DataFrame:
    """Each sales line priced by the dealer rule, else the standard price, and which applied."""
    priced = price_lines_with_default(order_lines(order_header, order_item), price_condition)
    return priced.select("order_id", "line_number", "product_id", "customer_id", "quantity", "price_condition_id",
                         "selling_price_ex_tax", "list_price_ex_tax", "price_source")


PRICE_LINES_WITH_DEFAULT_SQL = with_ctes(PRICED_CTE) + """
SELECT order_id, line_number, product_id, customer_id, quantity, price_condition_id, selling_price_ex_tax,
       list_price_ex_tax, price_source FROM priced
"""


def latest_line_version(order_item: DataFrame) -> DataFrame:
    """One version per (order, line): greatest quantity, then smallest product, then latest dates.

    The window is partitioned by the line key, which holds only a few versions.
    """
    order = Window.partitionBy("order_id", "line_number").orderBy(
        F.col("quantity").desc_nulls_last(), F.col("product_id").asc(),
        F.col("promised_delivery_date").desc_nulls_last(), F.col("pricing_date").desc_nulls_last())
    return (order_item.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")
            .select("order_id", "line_number", "product_id", "quantity", "promised_delivery_date", "pricing_date"))


LATEST_LINE_VERSION_SQL = """
SELECT order_id, line_number, product_id, quantity, promised_delivery_date, pricing_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_number ORDER BY quantity DESC NULLS LAST, product_id,
                               promised_delivery_date DESC NULLS LAST, pricing_date DESC NULLS LAST) AS rn
  FROM order_item) WHERE rn = 1
"""


def eligible_products(partner_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """Dealer and vehicle pairs allowed to trade: equi-join on the normalised market."""
    dealers = (partner_master.filter(F.col("partner_type") == "dealer")
               .select("partner_id", dealer_region("region").alias("market"))
               .filter(F.col("market").isin("domestic", "overseas")))
    vehicles = (product_master.filter(F.col("item_group") == "finished_vehicle")
                .select("product_id", vehicle_market("import_export_group").alias("market"))
                .filter(F.col("market").isNotNull()))
    return dealers.join(broadcast_if_bounded(vehicles), "market").select("partner_id", "product_id", "market")


ELIGIBLE_PRODUCTS_SQL = """
WITH d AS (SELECT partner_id, lower(trim(region)) AS market FROM partner_master WHERE partner_type = 'dealer'),
v AS (SELECT product_id, CASE WHEN lower(trim(import_export_group)) IN ('domestic', '国内') THEN 'domestic'
                              WHEN lower(trim(import_export_group)) IN ('export', '海外') THEN 'overseas' END AS market
      FROM product_master WHERE item_group = 'finished_vehicle')
SELECT d.partner_id, v.product_id, v.market FROM d JOIN v ON d.market = v.market
"""


def order_calendar(order_header: DataFrame) -> DataFrame:
    """Each order with its date, year, month, month end, billing date and payday."""
    heads = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                         "order_header")
    return add_calendar_columns(heads, "order_timestamp").select(
        "order_id", "order_date", "year", "year_month", "month_end", "billing_date", "payday")


CALENDAR_COLUMNS_SQL = """
SELECT order_id, CAST(order_timestamp AS DATE) AS order_date, CAST(year(order_timestamp) AS INTEGER) AS year,
       strftime(order_timestamp, '%Y-%m') AS year_month, last_day(CAST(order_timestamp AS DATE)) AS month_end,
       last_day(date_trunc('month', CAST(order_timestamp AS DATE)) + INTERVAL 1 MONTH) AS billing_date,
       make_date(year(order_timestamp), month(order_timestamp), 25) AS payday
FROM (SELECT DISTINCT * FROM order_header)
"""

# Lead time in days from order to promised delivery, per fulfilling location.
LEAD_DAYS_BY_LOCATION: dict[str, int] = {"P01": 5, "P05": 30}
DEFAULT_LEAD_DAYS = 7


def derive_order_dates(order_header: DataFrame, order_item: DataFrame,
                       lead_days: dict[str, int] | None = None, default_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Promised delivery = order time + the location's lead time; pricing date = order date."""
    days_map = lead_days if lead_days is not None else LEAD_DAYS_BY_LOCATION
    lookup = F.create_map(*[x for k, v in days_map.items() for x in (F.lit(k), F.lit(v))])
    days = F.coalesce(F.try_element_at(lookup, F.col("location_id")), F.lit(default_days))
    lines = order_lines(order_header, order_item)
    promised = F.timestamp_add("DAY", days, F.col("order_timestamp"))
    return lines.select("order_id", "line_number", promised.alias("derived"),
                        F.to_date("order_timestamp").alias("pricing_date"),
                        F.col("promised_delivery_date").alias("_stored")).select(
        "order_id", "line_number", F.col("derived").alias("promised_delivery_date"), "pricing_date",
        F.coalesce(F.col("_stored") == F.col("derived"), F.lit(False)).alias("promised_matches"))


DERIVE_ORDER_DATES_SQL = with_ctes(LINES_CTE) + """
SELECT order_id, line_number,
       order_timestamp + to_days(CASE location_id WHEN 'P01' THEN 5 WHEN 'P05' THEN 30 ELSE 7 END)
         AS promised_delivery_date,
       CAST(order_timestamp AS DATE) AS pricing_date,
       COALESCE(promised_delivery_date = order_timestamp + to_days(CASE location_id WHEN 'P01' THEN 5
                WHEN 'P05' THEN 30 ELSE 7 END), false) AS promised_matches
FROM lines
"""


def enforce_minimum_order_quantity(order_header: DataFrame, order_item: DataFrame,
                                   price_condition: DataFrame) -> DataFrame:
    """Raise each line's quantity to the minimum order quantity of its price (1 when none)."""
    priced = price_lines_with_default(order_lines(order_header, order_item), price_condition)
    minimum = F.coalesce(F.col("minimum_order_quantity"), F.lit(1).cast("bigint"))
    q = F.col("quantity")
    new_q = F.when(q.isNull(), minimum).otherwise(F.greatest(q, minimum))
    return priced.select("order_id", "line_number", "product_id", q.alias("original_quantity"),
                         new_q.alias("quantity"), (q.isNull() | (new_q != q)).alias("changed"))


ENFORCE_MINIMUM_ORDER_QUANTITY_SQL = with_ctes(PRICED_CTE) + """
SELECT order_id, line_number, product_id, quantity AS original_quantity,
       CASE WHEN quantity IS NULL THEN COALESCE(minimum_order_quantity, 1)
            ELSE greatest(quantity, COALESCE(minimum_order_quantity, 1)) END AS quantity,
       quantity IS NULL OR greatest(quantity, COALESCE(minimum_order_quantity, 1)) <> quantity AS changed
FROM priced
"""


def first_lines_per_order(order_item: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every order, in line order (window per order)."""
    items = drop_repeats(order_item, "order_item")
    order = Window.partitionBy("order_id").orderBy("line_number", "product_id", F.col("quantity").asc_nulls_last())
    return (items.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= n)
            .select("order_id", "position", "line_number", "product_id", "quantity"))


FIRST_LINES_PER_ORDER_SQL = """
SELECT order_id, CAST(position AS INTEGER) AS position, line_number, product_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_number, product_id, quantity NULLS LAST) AS position
  FROM (SELECT DISTINCT * FROM order_item)) WHERE position <= 5
"""


def preview_rows(order_header: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` orders, sorted, with how many orders were left out.

    A top-n (``TakeOrderedAndProject``) keeps only n rows per task; the count of
    distinct orders is one aggregate joined to the n rows.
    """
    heads = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                         "order_header")
    top = heads.orderBy(F.col("order_timestamp").desc(), F.col("order_id").asc()).limit(n)
    order = Window.orderBy(F.col("order_timestamp").desc(), F.col("order_id").asc())  # at most n rows
    total = F.broadcast(heads.agg(F.count("*").alias("_total")).withColumn("_one", F.lit(1)))
    return (top.withColumn("position", F.row_number().over(order)).withColumn("_one", F.lit(1)).join(total, "_one")
            .select("position", "order_id", "order_timestamp", "customer_id",
                    F.greatest(F.col("_total") - F.lit(n), F.lit(0)).alias("rows_left")))


PREVIEW_ROWS_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_timestamp, customer_id FROM order_header)
SELECT CAST(row_number() OVER (ORDER BY order_timestamp DESC, order_id) AS INTEGER) AS position, order_id,
       order_timestamp, customer_id, greatest((SELECT COUNT(*) FROM h) - 20, 0) AS rows_left
FROM (SELECT * FROM h ORDER BY order_timestamp DESC, order_id LIMIT 20)
"""
