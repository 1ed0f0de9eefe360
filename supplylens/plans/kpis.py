"""Gold KPI tables: margins, EV and safety shares, inventory rotation, EBITDA,
on-time shipment, supplier lead-time compliance and emergency freight share.

Revenue is quantity x tax-exclusive selling price by order month (dealer price with
standard-price fallback, unpriced lines add 0). Cost of goods sold is direct-material
purchase spend (``line_subtotal_ex_tax``) by PO month. Operating expenses are
indirect purchase spend plus gross payroll by pay period. Ratios run from 0 to 1,
are rounded to 6 places and are NULL on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import is_blank, norm_text, ratio, year_month, zero_if_null
from supplylens.operators.facts import (
    MONEY,
    gross_pay,
    material_spend,
    monthly_spend,
    po_lines,
    priced_order_lines,
    product_flags,
    product_names,
)
from supplylens.operators.lines import broadcast_if_bounded, order_lines
from supplylens.plans.sql_common import PAYROLL_CTE, PO_LINES_CTE, PRICED_CTE, LINES_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats


def _money(c):
    return zero_if_null(c).cast(MONEY)


def _priced(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
            priced: DataFrame | None) -> DataFrame:
    """Priced sales lines: ``priced`` when a caller already built them (e.g. once per Gold refresh)."""
    return priced if priced is not None else priced_order_lines(order_header, order_item, price_condition)


def _spend(po_header: DataFrame, po_item: DataFrame, spend: DataFrame | None) -> DataFrame:
    """The monthly purchases: ``spend`` when a caller already summed them."""
    return spend if spend is not None else monthly_spend(po_header, po_item)


# --------------------------------------------------------------------------- margins

def gross_margin_by_product(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                            po_header: DataFrame, po_item: DataFrame, product_master: DataFrame,
                            priced: DataFrame | None = None, spend: DataFrame | None = None) -> DataFrame:
    """Monthly revenue and gross margin rate per vehicle.

    One row per product and month with sales lines or direct spend; a missing side
    counts 0. gross_margin_rate = (revenue - direct spend) / revenue.
    """
    revenue = (_priced(order_header, order_item, price_condition, priced)
               .groupBy("product_id", "year_month").agg(F.sum("revenue").alias("revenue")))
    spend = material_spend(_spend(po_header, po_item, spend), "direct", by_product=True)
    both = revenue.join(spend, ["product_id", "year_month"], "full_outer")
    return (both.join(product_names(product_master), "product_id", "left")
            .select("product_id", "product_name", "year_month",
                    _money("revenue").alias("revenue"),
                    ratio(_money("revenue") - _money("spend"), _money("revenue")).alias("gross_margin_rate")))


GROSS_MARGIN_BY_PRODUCT_SQL = with_ctes(PRICED_CTE, PO_LINES_CTE, """
rev AS (SELECT product_id, year_month, SUM(revenue) AS revenue FROM priced GROUP BY ALL),
spend AS (SELECT product_id, strftime(order_date, '%Y-%m') AS year_month, SUM(line_subtotal_ex_tax) AS spend
          FROM po WHERE material_type = 'direct' AND product_id IS NOT NULL GROUP BY ALL),
k AS (SELECT COALESCE(r.product_id, s.product_id) AS product_id, COALESCE(r.year_month, s.year_month) AS year_month,
             COALESCE(r.revenue, 0) AS revenue, COALESCE(s.spend, 0) AS spend
      FROM rev r FULL JOIN spend s ON r.product_id = s.product_id AND r.year_month = s.year_month)""") + """
SELECT k.product_id, m.product_name, k.year_month, CAST(k.revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN k.revenue <> 0 THEN round(CAST(k.revenue - k.spend AS DOUBLE) / CAST(k.revenue AS DOUBLE), 6)
       END AS gross_margin_rate
FROM k LEFT JOIN product_master m ON k.product_id = m.product_id
"""


# --------------------------------------------------------------------------- mix shares

def _revenue_share(priced: DataFrame, flags: DataFrame, flag: str, keys: list[str], part_name: str,
                   share_name: str) -> DataFrame:
    lines = priced.join(flags, "product_id", "left")
    part = F.when(F.coalesce(F.col(flag), F.lit(False)), F.col("revenue")).otherwise(F.lit(0))
    return (lines.groupBy(*keys)
            .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"), F.sum(part).cast(MONEY).alias(part_name))
            .withColumn(share_name, ratio(part_name, "total_revenue")))


def ev_sales_share(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                   product_master: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Monthly share of revenue from electric vehicles (detail category EV)."""
    priced = _priced(order_header, order_item, price_condition, priced)
    return _revenue_share(priced, product_flags(product_master), "is_ev", ["year_month"], "ev_revenue",
                          "ev_sales_share")


def ev_sales_share_by_area(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                           product_master: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Monthly EV revenue share per fulfilling location (NULL location is its own group)."""
    priced = _priced(order_header, order_item, price_condition, priced)
    return _revenue_share(priced, product_flags(product_master), "is_ev", ["year_month", "location_id"],
                          "ev_revenue", "ev_sales_share")


def safety_adoption_rate(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                         product_master: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Monthly share of revenue from vehicles whose hierarchy ends in ``/adas``."""
    priced = _priced(order_header, order_item, price_condition, priced)
    return _revenue_share(priced, product_flags(product_master), "is_adas", ["year_month"],
                          "safety_equipped_revenue", "safety_equipment_adoption_rate")


def safety_adoption_rate_by_area(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                                 product_master: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Monthly safety-equipment revenue share per fulfilling location."""
    priced = _priced(order_header, order_item, price_condition, priced)
    return _revenue_share(priced, product_flags(product_master), "is_adas", ["year_month", "location_id"],
                          "safety_equipped_revenue", "safety_equipment_adoption_rate")


_FLAGS_CTE = """
flags AS (SELECT product_id, upper(trim(detail_category)) = 'EV' AS is_ev,
                 lower(trim(split_part(item_hierarchy, '/', len(string_split(item_hierarchy, '/'))))) = 'adas'
                   AS is_adas
          FROM product_master)"""


def _share_sql(flag: str, keys: str, part: str, share: str) -> str:
    return with_ctes(PRICED_CTE, _FLAGS_CTE) + f"""
SELECT {keys}, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(CASE WHEN COALESCE(f.{flag}, false) THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS {part},
       CASE WHEN SUM(revenue) <> 0 THEN round(CAST(SUM(CASE WHEN COALESCE(f.{flag}, false) THEN revenue ELSE 0 END)
            AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE), 6) END AS {share}
FROM priced p LEFT JOIN flags f ON p.product_id = f.product_id
GROUP BY {keys}
"""


EV_SALES_SHARE_SQL = _share_sql("is_ev", "year_month", "ev_revenue", "ev_sales_share")
EV_SALES_SHARE_BY_AREA_SQL = _share_sql("is_ev", "year_month, location_id", "ev_revenue", "ev_sales_share")
SAFETY_ADOPTION_RATE_SQL = _share_sql("is_adas", "year_month", "safety_equipped_revenue",
                                      "safety_equipment_adoption_rate")
SAFETY_ADOPTION_RATE_BY_AREA_SQL = _share_sql("is_adas", "year_month, location_id", "safety_equipped_revenue",
                                              "safety_equipment_adoption_rate")


# --------------------------------------------------------------------------- inventory rotation

def inventory_value(inventory_monthly: DataFrame, price_condition: DataFrame) -> DataFrame:
    """Each month-end stock row valued at its product's highest list price valid on the snapshot date.

    The price master is grouped per product into an array of its distinct (from, to,
    list price), however many dealers share them; each stock row filters it, so no stock row is duplicated by the range match.
    NULL quantity or no valid price gives 0.
    """
    prices = broadcast_if_bounded(
        price_condition.groupBy("product_id").agg(F.collect_set(F.struct(
            F.col("valid_from").alias("f"), F.col("valid_to").alias("t"),
            F.col("list_price_ex_tax").alias("p"))).alias("prices")), 1_000_000)
    d = F.col("snapshot_date")
    valid = F.filter(F.col("prices"), lambda c: (c["f"] <= d) & (c["t"].isNull() | (d <= c["t"])))
    best = F.array_max(F.transform(valid, lambda c: c["p"]))
    return (inventory_monthly.join(prices, "product_id", "left")
            .withColumn("inventory_value", F.coalesce(F.col("inventory_quantity") * best, F.lit(0)).cast(MONEY))
            .drop("prices"))


def _rotation(values: DataFrame, spend: DataFrame, keys: list[str]) -> DataFrame:
    value = values.groupBy(*keys).agg(F.sum("inventory_value").alias("inventory_value"))
    both = value.join(spend, keys, "full_outer")
    return both.select(*keys, _money("spend").alias("monthly_cogs"), _money("inventory_value").alias("inventory_value"),
                       F.round(ratio(_money("inventory_value"), _money("spend"), None) * 30.0, 6)
                       .alias("inventory_rotation_period"))


def inventory_rotation(inventory_monthly: DataFrame, price_condition: DataFrame, po_header: DataFrame,
                       po_item: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """Monthly inventory rotation in days: month-end stock value / direct spend x 30."""
    values = inventory_value(inventory_monthly, price_condition)
    return _rotation(values, material_spend(_spend(po_header, po_item, spend), "direct"), ["year_month"])


def inventory_rotation_by_product(inventory_monthly: DataFrame, price_condition: DataFrame, po_header: DataFrame,
                                  po_item: DataFrame, product_master: DataFrame,
                                  spend: DataFrame | None = None) -> DataFrame:
    """Monthly inventory rotation in days per vehicle."""
    values = inventory_value(inventory_monthly, price_condition)
    out = _rotation(values, material_spend(_spend(po_header, po_item, spend), "direct", by_product=True),
                    ["product_id", "year_month"])
    return (out.join(product_names(product_master), "product_id", "left")
            .select("product_id", "product_name", "year_month", "monthly_cogs", "inventory_value",
                    "inventory_rotation_period"))


_INV_VALUE_CTE = """
inv_val AS (
  SELECT i.*, COALESCE(i.inventory_quantity * (
           SELECT max(p.list_price_ex_tax) FROM price_condition p
           WHERE p.product_id = i.product_id AND p.valid_from <= i.snapshot_date
             AND (p.valid_to IS NULL OR i.snapshot_date <= p.valid_to)), 0) AS inventory_value
  FROM inventory_monthly i)"""


def _rotation_sql(keys: str, by_product: bool) -> str:
    prod_filter = "AND product_id IS NOT NULL" if by_product else ""
    join_on = " AND ".join(f"v.{k} = s.{k}" for k in keys.split(", "))
    sel = ", ".join(f"COALESCE(v.{k}, s.{k}) AS {k}" for k in keys.split(", "))
    body = with_ctes(PO_LINES_CTE, _INV_VALUE_CTE, f"""
val AS (SELECT {keys}, SUM(inventory_value) AS inventory_value FROM inv_val GROUP BY ALL),
spend AS (SELECT {keys.replace('year_month', "strftime(order_date, '%Y-%m') AS year_month")},
                 SUM(line_subtotal_ex_tax) AS spend
          FROM po WHERE material_type = 'direct' {prod_filter} GROUP BY ALL),
k AS (SELECT {sel}, COALESCE(s.spend, 0) AS spend, COALESCE(v.inventory_value, 0) AS inventory_value
      FROM val v FULL JOIN spend s ON {join_on})""")
    cols = "k.product_id, m.product_name, k.year_month" if by_product else "k.year_month"
    src = "k LEFT JOIN product_master m ON k.product_id = m.product_id" if by_product else "k"
    return body + f"""
SELECT {cols}, CAST(k.spend AS DECIMAL(38,2)) AS monthly_cogs,
       CAST(k.inventory_value AS DECIMAL(38,2)) AS inventory_value,
       CASE WHEN k.spend <> 0 THEN round(CAST(k.inventory_value AS DOUBLE) / CAST(k.spend AS DOUBLE) * 30, 6) END
         AS inventory_rotation_period
FROM {src}
"""


INVENTORY_ROTATION_SQL = _rotation_sql("year_month", False)
INVENTORY_ROTATION_BY_PRODUCT_SQL = _rotation_sql("product_id, year_month", True)


# --------------------------------------------------------------------------- EBITDA

def _amounts(sales: DataFrame, po_header: DataFrame, po_item: DataFrame, payroll_record: DataFrame,
             spend: DataFrame | None) -> DataFrame:
    """Revenue, direct spend and operating expenses as rows (year_month, product_id, overhead, revenue, direct, opex).

    Purchases are read once and each row's type decides what it counts as. ``overhead``
    marks what belongs to no vehicle: indirect purchases and pay.
    """
    zero = F.lit(0).cast(MONEY)
    none = F.lit(None).cast("string")
    revenue = sales.select("year_month", "product_id", F.lit(False).alias("overhead"), _money("revenue").alias("revenue"),
                           zero.alias("direct"), zero.alias("opex"))
    indirect = F.col("material_type") == "indirect"
    bought = (_spend(po_header, po_item, spend).filter(F.col("material_type").isin("direct", "indirect"))
              .select("year_month", F.when(~indirect, F.col("product_id")).alias("product_id"), indirect.alias("overhead"),
                      zero.alias("revenue"), F.when(indirect, zero).otherwise(_money("spend")).alias("direct"),
                      F.when(indirect, _money("spend")).otherwise(zero).alias("opex")))
    pay = gross_pay(payroll_record).select(F.col("payment_period").alias("year_month"), none.alias("product_id"),
                                           F.lit(True).alias("overhead"), zero.alias("revenue"), zero.alias("direct"),
                                           F.col("gross_pay").alias("opex"))
    return revenue.unionByName(bought).unionByName(pay)


def monthly_ebitda(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                   po_header: DataFrame, po_item: DataFrame, payroll_record: DataFrame,
                   priced: DataFrame | None = None, spend: DataFrame | None = None) -> DataFrame:
    """Monthly revenue, gross margin, operating expenses and EBITDA for the company.

    Signed monthly amounts from the three sources are unioned and summed in one
    aggregation, so a month present in any source gets a row, with 0 elsewhere.
    """
    sales = _priced(order_header, order_item, price_condition, priced)
    sums = _amounts(sales, po_header, po_item, payroll_record, spend).groupBy("year_month").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "direct", "opex")])
    margin = (F.col("revenue") - F.col("direct")).cast(MONEY)
    return sums.select("year_month", "revenue", margin.alias("gross_margin_amount"), F.col("opex").alias("operating_expenses"),
                       (margin - F.col("opex")).cast(MONEY).alias("ebitda"))


_EBITDA_PARTS_CTE = """
rev AS (SELECT year_month, SUM(revenue) AS revenue FROM priced GROUP BY ALL),
dir AS (SELECT strftime(order_date, '%Y-%m') AS year_month, SUM(line_subtotal_ex_tax) AS direct
        FROM po WHERE material_type = 'direct' GROUP BY ALL),
opx AS (SELECT year_month, SUM(amount) AS opex FROM (
          SELECT strftime(order_date, '%Y-%m') AS year_month, line_subtotal_ex_tax AS amount
          FROM po WHERE material_type = 'indirect'
          UNION ALL SELECT payment_period, gross_pay FROM pay) GROUP BY ALL),
months AS (SELECT year_month FROM rev UNION SELECT year_month FROM dir UNION SELECT year_month FROM opx),
mon AS (SELECT m.year_month, COALESCE(r.revenue, 0) AS revenue, COALESCE(d.direct, 0) AS direct,
               COALESCE(o.opex, 0) AS opex
        FROM months m LEFT JOIN rev r ON r.year_month = m.year_month LEFT JOIN dir d ON d.year_month = m.year_month
        LEFT JOIN opx o ON o.year_month = m.year_month)"""

MONTHLY_EBITDA_SQL = with_ctes(PRICED_CTE, PO_LINES_CTE, PAYROLL_CTE, _EBITDA_PARTS_CTE) + """
SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(revenue - direct AS DECIMAL(38,2))
         AS gross_margin_amount, CAST(opex AS DECIMAL(38,2)) AS operating_expenses,
       CAST(revenue - direct - opex AS DECIMAL(38,2)) AS ebitda
FROM mon
"""


def ebitda_by_product(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                      po_header: DataFrame, po_item: DataFrame, payroll_record: DataFrame,
                      product_master: DataFrame, priced: DataFrame | None = None,
                      spend: DataFrame | None = None) -> DataFrame:
    """Monthly EBITDA per vehicle, operating expenses allocated by revenue share.

    A month with zero total revenue but with expenses gets one extra row with a NULL
    product holding all of them, so the months still sum to the company figure.
    Each month is a window over one row per vehicle.
    """
    sales = _priced(order_header, order_item, price_condition, priced)
    # Direct purchases without a vehicle count for the company, but for no vehicle.
    bought = _spend(po_header, po_item, spend).filter((F.col("material_type") == "indirect") | F.col("product_id").isNotNull())
    rows = (_amounts(sales, po_header, po_item, payroll_record, bought)
            .groupBy("year_month", "product_id", "overhead")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "direct", "opex")]))
    # Rows without a month have nothing in common, so no expenses are shared among them.
    month = Window.partitionBy("year_month")
    of_month = {c: F.when(F.col("year_month").isNotNull(), F.sum(c).over(month)).otherwise(0).cast(MONEY) for c in ("revenue", "opex")}
    rows = rows.withColumns({"_revenue": of_month["revenue"], "_opex": of_month["opex"]})
    share = F.when(F.col("_revenue") != 0, F.round(F.col("_opex") * F.col("revenue") / F.col("_revenue"), 2)).otherwise(0)
    out = (rows.filter(~F.col("overhead") | ((F.col("_revenue") == 0) & (F.col("opex") != 0)))
           .withColumn("operating_expenses", F.when(F.col("overhead"), F.col("opex")).otherwise(share).cast(MONEY)))
    margin = (F.col("revenue") - F.col("direct")).cast(MONEY)
    return (out.join(product_names(product_master), "product_id", "left")
            .select("product_id", "product_name", "year_month", "revenue", margin.alias("gross_margin_amount"),
                    "operating_expenses", (margin - F.col("operating_expenses")).cast(MONEY).alias("ebitda")))


EBITDA_BY_PRODUCT_SQL = with_ctes(PRICED_CTE, PO_LINES_CTE, PAYROLL_CTE, """
rev AS (SELECT product_id, year_month, SUM(revenue) AS revenue FROM priced GROUP BY ALL),
spend AS (SELECT product_id, strftime(order_date, '%Y-%m') AS year_month, SUM(line_subtotal_ex_tax) AS spend
          FROM po WHERE material_type = 'direct' AND product_id IS NOT NULL GROUP BY ALL),
rows_ AS (SELECT COALESCE(r.product_id, s.product_id) AS product_id, COALESCE(r.year_month, s.year_month) AS year_month,
                 COALESCE(r.revenue, 0) AS revenue, COALESCE(s.spend, 0) AS spend
          FROM rev r FULL JOIN spend s ON r.product_id = s.product_id AND r.year_month = s.year_month),
opx AS (SELECT year_month, SUM(amount) AS opex FROM (
          SELECT strftime(order_date, '%Y-%m') AS year_month, line_subtotal_ex_tax AS amount
          FROM po WHERE material_type = 'indirect'
          UNION ALL SELECT payment_period, gross_pay FROM pay) GROUP BY ALL),
mrev AS (SELECT year_month, SUM(revenue) AS month_revenue FROM rows_ GROUP BY ALL),
months AS (SELECT COALESCE(m.year_month, o.year_month) AS year_month, COALESCE(m.month_revenue, 0) AS month_revenue,
                  COALESCE(o.opex, 0) AS month_opex FROM mrev m FULL JOIN opx o ON m.year_month = o.year_month),
alloc AS (
  SELECT r.product_id, r.year_month, r.revenue, r.spend,
         CASE WHEN mo.month_revenue <> 0
              THEN round(CAST(mo.month_opex AS DOUBLE) * CAST(r.revenue AS DOUBLE) / CAST(mo.month_revenue AS DOUBLE), 2)
              ELSE 0 END AS opex
  FROM rows_ r LEFT JOIN months mo ON r.year_month = mo.year_month
  UNION ALL
  SELECT NULL, year_month, 0, 0, month_opex FROM months WHERE month_revenue = 0 AND month_opex <> 0)""") + """
SELECT a.product_id, m.product_name, a.year_month, CAST(a.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(a.revenue - a.spend AS DECIMAL(38,2)) AS gross_margin_amount,
       CAST(a.opex AS DECIMAL(38,2)) AS operating_expenses,
       CAST(a.revenue - a.spend - CAST(a.opex AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS ebitda
FROM alloc a LEFT JOIN product_master m ON a.product_id = m.product_id
"""


# --------------------------------------------------------------------------- service levels

def line_shipped_by_promise(lines: DataFrame, shipment_item: DataFrame) -> DataFrame:
    """Each line with ``on_time``: shipped quantity by its promised time covers its quantity.

    Shipments are first summed per (order, line, dispatch time), then joined to the
    lines on (order, line); the per-line sum reuses the join's partitioning.
    """
    ships = (drop_repeats(shipment_item, "shipment_item")
             .groupBy("order_id", "line_number", "actual_ship_timestamp")
             .agg(F.sum("quantity").alias("shipped")))
    line_cols = lines.columns
    joined = lines.join(ships, ["order_id", "line_number"], "left")
    in_time = F.when(F.col("actual_ship_timestamp") <= F.col("promised_delivery_date"), F.col("shipped"))
    per_line = joined.groupBy(*line_cols).agg(F.coalesce(F.sum(in_time), F.lit(0)).alias("shipped_by_promise"))
    on_time = (F.col("promised_delivery_date").isNotNull() & F.col("quantity").isNotNull()
               & (F.col("shipped_by_promise") >= F.col("quantity")))
    return per_line.withColumn("on_time", F.coalesce(on_time, F.lit(False)))


def on_time_shipment_rate(order_header: DataFrame, order_item: DataFrame, shipment_item: DataFrame,
                          product_master: DataFrame) -> DataFrame:
    """Per vehicle and order month: orders, orders fully dispatched by the promised time, rate."""
    lines = order_lines(order_header, order_item)
    per_line = line_shipped_by_promise(lines, shipment_item)
    per_order = (per_line.groupBy("product_id", "year_month", "order_id")
                 .agg(F.bool_and("on_time").alias("on_time")))
    out = (per_order.groupBy("product_id", "year_month")
           .agg(F.count("*").alias("orders_received"), F.count_if("on_time").alias("orders_shipped"))
           .withColumn("on_time_delivery_rate", ratio("orders_shipped", "orders_received")))
    return (out.join(product_names(product_master), "product_id", "left")
            .select("product_id", "product_name", "year_month", "orders_received", "orders_shipped",
                    "on_time_delivery_rate"))


ON_TIME_SHIPMENT_RATE_SQL = with_ctes(LINES_CTE, """
ship AS (SELECT DISTINCT * FROM shipment_item),
per_line AS (
  SELECT l.line_key, l.order_id, l.product_id, l.year_month,
         (l.promised_delivery_date IS NOT NULL AND l.quantity IS NOT NULL AND
          COALESCE((SELECT SUM(s.quantity) FROM ship s WHERE s.order_id = l.order_id
                    AND s.line_number = l.line_number AND s.actual_ship_timestamp <= l.promised_delivery_date), 0)
          >= l.quantity) AS on_time
  FROM lines l),
per_order AS (SELECT product_id, year_month, order_id, bool_and(COALESCE(on_time, false)) AS on_time
              FROM per_line GROUP BY ALL)""") + """
SELECT o.product_id, m.product_name, o.year_month, COUNT(*) AS orders_received,
       COUNT(*) FILTER (WHERE on_time) AS orders_shipped,
       round(CAST(COUNT(*) FILTER (WHERE on_time) AS DOUBLE) / COUNT(*), 6) AS on_time_delivery_rate
FROM per_order o LEFT JOIN product_master m ON o.product_id = m.product_id
GROUP BY o.product_id, m.product_name, o.year_month
"""


def supplier_lead_time_compliance(po_header: DataFrame, po_item: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per supplier, part, vehicle and PO month: POs, on-time receipts and the rate.

    A PO counts as received on time for a group when any of its lines there was
    received no later than the expected delivery date. POs are first reduced per
    group, so both counts come from one plain aggregation.
    """
    lines = (po_lines(po_header, po_item, ["material_id", "material_name", "product_id", "received_date"],
                      ("order_date", "expected_delivery_date", "supplier_id", "supplier_name"))
             .filter(~is_blank("material_id"))
             .withColumn("year_month", year_month("order_date")))
    keys = ["supplier_id", "material_id", "product_id", "year_month"]
    on_time = F.coalesce(F.col("received_date") <= F.col("expected_delivery_date"), F.lit(False))
    per_po = lines.groupBy(*keys, "purchase_order_id").agg(
        F.bool_or(on_time).alias("on_time"), F.min("supplier_name").alias("supplier_name"),
        F.min("material_name").alias("material_name"))
    out = per_po.groupBy(*keys).agg(
        F.count("*").alias("purchase_orders_count"), F.count_if("on_time").alias("receipts_count"),
        F.min("supplier_name").alias("supplier_name"), F.min("material_name").alias("part_name"))
    return (out.join(product_names(product_master), "product_id", "left")
            .select("supplier_id", "supplier_name", F.col("material_id").alias("part_id"), "part_name", "product_id",
                    "product_name", "year_month", "purchase_orders_count", "receipts_count",
                    ratio("receipts_count", "purchase_orders_count").alias("inbound_lead_time_compliance_rate")))


SUPPLIER_LEAD_TIME_COMPLIANCE_SQL = with_ctes(PO_LINES_CTE) + """
SELECT p.supplier_id, MIN(p.supplier_name) AS supplier_name, p.material_id AS part_id,
       MIN(p.material_name) AS part_name, p.product_id, m.product_name,
       strftime(p.order_date, '%Y-%m') AS year_month,
       COUNT(DISTINCT p.purchase_order_id) AS purchase_orders_count,
       COUNT(DISTINCT p.purchase_order_id) FILTER (WHERE p.received_date <= p.expected_delivery_date)
         AS receipts_count,
       round(CAST(COUNT(DISTINCT p.purchase_order_id) FILTER (WHERE p.received_date <= p.expected_delivery_date)
             AS DOUBLE) / COUNT(DISTINCT p.purchase_order_id), 6) AS inbound_lead_time_compliance_rate
FROM po p LEFT JOIN product_master m ON p.product_id = m.product_id
WHERE p.material_id IS NOT NULL AND trim(p.material_id) <> ''
GROUP BY p.supplier_id, p.material_id, p.product_id, m.product_name, strftime(p.order_date, '%Y-%m')
"""


# --------------------------------------------------------------------------- freight

def emergency_transport_share(transport_cost: DataFrame) -> DataFrame:
    """Monthly share of transport cost spent on expedite shipping, by billing month."""
    costs = drop_repeats(transport_cost.select("cost_id", "cost_type", "cost_amount", "billing_date"),
                         "transport_cost")
    expedite = F.when(norm_text("cost_type") == "expedite", F.col("cost_amount")).otherwise(F.lit(0))
    return (costs.groupBy(year_month("billing_date").alias("year_month"))
            .agg(F.sum("cost_amount").cast(MONEY).alias("transportation_cost_total"),
                 F.sum(expedite).cast(MONEY).alias("emergency_transportation_cost_total"))
            .withColumn("emergency_transportation_cost_share",
                        ratio("emergency_transportation_cost_total", "transportation_cost_total")))


EMERGENCY_TRANSPORT_SHARE_SQL = """
WITH tc AS (SELECT DISTINCT * FROM transport_cost)
SELECT strftime(billing_date, '%Y-%m') AS year_month,
       CAST(SUM(cost_amount) AS DECIMAL(38,2)) AS transportation_cost_total,
       CAST(SUM(CASE WHEN lower(trim(cost_type)) = 'expedite' THEN cost_amount ELSE 0 END) AS DECIMAL(38,2))
         AS emergency_transportation_cost_total,
       CASE WHEN SUM(cost_amount) <> 0 THEN round(CAST(SUM(CASE WHEN lower(trim(cost_type)) = 'expedite'
            THEN cost_amount ELSE 0 END) AS DOUBLE) / CAST(SUM(cost_amount) AS DOUBLE), 6) END
         AS emergency_transportation_cost_share
FROM tc GROUP BY 1
"""
