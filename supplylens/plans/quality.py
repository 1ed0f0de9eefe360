"""Reconciliation and data-quality checks.

Each check returns keyed violation rows (or per-key comparisons); the summary jobs
aggregate them. Checks read whole tables and never sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import (
    condition_id,
    dealer_region,
    delivery_status,
    is_blank,
    pct,
    ratio,
    trunc_yen,
    vehicle_market,
    zero_if_null,
)
from supplylens.operators.facts import MONEY
from supplylens.operators.lines import broadcast_if_bounded, order_lines
from supplylens.operators.pricing import price_lines_with_default
from supplylens.plans.sql_common import LINES_CTE, PRICED_CTE, with_ctes
from supplylens.sources.catalog import PRIMARY_KEYS, drop_repeats, table_schema


def _headers(order_header: DataFrame) -> DataFrame:
    return drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                        "order_header")


def _norm_product(c: str = "product_id"):
    return F.upper(F.trim(F.col(c)))


# --------------------------------------------------------------------------- orders vs shipments

def shipment_coverage(order_header: DataFrame, shipment_item: DataFrame) -> DataFrame:
    """Orders with no shipment line at all."""
    shipped = shipment_item.select("order_id")
    return (_headers(order_header).join(shipped, "order_id", "left_anti")
            .select("order_id", "order_timestamp", "customer_id"))


SHIPMENT_COVERAGE_SQL = """
SELECT DISTINCT order_id, order_timestamp, customer_id FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM shipment_item s WHERE s.order_id = h.order_id)
"""


def _shipped_quantities(shipment_item: DataFrame, keys: list[str]) -> DataFrame:
    ships = drop_repeats(shipment_item, "shipment_item").withColumn("product_id", _norm_product())
    return ships.groupBy(*keys).agg(F.sum("quantity").alias("shipped_quantity"))


def _compare(ordered: DataFrame, shipped: DataFrame, keys: list[str]) -> DataFrame:
    out = ordered.join(shipped, keys, "left").withColumn("shipped_quantity", zero_if_null("shipped_quantity"))
    diff = F.col("shipped_quantity") - F.col("ordered_quantity")
    return out.select(*keys, "ordered_quantity", "shipped_quantity", diff.alias("difference"),
                      (diff == 0).alias("matched"))


def reconcile_line_quantities(order_item: DataFrame, shipment_item: DataFrame) -> DataFrame:
    """Ordered against shipped quantity per (order, line, product); shipped absent = 0."""
    keys = ["order_id", "line_number", "product_id"]
    ordered = (drop_repeats(order_item, "order_item")
               .withColumn("product_id", _norm_product())
               .groupBy(*keys).agg(F.sum(zero_if_null("quantity")).alias("ordered_quantity")))
    return _compare(ordered, _shipped_quantities(shipment_item, keys), keys)


RECONCILE_LINE_QUANTITIES_SQL = """
WITH o AS (SELECT order_id, line_number, upper(trim(product_id)) AS product_id,
                  SUM(COALESCE(quantity, 0)) AS ordered_quantity
           FROM (SELECT DISTINCT * FROM order_item) GROUP BY ALL),
s AS (SELECT order_id, line_number, upper(trim(product_id)) AS product_id, SUM(quantity) AS shipped_quantity
      FROM (SELECT DISTINCT * FROM shipment_item) GROUP BY ALL)
SELECT o.order_id, o.line_number, o.product_id, o.ordered_quantity, COALESCE(s.shipped_quantity, 0) AS shipped_quantity,
       COALESCE(s.shipped_quantity, 0) - o.ordered_quantity AS difference,
       COALESCE(s.shipped_quantity, 0) - o.ordered_quantity = 0 AS matched
FROM o LEFT JOIN s ON o.order_id = s.order_id AND o.line_number = s.line_number AND o.product_id = s.product_id
"""


def reconcile_product_quantities(order_header: DataFrame, order_item: DataFrame,
                                 shipment_item: DataFrame) -> DataFrame:
    """Ordered against shipped quantity per (order, product), for orders with a header."""
    keys = ["order_id", "product_id"]
    items = (drop_repeats(order_item, "order_item")
             .join(order_header.select("order_id"), "order_id", "left_semi"))
    ordered = (items.withColumn("product_id", _norm_product())
               .groupBy(*keys).agg(F.sum(zero_if_null("quantity")).alias("ordered_quantity")))
    return _compare(ordered, _shipped_quantities(shipment_item, keys), keys)


RECONCILE_PRODUCT_QUANTITIES_SQL = """
WITH o AS (SELECT order_id, upper(trim(product_id)) AS product_id, SUM(COALESCE(quantity, 0)) AS ordered_quantity
           FROM (SELECT DISTINCT * FROM order_item) i
           WHERE EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = i.order_id) GROUP BY ALL),
s AS (SELECT order_id, upper(trim(product_id)) AS product_id, SUM(quantity) AS shipped_quantity
      FROM (SELECT DISTINCT * FROM shipment_item) GROUP BY ALL)
SELECT o.order_id, o.product_id, o.ordered_quantity, COALESCE(s.shipped_quantity, 0) AS shipped_quantity,
       COALESCE(s.shipped_quantity, 0) - o.ordered_quantity AS difference,
       COALESCE(s.shipped_quantity, 0) - o.ordered_quantity = 0 AS matched
FROM o LEFT JOIN s ON o.order_id = s.order_id AND o.product_id = s.product_id
"""


def shipment_chronology(order_header: DataFrame, shipment_item: DataFrame) -> DataFrame:
    """Per (order, shipment) with an order header: does the shipment leave after the order?"""
    first = (shipment_item.groupBy("order_id", "shipment_id")
             .agg(F.min("actual_ship_timestamp").alias("first_ship_timestamp")))
    out = first.join(_headers(order_header).select("order_id", "order_timestamp"), "order_id", "inner")
    lag = F.timestamp_diff("MICROSECOND", F.col("order_timestamp"), F.col("first_ship_timestamp")) / 3.6e9
    return out.select("order_id", "shipment_id", "order_timestamp", "first_ship_timestamp",
                      (F.col("first_ship_timestamp") >= F.col("order_timestamp")).alias("valid"),
                      lag.cast("double").alias("lag_hours"))


SHIPMENT_CHRONOLOGY_SQL = """
WITH f AS (SELECT order_id, shipment_id, MIN(actual_ship_timestamp) AS first_ship_timestamp
           FROM shipment_item GROUP BY ALL),
h AS (SELECT DISTINCT order_id, order_timestamp FROM order_header)
SELECT f.order_id, f.shipment_id, h.order_timestamp, f.first_ship_timestamp,
       f.first_ship_timestamp >= h.order_timestamp AS valid,
       date_diff('microsecond', h.order_timestamp, f.first_ship_timestamp) / 3.6e9 AS lag_hours
FROM f JOIN h ON f.order_id = h.order_id
"""


def split_shipment_orders(order_item: DataFrame, shipment_item: DataFrame) -> DataFrame:
    """Orders sent in more than one shipment, with shipment and line counts; every order."""
    ships = (drop_repeats(shipment_item, "shipment_item").groupBy("order_id")
             .agg(F.count_distinct("shipment_id").alias("shipments"), F.count("*").alias("shipment_lines"))
             .filter(F.col("shipments") > 1))
    lines = (order_item.select("order_id", "line_number").groupBy("order_id")
             .agg(F.count_distinct("line_number").alias("order_lines")))
    return (ships.join(lines, "order_id", "left")
            .select("order_id", "shipments", "shipment_lines", zero_if_null("order_lines").alias("order_lines")))


SPLIT_SHIPMENT_ORDERS_SQL = """
WITH s AS (SELECT order_id, COUNT(DISTINCT shipment_id) AS shipments, COUNT(*) AS shipment_lines
           FROM (SELECT DISTINCT * FROM shipment_item) GROUP BY ALL HAVING COUNT(DISTINCT shipment_id) > 1),
l AS (SELECT order_id, COUNT(DISTINCT line_number) AS order_lines FROM order_item GROUP BY ALL)
SELECT s.order_id, s.shipments, s.shipment_lines, COALESCE(l.order_lines, 0) AS order_lines
FROM s LEFT JOIN l ON s.order_id = l.order_id
"""


def _summary_row(name: str, checked_failed: DataFrame) -> DataFrame:
    return checked_failed.select(F.lit(name).alias("check_name"), "checked", "failed")


def reconciliation_checks(order_header: DataFrame, order_item: DataFrame,
                          shipment_item: DataFrame) -> dict[str, DataFrame]:
    """The violation table of each of the four order/shipment checks."""
    lines = reconcile_line_quantities(order_item, shipment_item)
    products = reconcile_product_quantities(order_header, order_item, shipment_item)
    chron = shipment_chronology(order_header, shipment_item)
    return {
        "shipment_coverage": shipment_coverage(order_header, shipment_item),
        "line_quantities": lines.filter(~F.col("matched")),
        "product_quantities": products.filter(~F.col("matched")),
        "chronology": chron.filter(~F.col("valid")),
    }


def write_reconciliation(order_header: DataFrame, order_item: DataFrame, shipment_item: DataFrame,
                         out_dir: str) -> DataFrame:
    """Write one violation table per check and the summary under ``out_dir``; returns the summary."""
    root = out_dir.rstrip("/")
    for name, df in reconciliation_checks(order_header, order_item, shipment_item).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    summary = order_shipment_reconciliation(order_header, order_item, shipment_item)
    summary.coalesce(1).write.mode("overwrite").parquet(f"{root}/summary")
    return summary.sparkSession.read.parquet(f"{root}/summary")


def order_shipment_reconciliation(order_header: DataFrame, order_item: DataFrame,
                                  shipment_item: DataFrame) -> DataFrame:
    """Four order/shipment checks and an overall verdict: checked, failed, pass rate, passed."""
    headers = _headers(order_header).select("order_id")
    shipped_orders = shipment_item.select("order_id").distinct().withColumn("has_ship", F.lit(True))
    coverage = (headers.join(shipped_orders, "order_id", "left")
                .agg(F.count("*").alias("checked"), F.count_if(F.col("has_ship").isNull()).alias("failed")))
    lines = reconcile_line_quantities(order_item, shipment_item).agg(
        F.count("*").alias("checked"), F.count_if(~F.col("matched")).alias("failed"))
    products = reconcile_product_quantities(order_header, order_item, shipment_item).agg(
        F.count("*").alias("checked"), F.count_if(~F.col("matched")).alias("failed"))
    chron = shipment_chronology(order_header, shipment_item).agg(
        F.count("*").alias("checked"), F.count_if(~F.col("valid")).alias("failed"))
    parts = [_summary_row("shipment_coverage", coverage), _summary_row("line_quantities", lines),
             _summary_row("product_quantities", products), _summary_row("chronology", chron)]
    checks = reduce(DataFrame.unionByName, parts)
    overall = checks.agg(F.lit("overall").alias("check_name"), F.sum("checked").alias("checked"),
                         F.sum("failed").alias("failed"))
    out = checks.unionByName(overall)
    return out.select("check_name", F.col("checked").cast("bigint").alias("checked"),
                      F.col("failed").cast("bigint").alias("failed"),
                      ratio(F.col("checked") - F.col("failed"), "checked").alias("pass_rate"),
                      (F.col("failed") == 0).alias("passed"))


ORDER_SHIPMENT_RECONCILIATION_SQL = f"""
WITH cov AS (SELECT COUNT(*) AS checked,
                    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shipment_item s WHERE s.order_id = h.order_id))
                      AS failed
             FROM (SELECT DISTINCT order_id FROM order_header) h),
ln AS (SELECT COUNT(*) AS checked, COUNT(*) FILTER (WHERE NOT matched) AS failed
       FROM ({RECONCILE_LINE_QUANTITIES_SQL})),
pr AS (SELECT COUNT(*) AS checked, COUNT(*) FILTER (WHERE NOT matched) AS failed
       FROM ({RECONCILE_PRODUCT_QUANTITIES_SQL})),
ch AS (SELECT COUNT(*) AS checked, COUNT(*) FILTER (WHERE NOT valid) AS failed FROM ({SHIPMENT_CHRONOLOGY_SQL})),
c AS (SELECT 'shipment_coverage' AS check_name, * FROM cov UNION ALL SELECT 'line_quantities', * FROM ln
      UNION ALL SELECT 'product_quantities', * FROM pr UNION ALL SELECT 'chronology', * FROM ch),
a AS (SELECT * FROM c UNION ALL SELECT 'overall', SUM(checked), SUM(failed) FROM c)
SELECT check_name, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed,
       CASE WHEN checked <> 0 THEN round(CAST(checked - failed AS DOUBLE) / checked, 6) END AS pass_rate,
       failed = 0 AS passed
FROM a
"""


# --------------------------------------------------------------------------- price master

def inverted_validity(price_condition: DataFrame) -> DataFrame:
    """Price conditions whose interval ends before it starts."""
    return (price_condition.filter(F.col("valid_to").isNotNull() & (F.col("valid_from") > F.col("valid_to")))
            .select("price_condition_id", "product_id", "customer_id", "valid_from", "valid_to"))


INVERTED_VALIDITY_SQL = """
SELECT price_condition_id, product_id, customer_id, valid_from, valid_to
FROM (SELECT DISTINCT * FROM price_condition) WHERE valid_to IS NOT NULL AND valid_from > valid_to
"""


def overlapping_validity(price_condition: DataFrame) -> DataFrame:
    """Unordered pairs of conditions of one (product, customer) whose intervals overlap.

    Each interval is binned into the months it spans (open ends stop at the latest
    start in its group), and the self-join runs on (product, customer, month). A pair
    is emitted only in the month where its overlap begins, so it appears once, and
    the join only ever pairs intervals alive in the same month.
    """
    valid = price_condition.filter(F.col("valid_to").isNull() | (F.col("valid_from") <= F.col("valid_to")))
    others = [c for c in table_schema("price_condition").fieldNames()
              if c not in ("valid_from", "valid_to", "price_condition_id", "selling_price_ex_tax")]
    order = F.struct(F.col("valid_from"), F.col("valid_to").isNull(), F.col("valid_to"), F.col("price_condition_id"),
                     F.col("selling_price_ex_tax"), *[F.col(c) for c in others])
    latest_start = (valid.groupBy("product_id", "customer_id").agg(F.max("valid_from").alias("latest_start")))
    spans = (valid.join(latest_start, valid["product_id"].eqNullSafe(latest_start["product_id"])
                        & valid["customer_id"].eqNullSafe(latest_start["customer_id"]))
             .select(valid["*"], "latest_start"))
    last = F.coalesce(F.least(F.col("valid_to"), F.col("latest_start")), F.col("latest_start"))
    binned = spans.select(
        "product_id", "customer_id", "price_condition_id", "valid_from", "valid_to", order.alias("ord"),
        F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc(last, "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    a = binned.alias("a")
    b = binned.alias("b")
    cond = (F.col("a.product_id").eqNullSafe(F.col("b.product_id"))
            & F.col("a.customer_id").eqNullSafe(F.col("b.customer_id"))
            & (F.col("a.month") == F.col("b.month"))
            & (F.col("a.ord") < F.col("b.ord"))
            & (F.col("a.valid_to").isNull() | (F.col("b.valid_from") <= F.col("a.valid_to")))
            & (F.col("b.valid_to").isNull() | (F.col("a.valid_from") <= F.col("b.valid_to")))
            & (F.col("a.month") == F.trunc(F.greatest(F.col("a.valid_from"), F.col("b.valid_from")), "month")))
    return a.join(b, cond).select(
        F.col("a.product_id").alias("product_id"), F.col("a.customer_id").alias("customer_id"),
        F.col("a.price_condition_id").alias("first_id"), F.col("a.valid_from").alias("first_from"),
        F.col("b.price_condition_id").alias("second_id"), F.col("b.valid_from").alias("second_from"))


OVERLAPPING_VALIDITY_SQL = """
WITH v AS (SELECT *, row_number() OVER (ORDER BY product_id, customer_id, valid_from, valid_to NULLS LAST,
                                         price_condition_id, selling_price_ex_tax, list_price_ex_tax, discount_rate,
                                         price_type, minimum_order_quantity, currency, product_name, customer_name,
                                         remarks) AS rk
           FROM price_condition WHERE valid_to IS NULL OR valid_from <= valid_to)
SELECT a.product_id, a.customer_id, a.price_condition_id AS first_id, a.valid_from AS first_from,
       b.price_condition_id AS second_id, b.valid_from AS second_from
FROM v a JOIN v b ON a.product_id = b.product_id AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.rk < b.rk
 AND (a.valid_to IS NULL OR b.valid_from <= a.valid_to) AND (b.valid_to IS NULL OR a.valid_from <= b.valid_to)
"""


def discount_rate_mismatches(price_condition: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Conditions whose stored discount rate differs from (list - selling) / list by more than ``tolerance``."""
    lst = F.col("list_price_ex_tax").cast("double")
    implied = (F.col("list_price_ex_tax") - F.col("selling_price_ex_tax")).cast("double") / lst
    return (price_condition.filter(F.col("list_price_ex_tax").isNotNull() & (F.col("list_price_ex_tax") != 0))
            .withColumn("implied_rate", implied)
            .filter(F.abs(F.col("discount_rate").cast("double") - F.col("implied_rate")) > tolerance)
            .select("price_condition_id", "product_id", "customer_id", "valid_from", "discount_rate", "implied_rate"))


DISCOUNT_RATE_MISMATCHES_SQL = """
WITH p AS (SELECT *, CAST(list_price_ex_tax - selling_price_ex_tax AS DOUBLE) / CAST(list_price_ex_tax AS DOUBLE)
                       AS implied_rate
           FROM price_condition WHERE list_price_ex_tax IS NOT NULL AND list_price_ex_tax <> 0)
SELECT price_condition_id, product_id, customer_id, valid_from, discount_rate, implied_rate
FROM p WHERE abs(CAST(discount_rate AS DOUBLE) - implied_rate) > 0.0005
"""


def condition_id_mismatches(price_condition: DataFrame) -> DataFrame:
    """Conditions whose id is not the one derived from product, customer and start date."""
    return (price_condition.withColumn("expected_id", condition_id("product_id", "customer_id", "valid_from"))
            .filter(~F.col("price_condition_id").eqNullSafe(F.col("expected_id")))
            .select("price_condition_id", "expected_id", "product_id", "customer_id", "valid_from"))


CONDITION_ID_MISMATCHES_SQL = """
WITH p AS (SELECT *, 'PC-' || upper(substr(md5(product_id || '-' || COALESCE(customer_id, '') || '-' ||
                                               strftime(valid_from, '%Y-%m-%d')), 1, 8)) AS expected_id
           FROM price_condition)
SELECT price_condition_id, expected_id, product_id, customer_id, valid_from FROM p
WHERE price_condition_id IS DISTINCT FROM expected_id
"""


# --------------------------------------------------------------------------- partners and integrity

def non_dealer_orders(order_header: DataFrame, partner_master: DataFrame) -> DataFrame:
    """Orders whose customer is missing, unknown, or a partner that is not a dealer."""
    partners = broadcast_if_bounded(partner_master.select(
        F.col("partner_id").alias("customer_id"), (F.col("partner_type") == "dealer").alias("is_dealer"),
        F.lit(True).alias("known")))
    heads = _headers(order_header).select("order_id", "customer_id")
    out = heads.join(partners, "customer_id", "left").withColumn(
        "reason", F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("known").isNull(), F.lit("unknown_partner"))
        .when(~F.coalesce(F.col("is_dealer"), F.lit(False)), F.lit("not_a_dealer")))
    return out.filter(F.col("reason").isNotNull()).select("order_id", "customer_id", "reason")


NON_DEALER_ORDERS_SQL = """
WITH h AS (SELECT DISTINCT order_id, customer_id FROM order_header)
SELECT h.order_id, h.customer_id,
       CASE WHEN h.customer_id IS NULL THEN 'missing_customer'
            WHEN NOT EXISTS (SELECT 1 FROM partner_master p WHERE p.partner_id = h.customer_id) THEN 'unknown_partner'
            ELSE 'not_a_dealer' END AS reason
FROM h WHERE h.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM partner_master p
                                                  WHERE p.partner_id = h.customer_id AND p.partner_type = 'dealer')
"""

# Declared relations between the source tables: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_item", "order_id", "order_header", "order_id"),
    ("order_item", "product_id", "product_master", "product_id"),
    ("order_header", "customer_id", "partner_master", "partner_id"),
    ("price_condition", "product_id", "product_master", "product_id"),
    ("price_condition", "customer_id", "partner_master", "partner_id"),
    ("bom_line", "product_id", "product_master", "product_id"),
    ("bom_line", "component_product_id", "product_master", "product_id"),
    ("po_item", "purchase_order_id", "po_header", "purchase_order_id"),
    ("po_header", "supplier_id", "partner_master", "partner_id"),
    ("shipment_item", "order_id", "order_header", "order_id"),
    ("transport_cost", "shipment_id", "shipment_item", "shipment_id"),
    ("inventory_monthly", "product_id", "product_master", "product_id"),
)

# Child values that stand for "no specific parent" and are never orphans.
EXEMPT_CHILD_VALUES = {("price_condition", "customer_id"): ("DEFAULT",)}


def orphan_keys(tables: dict[str, DataFrame],
                relations: tuple[tuple[str, str, str, str], ...] = RELATIONS) -> DataFrame:
    """Child key values with no parent, per relation, with the number of child rows holding each.

    Children are counted per value first (map-side partial aggregation), then
    anti-joined to the distinct parent keys.
    """
    parts = []
    for child, ccol, parent, pcol in relations:
        values = tables[child].filter(F.col(ccol).isNotNull())
        exempt = EXEMPT_CHILD_VALUES.get((child, ccol))
        if exempt:
            values = values.filter(~F.col(ccol).isin(*exempt))
        counts = values.groupBy(F.col(ccol).alias("child_value")).agg(F.count("*").alias("rows"))
        parents = tables[parent].select(F.col(pcol).alias("child_value")).distinct()
        parts.append(counts.join(parents, "child_value", "left_anti")
                     .select(F.lit(f"{child}.{ccol}").alias("relation"), "child_value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def _orphan_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        extra = " AND c.customer_id <> 'DEFAULT'" if (child, ccol) == ("price_condition", "customer_id") else ""
        parts.append(f"""SELECT '{child}.{ccol}' AS relation, c.{ccol} AS child_value, COUNT(*) AS rows
FROM {child} c WHERE c.{ccol} IS NOT NULL{extra}
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}""")
    return "\nUNION ALL\n".join(parts)


ORPHAN_KEYS_SQL = _orphan_sql()


def region_violations(order_header: DataFrame, order_item: DataFrame, product_master: DataFrame,
                      partner_master: DataFrame) -> DataFrame:
    """Sales lines whose vehicle's market differs from the ordering customer's region."""
    markets = broadcast_if_bounded(product_master.select("product_id", vehicle_market("import_export_group")
                                                         .alias("market")).filter(F.col("market").isNotNull()))
    regions = broadcast_if_bounded(partner_master.select(F.col("partner_id").alias("customer_id"),
                                                         dealer_region("region").alias("region"))
                                   .filter(F.col("region").isin("domestic", "overseas")))
    lines = order_lines(order_header, order_item)
    return (lines.join(markets, "product_id", "inner").join(regions, "customer_id", "inner")
            .filter(F.col("market") != F.col("region"))
            .select("order_id", "line_number", "product_id", "customer_id", "market", "region"))


REGION_VIOLATIONS_SQL = with_ctes(LINES_CTE, """
mk AS (SELECT product_id, CASE WHEN lower(trim(import_export_group)) IN ('domestic', '国内') THEN 'domestic'
                               WHEN lower(trim(import_export_group)) IN ('export', '海外') THEN 'overseas' END AS market
       FROM product_master),
rg AS (SELECT partner_id, lower(trim(region)) AS region FROM partner_master)""") + """
SELECT l.order_id, l.line_number, l.product_id, l.customer_id, m.market, r.region
FROM lines l JOIN mk m ON l.product_id = m.product_id JOIN rg r ON l.customer_id = r.partner_id
WHERE m.market IS NOT NULL AND r.region IN ('domestic', 'overseas') AND m.market <> r.region
"""


def unpriced_lines(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame) -> DataFrame:
    """Sales lines no dealer or standard price covers, with the reason."""
    priced = price_lines_with_default(order_lines(order_header, order_item), price_condition)
    reason = (F.when(F.col("pricing_date").isNull(), F.lit("no_pricing_date"))
              .when(~F.col("has_condition"), F.lit("no_condition"))
              .otherwise(F.lit("no_valid_interval")))
    return (priced.filter(F.col("price_source").isNull())
            .select("order_id", "line_number", "product_id", "customer_id", "pricing_date", reason.alias("reason")))


UNPRICED_LINES_SQL = with_ctes(PRICED_CTE) + """
SELECT order_id, line_number, product_id, customer_id, pricing_date,
       CASE WHEN pricing_date IS NULL THEN 'no_pricing_date'
            WHEN NOT EXISTS (SELECT 1 FROM price_condition c WHERE c.product_id = p.product_id) THEN 'no_condition'
            ELSE 'no_valid_interval' END AS reason
FROM priced p WHERE price_source IS NULL
"""


def promised_times(order_item: DataFrame) -> DataFrame:
    """Smallest promised delivery time per (order, line)."""
    return (order_item.groupBy("order_id", "line_number")
            .agg(F.min("promised_delivery_date").alias("promised_delivery_date")))


def derive_delivery_status(shipment_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """Each distinct shipment row with the status its arrival and promised times imply."""
    ships = drop_repeats(shipment_item, "shipment_item")
    joined = ships.join(promised_times(order_item), ["order_id", "line_number"], "left")
    return joined.select("shipment_id", "order_id", "line_number", "actual_arrival_timestamp",
                         delivery_status("actual_arrival_timestamp", "promised_delivery_date").alias("derived_status"),
                         "delivery_status")


DERIVE_DELIVERY_STATUS_SQL = """
WITH pr AS (SELECT order_id, line_number, MIN(promised_delivery_date) AS promised FROM order_item GROUP BY ALL)
SELECT s.shipment_id, s.order_id, s.line_number, s.actual_arrival_timestamp,
       CASE WHEN s.actual_arrival_timestamp IS NULL THEN 'in_transit'
            WHEN pr.promised IS NOT NULL AND s.actual_arrival_timestamp > pr.promised THEN 'delayed'
            ELSE 'delivered' END AS derived_status
FROM (SELECT DISTINCT * FROM shipment_item) s
LEFT JOIN pr ON s.order_id = pr.order_id AND s.line_number = pr.line_number
"""


def delivery_status_violations(shipment_item: DataFrame, order_item: DataFrame,
                               as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Shipment rows whose stored status differs from the implied one (arrivals before ``as_of``)."""
    derived = derive_delivery_status(shipment_item, order_item)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    considered = F.col("actual_arrival_timestamp").isNull() | (F.col("actual_arrival_timestamp") < cutoff)
    return (derived.filter(considered & ~F.col("delivery_status").eqNullSafe(F.col("derived_status")))
            .select("shipment_id", "order_id", "line_number", F.col("delivery_status").alias("stored_status"),
                    F.col("derived_status").alias("implied_status")))


DELIVERY_STATUS_VIOLATIONS_SQL = """
WITH pr AS (SELECT order_id, line_number, MIN(promised_delivery_date) AS promised FROM order_item GROUP BY ALL),
d AS (SELECT s.*, CASE WHEN s.actual_arrival_timestamp IS NULL THEN 'in_transit'
                       WHEN pr.promised IS NOT NULL AND s.actual_arrival_timestamp > pr.promised THEN 'delayed'
                       ELSE 'delivered' END AS implied_status
      FROM (SELECT DISTINCT * FROM shipment_item) s
      LEFT JOIN pr ON s.order_id = pr.order_id AND s.line_number = pr.line_number)
SELECT shipment_id, order_id, line_number, delivery_status AS stored_status, implied_status FROM d
WHERE (actual_arrival_timestamp IS NULL OR actual_arrival_timestamp < TIMESTAMP '2026-01-01 00:00:00')
  AND delivery_status IS DISTINCT FROM implied_status
"""


def row_fingerprint(df: DataFrame):
    """A 96-bit fingerprint of a whole row: xxhash64 and murmur3 over every column and its null mask."""
    cols = [F.col(c) for c in df.columns]
    mask = F.array(*[F.col(c).isNull() for c in df.columns])
    return F.struct(F.xxhash64(*cols, mask).alias("h1"), F.hash(mask, *cols).alias("h2"))


def duplicate_keys(tables: dict[str, DataFrame],
                   keys: dict[str, tuple[str, ...]] = PRIMARY_KEYS) -> DataFrame:
    """Primary-key breaches per table, telling exact double loads (distinct_rows = 1) from conflicts.

    Rows are first counted per (key, row fingerprint), then per key, so no group is
    ever materialised: both steps are plain aggregations with map-side combining.
    The fingerprint (two independent hashes over every column plus its null mask,
    96 bits) stands in for the complete row, so the shuffle carries a few bytes per
    row instead of whole rows.
    """
    parts = []
    for name, key in keys.items():
        df = tables[name]
        key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
        per_row = (df.groupBy(key_value.alias("key_value"), row_fingerprint(df).alias("_row"))
                   .agg(F.count("*").alias("n")))
        per_key = (per_row.groupBy("key_value")
                   .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
                   .filter(F.col("rows") > 1))
        parts.append(per_key.select(F.lit(name).alias("table_name"), "key_value",
                                    F.col("rows").cast("bigint").alias("rows"), "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def _duplicate_keys_sql() -> str:
    parts = []
    for name, key in PRIMARY_KEYS.items():
        kv = " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in key)
        parts.append(f"""SELECT '{name}' AS table_name, key_value, COUNT(*) AS rows, COUNT(DISTINCT r) AS distinct_rows
FROM (SELECT {kv} AS key_value, r FROM {name} r) GROUP BY key_value HAVING COUNT(*) > 1""")
    return "SELECT table_name, key_value, CAST(rows AS BIGINT) AS rows, distinct_rows FROM (\n" + \
        "\nUNION ALL\n".join(parts) + ")"


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()


def missing_value_counts(po_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """Rows with a missing (NULL or blank) material or product id, over every stored row."""
    po = po_item.agg(
        F.count("*").alias("po_rows"), F.count_if(is_blank("material_id")).alias("po_material_missing"),
        F.count_if(F.col("material_type") == "direct").alias("po_direct_rows"),
        F.count_if((F.col("material_type") == "direct") & is_blank("product_id")).alias("po_product_missing"))
    oi = order_item.agg(F.count("*").alias("oi_rows"), F.count_if(is_blank("product_id")).alias("oi_missing"))
    po_rows = po.select(F.inline(F.array(
        F.struct(F.lit("po_item.material_id").alias("check_name"), F.col("po_rows").alias("rows_checked"),
                 F.col("po_material_missing").alias("missing_rows")),
        F.struct(F.lit("po_item.product_id").alias("check_name"), F.col("po_direct_rows").alias("rows_checked"),
                 F.col("po_product_missing").alias("missing_rows")))))
    oi_rows = oi.select(F.lit("order_item.product_id").alias("check_name"), F.col("oi_rows").alias("rows_checked"),
                        F.col("oi_missing").alias("missing_rows"))
    return po_rows.unionByName(oi_rows).withColumn("missing_pct", pct("missing_rows", "rows_checked"))


MISSING_VALUE_COUNTS_SQL = """
SELECT 'po_item.material_id' AS check_name, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE material_id IS NULL OR trim(material_id) = '') AS missing_rows FROM po_item
UNION ALL
SELECT 'po_item.product_id', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL OR trim(product_id) = '')
FROM po_item WHERE material_type = 'direct'
UNION ALL
SELECT 'order_item.product_id', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL OR trim(product_id) = '')
FROM order_item
"""
MISSING_VALUE_COUNTS_SQL = f"""
SELECT check_name, rows_checked, missing_rows,
       CASE WHEN rows_checked <> 0 THEN CAST(missing_rows AS DOUBLE) / rows_checked * 100 END AS missing_pct
FROM ({MISSING_VALUE_COUNTS_SQL})
"""


# --------------------------------------------------------------------------- purchase amounts

def expected_line_amounts(po_item: DataFrame) -> DataFrame:
    """Recompute a purchase line's amounts from quantity, unit price and tax rate.

    subtotal = quantity x unit price; tax = subtotal x rate truncated to whole yen;
    subtotal incl. tax = subtotal + tax; total = subtotal + tax + shipping - discount.
    """
    subtotal = (F.col("quantity") * F.col("unit_price_ex_tax")).cast(MONEY)
    tax = trunc_yen(subtotal * F.col("line_tax_rate"), MONEY)
    return po_item.withColumns({
        "exp_subtotal_ex_tax": subtotal,
        "exp_tax_amount": tax,
        "exp_subtotal_incl_tax": (subtotal + tax).cast(MONEY),
        "exp_total_incl_tax": (subtotal + tax + zero_if_null("line_shipping_fee_incl_tax")
                               - zero_if_null("line_discount_incl_tax")).cast(MONEY),
    })


def po_line_amount_mismatches(po_item: DataFrame) -> DataFrame:
    """Purchase lines whose stored amounts differ from the recomputed ones, naming the columns."""
    cols = ("line_subtotal_ex_tax", "line_tax_amount", "line_subtotal_incl_tax", "line_total_incl_tax")
    lines = drop_repeats(po_item.select("purchase_order_id", "line_number", "quantity", "unit_price_ex_tax",
                                        "line_tax_rate", "line_shipping_fee_incl_tax", "line_discount_incl_tax",
                                        *cols), "po_item")
    exp = expected_line_amounts(lines)
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("exp_" + c.removeprefix("line_"))), F.lit(c)) for c in sorted(cols)]))
    return (exp.withColumn("diffs", diffs).filter(F.size("diffs") > 0)
            .select("purchase_order_id", "line_number", F.col("exp_total_incl_tax").alias("expected_total"),
                    F.col("line_total_incl_tax").alias("stored_total"),
                    F.array_join("diffs", ",").alias("columns")))


PO_LINE_AMOUNT_MISMATCHES_SQL = """
WITH p AS (SELECT *, CAST(quantity * unit_price_ex_tax AS DECIMAL(38,2)) AS e_sub FROM (SELECT DISTINCT * FROM po_item)),
q AS (SELECT *, CAST(trunc(e_sub * line_tax_rate) AS DECIMAL(38,2)) AS e_tax FROM p),
r AS (SELECT *, e_sub + e_tax AS e_incl,
             e_sub + e_tax + COALESCE(line_shipping_fee_incl_tax, 0) - COALESCE(line_discount_incl_tax, 0) AS e_total
      FROM q),
s AS (SELECT *, concat_ws(',',
        CASE WHEN line_subtotal_ex_tax IS DISTINCT FROM e_sub THEN 'line_subtotal_ex_tax' END,
        CASE WHEN line_subtotal_incl_tax IS DISTINCT FROM e_incl THEN 'line_subtotal_incl_tax' END,
        CASE WHEN line_tax_amount IS DISTINCT FROM e_tax THEN 'line_tax_amount' END,
        CASE WHEN line_total_incl_tax IS DISTINCT FROM e_total THEN 'line_total_incl_tax' END) AS cols FROM r)
SELECT purchase_order_id, line_number, CAST(e_total AS DECIMAL(38,2)) AS expected_total,
       line_total_incl_tax AS stored_total, cols AS columns
FROM s WHERE cols <> ''
"""


def po_header_total_mismatches(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Headers with lines whose stored subtotal, tax or total differs from the lines' roll-up."""
    from supplylens.plans.procurement import roll_up_po_header

    rolled = roll_up_po_header(po_item)
    joined = po_header.join(rolled.select("purchase_order_id",
                                          F.col("order_subtotal_ex_tax").alias("r_sub"),
                                          F.col("tax_amount").alias("r_tax"),
                                          F.col("order_total_incl_tax").alias("r_total")), "purchase_order_id")
    differs = (~F.col("order_subtotal_ex_tax").eqNullSafe(F.col("r_sub"))
               | ~F.col("tax_amount").eqNullSafe(F.col("r_tax"))
               | ~F.col("order_total_incl_tax").eqNullSafe(F.col("r_total")))
    return (joined.filter(differs)
            .select("purchase_order_id", F.col("order_total_incl_tax").alias("stored_total"),
                    F.col("r_total").alias("rolled_total"),
                    (F.col("order_total_incl_tax") - F.col("r_total")).cast(MONEY).alias("difference")))
