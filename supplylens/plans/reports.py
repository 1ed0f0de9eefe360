"""Whole-span reports: profit and loss, cost structure, revenue, ordering rhythm, statistics.

One-row reports union each source's (component, amount) rows and reduce them in a
single aggregation, so no one-row results are cross-joined.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import norm_text, pct, year_month
from supplylens.operators.facts import MONEY, gross_pay
from supplylens.operators.lines import order_lines
from supplylens.operators.pricing import price_lines
from supplylens.plans.sql_common import DEALER_PRICED_CTE, PAYROLL_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats

TAX_RATE = Decimal("0.10")

PNL_COMPONENTS = ("revenue", "direct_material_cost", "indirect_material_cost", "manufacturing_labor_cost",
                  "other_labor_cost", "transport_cost", "expedite_cost")


def _component_amounts(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                       po_item: DataFrame, payroll_record: DataFrame, transport_cost: DataFrame,
                       tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """(component, amount) rows from every source; one aggregation sums them per component."""
    priced = price_lines(order_lines(order_header, order_item), price_condition)
    revenue = priced.select(F.lit("revenue").alias("component"),
                            (F.col("quantity") * F.col("selling_price_ex_tax") * F.lit(Decimal(1) + tax_rate))
                            .cast("decimal(38,4)").alias("amount"))
    items = drop_repeats(po_item.select("purchase_order_id", "line_number", "material_type", "line_total_incl_tax"),
                         "po_item")
    material = items.select(F.when(F.col("material_type") == "direct", F.lit("direct_material_cost"))
                            .when(F.col("material_type") == "indirect", F.lit("indirect_material_cost"))
                            .alias("component"), F.col("line_total_incl_tax").cast("decimal(38,4)").alias("amount"))
    labor = gross_pay(payroll_record).select(
        F.when(norm_text("department") == "manufacturing", F.lit("manufacturing_labor_cost"))
        .otherwise(F.lit("other_labor_cost")).alias("component"), F.col("gross_pay").cast("decimal(38,4)").alias("amount"))
    costs = drop_repeats(transport_cost.select("cost_id", "cost_type", "cost_amount"), "transport_cost")
    transport = costs.select(F.explode(F.when(
        norm_text("cost_type") == "expedite",
        F.array(F.lit("transport_cost"), F.lit("expedite_cost"))).otherwise(F.array(F.lit("transport_cost"))))
        .alias("component"), F.col("cost_amount").cast("decimal(38,4)").alias("amount"))
    return reduce(DataFrame.unionByName, [revenue, material, labor, transport])


def _pnl_amounts(parts: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(F.when(F.col("component") == c, F.col("amount"))), F.lit(0)).cast(MONEY).alias(c)
            for c in PNL_COMPONENTS]
    return parts.agg(*sums)


def cost_profit_report(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                       po_item: DataFrame, payroll_record: DataFrame, transport_cost: DataFrame) -> DataFrame:
    """One-row profit and loss over the whole span, tax-inclusive.

    Revenue uses dealer prices only (x 1.10); COGS = direct material + manufacturing
    labor + transport; SG&A = indirect material + other labor.
    """
    amounts = _pnl_amounts(_component_amounts(order_header, order_item, price_condition, po_item,
                                              payroll_record, transport_cost))
    cogs = (F.col("direct_material_cost") + F.col("manufacturing_labor_cost") + F.col("transport_cost")).cast(MONEY)
    sga = (F.col("indirect_material_cost") + F.col("other_labor_cost")).cast(MONEY)
    out = amounts.withColumns({"cogs": cogs, "sga": sga})
    out = out.withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast(MONEY))
    out = out.withColumn("operating_profit", (F.col("gross_profit") - F.col("sga")).cast(MONEY))
    return out.select("revenue", "direct_material_cost", "indirect_material_cost", "manufacturing_labor_cost",
                      "other_labor_cost", "transport_cost", "cogs", "sga", "gross_profit", "operating_profit",
                      pct("gross_profit", "revenue").alias("gross_margin_pct"),
                      pct("operating_profit", "revenue").alias("operating_margin_pct"))


_PNL_CTE = with_ctes(DEALER_PRICED_CTE, PAYROLL_CTE, """
amt AS (SELECT
  CAST(COALESCE((SELECT SUM(quantity * selling_price_ex_tax * 1.10) FROM dealer_priced), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(COALESCE((SELECT SUM(line_total_incl_tax) FROM (SELECT DISTINCT * FROM po_item) WHERE material_type = 'direct'),
       0) AS DECIMAL(38,2)) AS direct_material_cost,
  CAST(COALESCE((SELECT SUM(line_total_incl_tax) FROM (SELECT DISTINCT * FROM po_item)
                 WHERE material_type = 'indirect'), 0) AS DECIMAL(38,2)) AS indirect_material_cost,
  CAST(COALESCE((SELECT SUM(gross_pay) FROM pay WHERE lower(trim(department)) = 'manufacturing'), 0)
       AS DECIMAL(38,2)) AS manufacturing_labor_cost,
  CAST(COALESCE((SELECT SUM(gross_pay) FROM pay WHERE lower(trim(department)) IS DISTINCT FROM 'manufacturing'), 0)
       AS DECIMAL(38,2)) AS other_labor_cost,
  CAST(COALESCE((SELECT SUM(cost_amount) FROM (SELECT DISTINCT * FROM transport_cost)), 0) AS DECIMAL(38,2))
       AS transport_cost,
  CAST(COALESCE((SELECT SUM(cost_amount) FROM (SELECT DISTINCT * FROM transport_cost)
                 WHERE lower(trim(cost_type)) = 'expedite'), 0) AS DECIMAL(38,2)) AS expedite_cost),
pnl AS (SELECT *, direct_material_cost + manufacturing_labor_cost + transport_cost AS cogs,
               indirect_material_cost + other_labor_cost AS sga FROM amt)""")

COST_PROFIT_REPORT_SQL = _PNL_CTE + """
SELECT revenue, direct_material_cost, indirect_material_cost, manufacturing_labor_cost, other_labor_cost,
       transport_cost, CAST(cogs AS DECIMAL(38,2)) AS cogs, CAST(sga AS DECIMAL(38,2)) AS sga,
       CAST(revenue - cogs AS DECIMAL(38,2)) AS gross_profit,
       CAST(revenue - cogs - sga AS DECIMAL(38,2)) AS operating_profit,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END
         AS gross_margin_pct,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cogs - sga AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END
         AS operating_margin_pct
FROM pnl
"""

# Cost-structure ratios: (metric, numerator, denominator), all in percent.
COST_STRUCTURE_METRICS: tuple[tuple[str, str, str], ...] = (
    ("transport_to_revenue", "transport_cost", "revenue"),
    ("transport_to_cogs", "transport_cost", "cogs"),
    ("transport_to_procurement", "transport_cost", "procurement"),
    ("expedite_to_transport", "expedite_cost", "transport_cost"),
    ("expedite_to_revenue", "expedite_cost", "revenue"),
    ("direct_material_share", "direct_material_cost", "total_cost"),
    ("indirect_material_share", "indirect_material_cost", "total_cost"),
    ("manufacturing_labor_share", "manufacturing_labor_cost", "total_cost"),
    ("other_labor_share", "other_labor_cost", "total_cost"),
    ("transport_share", "transport_cost", "total_cost"),
)


def cost_structure_report(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                          po_item: DataFrame, payroll_record: DataFrame, transport_cost: DataFrame) -> DataFrame:
    """Transport and expedite burdens and each cost component's share, one row per metric."""
    a = _pnl_amounts(_component_amounts(order_header, order_item, price_condition, po_item, payroll_record,
                                        transport_cost))
    a = a.withColumns({
        "cogs": F.col("direct_material_cost") + F.col("manufacturing_labor_cost") + F.col("transport_cost"),
        "procurement": F.col("direct_material_cost") + F.col("indirect_material_cost"),
        "total_cost": (F.col("direct_material_cost") + F.col("indirect_material_cost")
                       + F.col("manufacturing_labor_cost") + F.col("other_labor_cost") + F.col("transport_cost")),
    })
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), pct(n, d).alias("value_pct"))
                     for m, n, d in COST_STRUCTURE_METRICS])
    return a.select(F.inline(rows))


COST_STRUCTURE_REPORT_SQL = _PNL_CTE + ",\nx AS (SELECT *, direct_material_cost + indirect_material_cost AS " \
    "procurement, direct_material_cost + indirect_material_cost + manufacturing_labor_cost + other_labor_cost + " \
    "transport_cost AS total_cost FROM pnl)\n" + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100 END "
        f"AS value_pct FROM x" for m, n, d in COST_STRUCTURE_METRICS)


def total_revenue(order_header: DataFrame, order_item: DataFrame, price_condition: DataFrame,
                  tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Tax-inclusive revenue over dealer-priced lines, with priced and unpriced line counts."""
    priced = price_lines(order_lines(order_header, order_item), price_condition)
    has_price = F.col("selling_price_ex_tax").isNotNull()
    amount = F.col("quantity") * F.col("selling_price_ex_tax") * F.lit(Decimal(1) + tax_rate)
    return priced.agg(F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("revenue_incl_tax"),
                      F.count_if(has_price).alias("priced_lines"), F.count_if(~has_price).alias("unpriced_lines"))


TOTAL_REVENUE_SQL = with_ctes(DEALER_PRICED_CTE) + """
SELECT CAST(COALESCE(SUM(quantity * selling_price_ex_tax * 1.10), 0) AS DECIMAL(38,2)) AS revenue_incl_tax,
       COUNT(*) FILTER (WHERE selling_price_ex_tax IS NOT NULL) AS priced_lines,
       COUNT(*) FILTER (WHERE selling_price_ex_tax IS NULL) AS unpriced_lines
FROM dealer_priced
"""


def order_cadence(order_header: DataFrame) -> DataFrame:
    """Orders, active months and mean orders per active month per customer, plus '*ALL*'."""
    heads = drop_repeats(order_header.select("order_id", "order_timestamp", "customer_id"), "order_header")
    m = heads.withColumn("year_month", year_month("order_timestamp"))
    out = m.rollup("customer_id").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("orders"),
        F.count_distinct("year_month").alias("active_months"),
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"))
    return out.select(F.when(F.col("_g") == 1, F.lit("*ALL*")).otherwise(F.col("customer_id")).alias("customer_id"),
                      "orders", "active_months", (F.col("orders") / F.col("active_months")).alias("mean_per_active_month"),
                      "first_month", "last_month")


ORDER_CADENCE_SQL = """
WITH h AS (SELECT DISTINCT order_id, customer_id, strftime(order_timestamp, '%Y-%m') AS ym FROM order_header)
SELECT customer_id, COUNT(*) AS orders, COUNT(DISTINCT ym) AS active_months,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT ym) AS mean_per_active_month, MIN(ym) AS first_month,
       MAX(ym) AS last_month FROM h GROUP BY 1
UNION ALL
SELECT '*ALL*', COUNT(*), COUNT(DISTINCT ym), CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT ym), MIN(ym), MAX(ym) FROM h
"""


def order_line_stats(order_item: DataFrame) -> DataFrame:
    """Lines, orders, lines per order, total and mean quantity over all sales lines."""
    items = drop_repeats(order_item, "order_item")
    out = items.agg(F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"),
                    F.sum("quantity").alias("total_quantity"), F.avg(F.col("quantity").cast("double"))
                    .alias("mean_quantity"))
    return out.select("lines", "orders", F.when(F.col("orders") > 0, F.col("lines") / F.col("orders"))
                      .alias("lines_per_order"), F.col("total_quantity").cast("bigint"), "mean_quantity")


ORDER_LINE_STATS_SQL = """
SELECT COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT order_id)
         AS lines_per_order, CAST(SUM(quantity) AS BIGINT) AS total_quantity, AVG(CAST(quantity AS DOUBLE))
         AS mean_quantity
FROM (SELECT DISTINCT * FROM order_item)
"""


def promotion_stats(price_condition: DataFrame) -> DataFrame:
    """Conditions and promotional conditions per customer, plus '*ALL*' with the overall share."""
    promo = norm_text("price_type") == "promotional"
    out = price_condition.rollup("customer_id").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("conditions"), F.count_if(promo).alias("promotional"))
    return out.select(F.when(F.col("_g") == 1, F.lit("*ALL*")).otherwise(F.col("customer_id")).alias("customer_id"),
                      "conditions", "promotional", pct("promotional", "conditions").alias("promo_share_pct"))


PROMOTION_STATS_SQL = """
SELECT customer_id, COUNT(*) AS conditions, COUNT(*) FILTER (WHERE lower(trim(price_type)) = 'promotional')
         AS promotional,
       CAST(COUNT(*) FILTER (WHERE lower(trim(price_type)) = 'promotional') AS DOUBLE) / COUNT(*) * 100
         AS promo_share_pct
FROM price_condition GROUP BY 1
UNION ALL
SELECT '*ALL*', COUNT(*), COUNT(*) FILTER (WHERE lower(trim(price_type)) = 'promotional'),
       CAST(COUNT(*) FILTER (WHERE lower(trim(price_type)) = 'promotional') AS DOUBLE) / COUNT(*) * 100
FROM price_condition
"""


def approx_active_dealers_by_month(order_header: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per location and month (HyperLogLog++ sketches).

    Sketches merge map-side, so a location with most of the orders still aggregates
    in bounded memory.
    """
    heads = order_header.select("location_id", year_month("order_timestamp").alias("year_month"), "customer_id")
    return heads.groupBy("location_id", "year_month").agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("customers"))
