"""Demand and stock: monthly demand, sufficiency checks, days of cover, carried stock."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import norm_text, ratio, zero_if_null
from supplylens.operators.lines import order_lines
from supplylens.operators.windows import densify_months, roll_stock
from supplylens.plans.sql_common import LINES_CTE, with_ctes

_KEYS = ["product_id", "location_id", "year_month"]


def _on(left: DataFrame, right: DataFrame, keys: list[str]):
    """Null-safe equality on ``keys`` (a NULL location is a group of its own)."""
    return [left[k].eqNullSafe(right[k]) for k in keys]


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    joined = left.join(right, _on(left, right, keys), how)
    cols = [F.coalesce(left[k], right[k]).alias(k) if how == "full_outer" else left[k] for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*cols, *[F.col(c) for c in rest])


def monthly_demand(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Ordered units, lines and distinct orders per vehicle, fulfilling location and month."""
    lines = order_lines(order_header, order_item)
    return lines.groupBy(*_KEYS).agg(F.sum(zero_if_null("quantity")).alias("units"), F.count("*").alias("lines"),
                                     F.count_distinct("order_id").alias("orders"))


MONTHLY_DEMAND_SQL = with_ctes(LINES_CTE) + """
SELECT product_id, location_id, year_month, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS units,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM lines GROUP BY ALL
"""


def monthly_demand_dense(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Units for every observed (vehicle, location) over every month of the span, zero-filled."""
    demand = monthly_demand(order_header, order_item).select(*_KEYS, "units")
    return densify_months(demand, ["product_id", "location_id"], ["units"]).select(
        "product_id", "location_id", "year_month", "month_end", F.col("units").cast("bigint").alias("units"))


MONTHLY_DEMAND_DENSE_SQL = with_ctes(LINES_CTE, """
d AS (SELECT product_id, location_id, year_month, SUM(COALESCE(quantity, 0)) AS units FROM lines GROUP BY ALL),
k AS (SELECT DISTINCT product_id, location_id FROM d),
m AS (SELECT strftime(g, '%Y-%m') AS year_month, last_day(g) AS month_end
      FROM (SELECT unnest(generate_series(CAST(min(year_month) || '-01' AS DATE), CAST(max(year_month) || '-01' AS DATE),
                                          INTERVAL 1 MONTH)) AS g FROM d))""") + """
SELECT k.product_id, k.location_id, m.year_month, CAST(m.month_end AS DATE) AS month_end,
       CAST(COALESCE(d.units, 0) AS BIGINT) AS units
FROM k CROSS JOIN m LEFT JOIN d ON d.product_id = k.product_id AND d.location_id IS NOT DISTINCT FROM k.location_id
 AND d.year_month = m.year_month
"""


def roll_inventory(order_header: DataFrame, order_item: DataFrame, shrink: int = 1, opening: int = 0) -> DataFrame:
    """Month-end stock per vehicle and location carried over the dense demand series."""
    dense = monthly_demand_dense(order_header, order_item).withColumnRenamed("units", "demand")
    rolled = roll_stock(dense, ["product_id", "location_id"], "year_month", "demand", shrink=shrink, opening=opening)
    return rolled.select("product_id", "location_id", "year_month", "demand", "stock")


# Month by month, as the carry-over rule states it (a recursive query), for comparison.
ROLL_INVENTORY_SQL = "WITH RECURSIVE " + f"""
dense AS ({MONTHLY_DEMAND_DENSE_SQL}),
idx AS (SELECT *, row_number() OVER (PARTITION BY product_id, location_id ORDER BY year_month) AS i FROM dense),
rec(product_id, location_id, i, year_month, demand, stock) AS (
  SELECT product_id, location_id, i, year_month, units, CASE WHEN units > 0 THEN units ELSE 0 END FROM idx WHERE i = 1
  UNION ALL
  SELECT n.product_id, n.location_id, n.i, n.year_month, n.units,
         CASE WHEN n.units > 0 THEN greatest(r.stock - n.units, n.units) ELSE greatest(r.stock - n.units - 1, 0) END
  FROM rec r JOIN idx n ON n.product_id = r.product_id AND n.location_id IS NOT DISTINCT FROM r.location_id
   AND n.i = r.i + 1)
SELECT product_id, location_id, year_month, CAST(demand AS BIGINT) AS demand, CAST(stock AS BIGINT) AS stock FROM rec
"""


def stock_by_month(inventory_monthly: DataFrame) -> DataFrame:
    """Stock per (vehicle, location, month), summed over statuses with NULL as 0."""
    return (inventory_monthly.groupBy(*_KEYS)
            .agg(F.sum(zero_if_null("inventory_quantity")).alias("inventory_quantity")))


def inventory_sufficiency_report(order_header: DataFrame, order_item: DataFrame,
                                 inventory_monthly: DataFrame) -> DataFrame:
    """Each month's demand per vehicle and location tested against that month's recorded stock.

    Status, tested in order: zero_demand, no_inventory_data, insufficient (with the
    shortage), sufficient.
    """
    demand = monthly_demand(order_header, order_item).select(*_KEYS, F.col("units").alias("demand_quantity"))
    stock = stock_by_month(inventory_monthly).withColumn("_has_stock", F.lit(True))
    joined = _join_keys(demand, stock, _KEYS, "left")
    d, s = F.col("demand_quantity"), F.col("inventory_quantity")
    status = (F.when(d <= 0, F.lit("zero_demand"))
              .when(F.col("_has_stock").isNull(), F.lit("no_inventory_data"))
              .when(s < d, F.lit("insufficient"))
              .otherwise(F.lit("sufficient")))
    return (joined.withColumn("status", status)
            .select(*_KEYS, d.cast("bigint").alias("demand_quantity"), s.cast("bigint").alias("inventory_quantity"),
                    "status", F.when(F.col("status") == "insufficient", d - s).otherwise(F.lit(0))
                    .cast("bigint").alias("shortage_quantity")))


_SUFF_CTE = with_ctes(LINES_CTE, """
d AS (SELECT product_id, location_id, year_month, SUM(COALESCE(quantity, 0)) AS demand FROM lines GROUP BY ALL),
s AS (SELECT product_id, location_id, year_month, SUM(COALESCE(inventory_quantity, 0)) AS stock
      FROM inventory_monthly GROUP BY ALL),
r AS (SELECT d.product_id, d.location_id, d.year_month, d.demand, s.stock,
             CASE WHEN d.demand <= 0 THEN 'zero_demand' WHEN s.product_id IS NULL THEN 'no_inventory_data'
                  WHEN s.stock < d.demand THEN 'insufficient' ELSE 'sufficient' END AS status
      FROM d LEFT JOIN s ON d.product_id = s.product_id AND d.location_id = s.location_id
       AND d.year_month = s.year_month)""")

INVENTORY_SUFFICIENCY_REPORT_SQL = _SUFF_CTE + """
SELECT product_id, location_id, year_month, CAST(demand AS BIGINT) AS demand_quantity,
       CAST(stock AS BIGINT) AS inventory_quantity, status,
       CAST(CASE WHEN status = 'insufficient' THEN demand - stock ELSE 0 END AS BIGINT) AS shortage_quantity
FROM r
"""


def sufficiency_rate(report: DataFrame) -> DataFrame:
    """One row: sufficient rows over all rows of the sufficiency report."""
    return report.agg(F.count("*").alias("rows"), F.count_if(F.col("status") == "sufficient").alias("sufficient"),
                      ).withColumn("sufficiency_rate", ratio("sufficient", "rows"))


SUFFICIENCY_RATE_SQL = _SUFF_CTE + """
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE status = 'sufficient') AS sufficient,
       CASE WHEN COUNT(*) <> 0 THEN round(CAST(COUNT(*) FILTER (WHERE status = 'sufficient') AS DOUBLE) / COUNT(*), 6)
       END AS sufficiency_rate
FROM r
"""


def sufficiency_by_product_site(order_header: DataFrame, order_item: DataFrame,
                                inventory_monthly: DataFrame) -> DataFrame:
    """Per vehicle and location: months tested, months sufficient, rate (no data counts as short)."""
    report = inventory_sufficiency_report(order_header, order_item, inventory_monthly)
    return (report.filter(F.col("status") != "zero_demand")
            .groupBy("product_id", "location_id")
            .agg(F.count("*").alias("months"), F.count_if(F.col("status") == "sufficient").alias("sufficient_months"))
            .withColumn("sufficiency_rate", ratio("sufficient_months", "months")))


SUFFICIENCY_BY_PRODUCT_SITE_SQL = _SUFF_CTE + """
SELECT product_id, location_id, COUNT(*) AS months, COUNT(*) FILTER (WHERE status = 'sufficient') AS sufficient_months,
       round(CAST(COUNT(*) FILTER (WHERE status = 'sufficient') AS DOUBLE) / COUNT(*), 6) AS sufficiency_rate
FROM r WHERE status <> 'zero_demand' GROUP BY ALL
"""


def days_of_cover(order_header: DataFrame, order_item: DataFrame, inventory_monthly: DataFrame,
                  band: tuple[float, float] = (35.0, 50.0)) -> DataFrame:
    """Stock / demand x 30 per vehicle, location and month with demand and stock, against the target band."""
    report = inventory_sufficiency_report(order_header, order_item, inventory_monthly)
    rows = report.filter((F.col("demand_quantity") > 0) & (F.col("status") != "no_inventory_data"))
    days = F.col("inventory_quantity").cast("double") / F.col("demand_quantity").cast("double") * 30.0
    return (rows.withColumn("days_of_cover", days)
            .select(*_KEYS, "demand_quantity", "inventory_quantity", "days_of_cover",
                    F.col("days_of_cover").between(band[0], band[1]).alias("in_band")))


DAYS_OF_COVER_SQL = _SUFF_CTE + """
SELECT product_id, location_id, year_month, CAST(demand AS BIGINT) AS demand_quantity,
       CAST(stock AS BIGINT) AS inventory_quantity, CAST(stock AS DOUBLE) / CAST(demand AS DOUBLE) * 30 AS days_of_cover,
       CAST(stock AS DOUBLE) / CAST(demand AS DOUBLE) * 30 BETWEEN 35 AND 50 AS in_band
FROM r WHERE demand > 0 AND status <> 'no_inventory_data'
"""


def current_inventory(order_header: DataFrame, order_item: DataFrame, inventory_monthly: DataFrame,
                      last_month: str = "2025-11", this_month: str = "2025-12", carry_factor: float = 0.9) -> DataFrame:
    """Current stock per vehicle and location from last month's stock and this month's demand.

    Over keys on either side: this month's demand if positive, else
    trunc(last stock x carry_factor) if that stock is positive, else no row.
    """
    keys = ["product_id", "location_id"]
    last = (stock_by_month(inventory_monthly.filter(F.col("year_month") == last_month))
            .select(*keys, F.col("inventory_quantity").alias("last_stock")))
    demand = (monthly_demand(order_header, order_item).filter(F.col("year_month") == this_month)
              .select(*keys, F.col("units").alias("demand")))
    both = _join_keys(demand, last, keys, "full_outer")
    carried = (F.col("last_stock") * F.lit(Decimal(str(carry_factor)))).cast("bigint")
    qty = (F.when(F.col("demand") > 0, F.col("demand")).when(F.col("last_stock") > 0, carried))
    source = F.when(F.col("demand") > 0, F.lit("demand")).when(F.col("last_stock") > 0, F.lit("carried"))
    return (both.select(*keys, qty.cast("bigint").alias("inventory_quantity"), source.alias("source"))
            .filter(F.col("source").isNotNull()))


CURRENT_INVENTORY_SQL = with_ctes(LINES_CTE, """
d AS (SELECT product_id, location_id, SUM(COALESCE(quantity, 0)) AS demand FROM lines WHERE year_month = '2025-12'
      GROUP BY ALL),
s AS (SELECT product_id, location_id, SUM(COALESCE(inventory_quantity, 0)) AS last_stock FROM inventory_monthly
      WHERE year_month = '2025-11' GROUP BY ALL),
b AS (SELECT COALESCE(d.product_id, s.product_id) AS product_id, COALESCE(d.location_id, s.location_id) AS location_id,
             d.demand, s.last_stock
      FROM d FULL JOIN s ON d.product_id = s.product_id AND d.location_id IS NOT DISTINCT FROM s.location_id)""") + """
SELECT product_id, location_id,
       CAST(CASE WHEN demand > 0 THEN demand ELSE trunc(last_stock * 0.9) END AS BIGINT) AS inventory_quantity,
       CASE WHEN demand > 0 THEN 'demand' ELSE 'carried' END AS source
FROM b WHERE demand > 0 OR last_stock > 0
"""


def latest_snapshot_stock(inventory_monthly: DataFrame) -> DataFrame:
    """Stock per vehicle and location in the latest month of the history, summed over statuses."""
    latest = inventory_monthly.agg(F.max("year_month").alias("year_month"))
    rows = inventory_monthly.join(F.broadcast(latest), "year_month")
    return (rows.groupBy("product_id", "location_id")
            .agg(F.sum(zero_if_null("inventory_quantity")).alias("stock_quantity")))


def stock_shortage(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """One month's demand per key against a stock table: shortage with missing stock as 0."""
    keys = ["product_id", "location_id"]
    joined = _join_keys(demand, stock.withColumn("_has", F.lit(True)), keys, "left")
    stock_q = F.when(F.col("_has").isNotNull(), F.col("stock_quantity"))
    shortage = F.greatest(F.lit(0), F.col("demand_quantity") - F.coalesce(stock_q, F.lit(0)))
    return joined.select(*keys, F.col("demand_quantity").cast("bigint").alias("demand_quantity"),
                         stock_q.cast("bigint").alias("stock_quantity"), shortage.cast("bigint").alias("shortage"),
                         (shortage > 0).alias("short"))


def latest_stock_shortage(order_header: DataFrame, order_item: DataFrame, stock: DataFrame,
                          month: str = "2025-12") -> DataFrame:
    """One month's demand per vehicle and location against current stock."""
    demand = (monthly_demand(order_header, order_item).filter(F.col("year_month") == month)
              .select("product_id", "location_id", F.col("units").alias("demand_quantity")))
    return stock_shortage(demand, stock)


def inventory_stats(inventory_monthly: DataFrame) -> DataFrame:
    """Records and quantity statistics per (normalised) status and overall ('*ALL*')."""
    rows = inventory_monthly.withColumn("inventory_status", norm_text("inventory_status"))
    q = F.col("inventory_quantity")
    out = rows.rollup("inventory_status").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("records"), F.sum(q).alias("total_quantity"),
        F.avg(q.cast("double")).alias("mean_quantity"), F.min(q).alias("min_quantity"),
        F.max(q).alias("max_quantity"))
    return out.select(F.when(F.col("_g") == 1, F.lit("*ALL*")).otherwise(F.col("inventory_status"))
                      .alias("inventory_status"), "records", F.col("total_quantity").cast("bigint"),
                      "mean_quantity", "min_quantity", "max_quantity")


INVENTORY_STATS_SQL = """
WITH r AS (SELECT lower(trim(inventory_status)) AS s, inventory_quantity AS q FROM inventory_monthly)
SELECT s AS inventory_status, COUNT(*) AS records, CAST(SUM(q) AS BIGINT) AS total_quantity,
       AVG(CAST(q AS DOUBLE)) AS mean_quantity, MIN(q) AS min_quantity, MAX(q) AS max_quantity FROM r GROUP BY 1
UNION ALL
SELECT '*ALL*', COUNT(*), CAST(SUM(q) AS BIGINT), AVG(CAST(q AS DOUBLE)), MIN(q), MAX(q) FROM r
"""
