"""Demand forecast and stock policy: latest forecast, demand percentiles, safety stock,
policy costs, the best tolerance, and a weekly quantile forecast learned from orders.

Forecast rows have the layout product_id, site_id, snapshot_date, forecast_week,
mean, p10, p50, p90 (weekly units).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.calendar import week_start
from supplylens.functions.columns import norm_text, zero_if_null
from supplylens.operators.bom import leaf_requirements
from supplylens.plans.sql_common import LINES_CTE, with_ctes
from supplylens.sources.catalog import table_schema

# Stock-out tolerances compared by the policy jobs.
TOLERANCES: tuple[float, ...] = (0.001, 0.05, 0.10, 0.30)
# Percentiles reported by the demand-percentile job.
REPORTED_PERCENTILES: tuple[float, ...] = (70.0, 90.0, 95.0, 99.9)
# z-score of the 90th percentile of the standard normal distribution.
Z90 = 1.2815516


def latest_forecast(forecast: DataFrame) -> DataFrame:
    """Newest forecast row per product and site: greatest snapshot, then greatest week."""
    row = F.struct("snapshot_date", "forecast_week", "mean", "p10", "p50", "p90")
    best = F.max_by(row, F.struct("snapshot_date", "forecast_week"))
    return (forecast.groupBy("product_id", "site_id").agg(best.alias("r"))
            .select("product_id", "site_id", "r.snapshot_date", "r.forecast_week",
                    F.col("r.mean").cast("double").alias("mean"), F.col("r.p10").cast("double").alias("p10"),
                    F.col("r.p50").cast("double").alias("p50"), F.col("r.p90").cast("double").alias("p90")))


def demand_at(q: Column, p10: Column, p50: Column, p90: Column) -> Column:
    """Piecewise-linear demand at percentile q through (10, p10), (50, p50), (90, p90).

    Outside 10..90 the nearest segment is extended; the result is floored at 0.
    """
    low = p10 + (q - 10.0) / 40.0 * (p50 - p10)
    high = p50 + (q - 50.0) / 40.0 * (p90 - p50)
    return F.greatest(F.when(q <= 50.0, low).otherwise(high), F.lit(0.0))


def demand_percentile(forecast: DataFrame, percentiles: Sequence[float] = REPORTED_PERCENTILES) -> DataFrame:
    """Demand at each requested percentile per product and site, from the latest forecast."""
    latest = latest_forecast(forecast)
    qs = F.explode(F.array(*[F.lit(float(p)) for p in percentiles])).alias("percentile")
    rows = latest.select("product_id", "site_id", "p10", "p50", "p90", qs)
    return rows.select("product_id", "site_id", "percentile",
                       demand_at(F.col("percentile"), F.col("p10"), F.col("p50"), F.col("p90")).alias("demand"))


def safety_stock(forecast: DataFrame, lead_time_weeks: int = 2, cycle_weeks: int = 2,
                 tolerances: Sequence[float] = TOLERANCES) -> DataFrame:
    """Max stock and safety stock per product, site and stock-out tolerance.

    Over H = lead time + cycle weeks: max_stock = H x demand at percentile
    100 x (1 - tolerance); safety_stock = max_stock - H x p50.
    """
    h = float(lead_time_weeks + cycle_weeks)
    latest = latest_forecast(forecast)
    t = F.explode(F.array(*[F.lit(float(x)) for x in tolerances])).alias("tolerance")
    rows = latest.select("product_id", "site_id", "p10", "p50", "p90", t)
    q = F.lit(100.0) * (F.lit(1.0) - F.col("tolerance"))
    max_stock = F.lit(h) * demand_at(q, F.col("p10"), F.col("p50"), F.col("p90"))
    return rows.select("product_id", "site_id", "tolerance", "p10", "p50", "p90", max_stock.alias("max_stock"),
                       (max_stock - F.lit(h) * F.col("p50")).alias("safety_stock"))


def normal_pdf(z: Column) -> Column:
    return F.exp(-(z * z) / 2.0) / math.sqrt(2.0 * math.pi)


# Coefficients of Hart's rational approximation of the upper tail, highest power first.
TAIL_NUMERATOR = (3.52624965998911e-2, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871,
                  221.213596169931, 220.206867912376)
TAIL_DENOMINATOR = (8.83883476483184e-2, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674,
                    637.333633378831, 793.826512519948, 440.413735824752)


def normal_upper_tail(z: Column) -> Column:
    """The probability that a standard normal variable exceeds ``z``, with a small relative error far out too.

    Near the middle this is Hart's approximation; beyond 7.07, the first terms of the
    continued fraction.
    """
    x = F.abs(z)

    def polynomial(coefficients: Sequence[float]) -> Column:
        out = F.lit(coefficients[0])
        for c in coefficients[1:]:
            out = out * x + c
        return out

    fraction = x + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = x + k / fraction
    near = F.exp(-(x * x) / 2.0) * polynomial(TAIL_NUMERATOR) / polynomial(TAIL_DENOMINATOR)
    tail = F.when(x < 7.07106781186547, near).otherwise(normal_pdf(x) / fraction)
    return F.when(z >= 0, tail).otherwise(1.0 - tail)


def policy_costs(forecast: DataFrame, lead_time_weeks: int = 2, cycle_weeks: int = 2, storage_cost: float = 1.0,
                 stockout_cost: float = 50.0, tolerances: Sequence[float] = TOLERANCES) -> DataFrame:
    """Expected holding plus stock-out cost of each tolerance under normal weekly demand.

    sigma = (p90 - p10) / (2 x 1.2815516); over H weeks sigma_H = sigma x sqrt(H) and
    z = (max_stock - H x p50) / sigma_H. Expected shortage = sigma_H x (phi(z) -
    z x (1 - Phi(z))), or max(H x p50 - max_stock, 0) when sigma is 0.
    """
    h = float(lead_time_weeks + cycle_weeks)
    stock = safety_stock(forecast, lead_time_weeks, cycle_weeks, tolerances)
    sigma = (F.col("p90") - F.col("p10")) / (2.0 * Z90)
    sigma_h = sigma * math.sqrt(h)
    z = (F.col("max_stock") - F.lit(h) * F.col("p50")) / sigma_h
    loss = sigma_h * (normal_pdf(z) - z * normal_upper_tail(z))
    shortage = F.when(sigma == 0, F.greatest(F.lit(h) * F.col("p50") - F.col("max_stock"), F.lit(0.0))).otherwise(loss)
    out = stock.withColumn("expected_shortage", shortage)
    return out.select("product_id", "site_id", "tolerance", (F.col("max_stock") * storage_cost).alias("holding_cost"),
                      "expected_shortage", (F.col("expected_shortage") * stockout_cost).alias("stockout_cost"),
                      (F.col("max_stock") * storage_cost + F.col("expected_shortage") * stockout_cost)
                      .alias("total_cost"), "max_stock", "safety_stock")


def best_policy(costs: DataFrame) -> DataFrame:
    """The cheapest tolerance per product and site (ties to the lower tolerance)."""
    row = F.struct("tolerance", "max_stock", "safety_stock", "total_cost")
    best = F.min_by(row, F.struct("total_cost", "tolerance"))
    return (costs.groupBy("product_id", "site_id").agg(best.alias("b"))
            .select("product_id", "site_id", "b.tolerance", "b.max_stock", "b.safety_stock", "b.total_cost"))


def policy_table(forecast: DataFrame, run_id: str) -> DataFrame:
    """The recommended policy per product and site, the snapshot it rests on, and the run that made it."""
    latest = latest_forecast(forecast)
    snapshots = latest.select("product_id", "site_id", "snapshot_date")
    return (best_policy(policy_costs(latest)).join(snapshots, ["product_id", "site_id"])
            .withColumn("run_id", F.lit(run_id)))


# --------------------------------------------------------------------------- forecasting from orders

def weekly_history(lines: DataFrame, to_last_week: bool = False) -> DataFrame:
    """Weekly units per (product, site), zero-filled between each key's first and last week.

    With ``to_last_week``, zeros go on to the last week with any order, over all keys.
    """
    weekly = (lines.groupBy("product_id", F.col("location_id").alias("site_id"),
                            week_start("order_timestamp").alias("week"))
              .agg(F.sum(zero_if_null("quantity")).cast("double").alias("units")))
    span = weekly.groupBy("product_id", "site_id").agg(F.min("week").alias("w0"), F.max("week").alias("w1"))
    if to_last_week:
        last = F.broadcast(weekly.agg(F.max("week").alias("_end")).withColumn("_one", F.lit(1)))
        span = span.withColumn("_one", F.lit(1)).join(last, "_one").withColumn("w1", F.col("_end"))
    grid = span.select("product_id", "site_id",
                       F.explode(F.sequence("w0", "w1", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    vals = weekly.select(*[F.col(c).alias(f"_w_{c}") for c in ("product_id", "site_id", "week", "units")])
    cond = [F.col("product_id") == F.col("_w_product_id"), F.col("site_id").eqNullSafe(F.col("_w_site_id")),
            F.col("week") == F.col("_w_week")]
    return (grid.join(vals, cond, "left")
            .select("product_id", "site_id", "week", F.coalesce(F.col("_w_units"), F.lit(0.0)).alias("units")))


def weekly_demand_quantile_forecast(lines: DataFrame, horizon_weeks: int = 4,
                                    as_of_week: str | None = None) -> DataFrame:
    """Forecast weekly demand quantiles per (product, site) for the weeks after the history.

    The model is each key's empirical distribution of weekly units over all weeks of
    its history: the mean and the interpolated P10, P50 and P90. Weeks without orders
    count as zero between its first and last one. Forecast weeks follow the last week with any
    order (or the weeks from ``as_of_week`` on, when backtesting), so every key is
    forecast for the same calendar weeks. Backtests drop later lines before zero weeks
    are filled in, so nothing of a key's future shows. Each key holds one value a
    week, so the calendar bounds the per-key quantile buffer.
    """
    if as_of_week is not None:
        lines = lines.filter(F.col("order_timestamp") < F.to_date(F.lit(as_of_week)))
    hist = weekly_history(lines)
    last = F.broadcast(hist.agg(F.max("week").alias("_last")).withColumn("_one", F.lit(1)))
    stats = (hist.groupBy("product_id", "site_id")
             .agg(F.avg("units").alias("mean"), F.percentile("units", [0.1, 0.5, 0.9]).alias("q"))
             .withColumn("_one", F.lit(1)).join(last, "_one"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("_k")
    return stats.select("product_id", "site_id", "_last", "mean", "q", ahead).select(
        "product_id", "site_id", F.date_add("_last", F.col("_k") * 7).alias("forecast_week"),
        F.date_add("_last", 7).alias("snapshot_date"), "mean", F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


WEEKLY_DEMAND_QUANTILE_FORECAST_SQL = with_ctes(LINES_CTE, """
wk AS (SELECT product_id, location_id AS site_id, CAST(date_trunc('week', order_timestamp) AS DATE) AS week,
              CAST(SUM(COALESCE(quantity, 0)) AS DOUBLE) AS units FROM lines GROUP BY ALL),
span AS (SELECT product_id, site_id, min(week) AS w0, max(week) AS w1 FROM wk GROUP BY ALL),
grid AS (SELECT product_id, site_id, w1, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS week
         FROM span),
hist AS (SELECT g.product_id, g.site_id, g.w1, g.week, COALESCE(w.units, 0) AS units
         FROM grid g LEFT JOIN wk w ON w.product_id = g.product_id AND w.site_id IS NOT DISTINCT FROM g.site_id
          AND w.week = g.week),
stats AS (SELECT product_id, site_id, avg(units) AS mean, quantile_cont(units, 0.1) AS p10,
                 quantile_cont(units, 0.5) AS p50, quantile_cont(units, 0.9) AS p90
          FROM hist GROUP BY ALL),
last_week AS (SELECT max(week) AS l FROM hist)""") + """
SELECT product_id, site_id, CAST(l + 7 * k AS DATE) AS forecast_week, CAST(l + 7 AS DATE) AS snapshot_date,
       mean, p10, p50, p90
FROM stats, last_week, (SELECT unnest([1, 2, 3, 4]) AS k)
"""


def available_stock(inventory_monthly: DataFrame) -> DataFrame:
    """(product_id, site_id, available_stock): the stock free to use at the end of the table's latest month; NULL counts 0."""
    newest = F.broadcast(inventory_monthly.agg(F.max("year_month").alias("year_month")))
    free = inventory_monthly.filter(norm_text("inventory_status") == "available").join(newest, "year_month")
    return free.groupBy("product_id", F.col("location_id").alias("site_id")).agg(
        F.sum(zero_if_null("inventory_quantity")).cast("bigint").alias("available_stock"))


def replenishment_run(lines: DataFrame, inventory_monthly: DataFrame, folder: str) -> DataFrame:
    """From sales lines to what to order: a learned forecast, the cheapest stock policy for it, and the stock that lacks.

    Writes ``folder/forecast`` in the layout of stored forecasts, ``folder/policy`` and
    ``folder/proposals``, each read back for the next step, and returns the proposals:
    one row per product and site with order history. ``order_quantity`` is what is missing
    to the policy's highest stock. A NULL site is one of its own, without stock.
    """
    spark = lines.sparkSession
    layout = table_schema("demand_forecast")
    weekly_demand_quantile_forecast(lines).select(*[F.col(f.name).cast(f.dataType) for f in layout]).write.parquet(f"{folder}/forecast")
    latest = latest_forecast(spark.read.parquet(f"{folder}/forecast"))
    best_policy(policy_costs(latest)).write.parquet(f"{folder}/policy")
    policy = spark.read.parquet(f"{folder}/policy").withColumnsRenamed({"product_id": "_product", "site_id": "_site"})
    planned = latest.select("product_id", "site_id", "p10", "p50", "p90").join(
        policy, (F.col("product_id") == F.col("_product")) & F.col("site_id").eqNullSafe(F.col("_site")))
    stock = zero_if_null("available_stock").cast("bigint")
    (planned.join(available_stock(inventory_monthly), ["product_id", "site_id"], "left")
     .select("product_id", "site_id", "p10", "p50", "p90", "tolerance", "max_stock", "safety_stock", "total_cost",
             stock.alias("available_stock"), F.greatest(F.col("max_stock") - stock, F.lit(0.0)).alias("order_quantity"))
     .write.parquet(f"{folder}/proposals"))
    return spark.read.parquet(f"{folder}/proposals")


def vehicles_to_build(demand_forecast: DataFrame, inventory_monthly: DataFrame, weeks: int = 4) -> DataFrame:
    """(product_id, site_id, vehicles): the newest median forecast for some weeks less available stock, in whole vehicles."""
    newest = F.max_by("p50", F.struct("snapshot_date", "forecast_week"))
    demand = demand_forecast.groupBy("product_id", "site_id").agg(newest.alias("p50"))
    lacking = F.lit(weeks) * F.col("p50") - zero_if_null("available_stock")
    return (demand.join(available_stock(inventory_monthly), ["product_id", "site_id"], "left")
            .select("product_id", "site_id", F.greatest(F.ceil(lacking), F.lit(0)).cast("bigint").alias("vehicles")))


def material_requirements_plan(demand_forecast: DataFrame, inventory_monthly: DataFrame, bom_line: DataFrame) -> DataFrame:
    """Components needed per plant and supplier for the vehicles to build, through every level of the bill of materials.

    ``supplier_id`` is that of the row that lists the component, and NULL is a group.
    Vehicles without a bill at the plant are left out; see ``vehicles_without_bom``.
    """
    needs = vehicles_to_build(demand_forecast, inventory_monthly).select(
        "site_id", F.col("product_id").alias("item"), F.col("vehicles").alias("quantity")).filter("quantity > 0")
    parts = leaf_requirements(needs, bom_line.distinct(), part_cols=["supplier_id"])
    return parts.filter("quantity > 0").select(
        "site_id", F.col("item").alias("component_product_id"), "supplier_id",
        F.col("quantity").cast("decimal(38,8)").alias("required_quantity"))


def vehicles_without_bom(demand_forecast: DataFrame, inventory_monthly: DataFrame, bom_line: DataFrame) -> DataFrame:
    """(product_id, site_id, vehicles) to build without a bill of materials at the plant, so that no parts are planned."""
    built = vehicles_to_build(demand_forecast, inventory_monthly).filter("vehicles > 0")
    return built.join(bom_line.select("product_id", "site_id").distinct(), ["product_id", "site_id"], "left_anti")


VEHICLES_TO_BUILD_CTE = """
stock AS (SELECT product_id, location_id, SUM(COALESCE(inventory_quantity, 0)) AS available FROM inventory_monthly
          WHERE year_month = (SELECT max(year_month) FROM inventory_monthly)
            AND lower(trim(inventory_status)) = 'available' GROUP BY ALL),
latest AS (SELECT product_id, site_id, arg_max(p50, (snapshot_date, forecast_week)) AS p50 FROM demand_forecast GROUP BY ALL),
build AS (SELECT l.product_id, l.site_id,
                 CAST(greatest(ceil(4 * l.p50 - COALESCE(s.available, 0)), 0) AS BIGINT) AS vehicles
          FROM latest l LEFT JOIN stock s ON s.product_id = l.product_id AND s.location_id = l.site_id),
bom AS (SELECT DISTINCT * FROM bom_line)"""

MATERIAL_REQUIREMENTS_PLAN_SQL = "WITH RECURSIVE" + VEHICLES_TO_BUILD_CTE + """,
need AS (
  SELECT site_id, product_id AS item, CAST(NULL AS VARCHAR) AS supplier_id, CAST(vehicles AS DECIMAL(24,8)) AS q, 0 AS depth
  FROM build WHERE vehicles > 0
  UNION ALL
  SELECT n.site_id, b.component_product_id, b.supplier_id,
         CAST(n.q * CAST(b.component_quantity_per AS DECIMAL(13,4)) AS DECIMAL(24,8)), n.depth + 1
  FROM need n JOIN bom b ON b.product_id = n.item AND b.site_id = n.site_id)
SELECT site_id, item AS component_product_id, supplier_id, CAST(SUM(q) AS DECIMAL(38,8)) AS required_quantity
FROM need n WHERE depth > 0 AND NOT EXISTS (SELECT 1 FROM bom b WHERE b.product_id = n.item AND b.site_id = n.site_id)
GROUP BY ALL HAVING SUM(q) > 0
"""

VEHICLES_WITHOUT_BOM_SQL = "WITH" + VEHICLES_TO_BUILD_CTE + """
SELECT product_id, site_id, vehicles FROM build v
WHERE vehicles > 0 AND NOT EXISTS (SELECT 1 FROM bom b WHERE b.product_id = v.product_id AND b.site_id = v.site_id)
"""


def forecast_accuracy(forecast: DataFrame, lines: DataFrame) -> DataFrame:
    """How well stored weekly forecasts met the ordered units, per product, site and weeks ahead.

    Weeks between the first and the last with any order line are scored; a week without
    lines of a product and site counts as zero demand. Repeated forecast rows count once.
    """
    weekly = (lines.groupBy("product_id", F.col("location_id").alias("site_id"),
                            week_start("order_timestamp").alias("forecast_week"))
              .agg(F.sum(zero_if_null("quantity")).cast("double").alias("_units")))
    span = weekly.agg(F.min("forecast_week").alias("_first"), F.max("forecast_week").alias("_last"))
    scored = forecast.distinct().join(F.broadcast(span), F.col("forecast_week").between(F.col("_first"), F.col("_last")))
    actual = F.coalesce(F.col("_units"), F.lit(0.0))
    rows = scored.join(weekly, ["product_id", "site_id", "forecast_week"], "left").select(
        "product_id", "site_id", F.expr("int(datediff(forecast_week, snapshot_date) div 7)").alias("weeks_ahead"),
        actual.alias("actual"), *[F.col(c).cast("double").alias(c) for c in ("mean", "p10", "p50", "p90")])

    def loss(quantile: str, q: float) -> Column:
        over = F.col("actual") - F.col(quantile)
        return F.greatest(over * q, over * (q - 1.0))

    return rows.groupBy("product_id", "site_id", "weeks_ahead").agg(
        F.count("*").alias("forecasts"), F.avg(F.col("mean") - F.col("actual")).alias("bias"),
        F.avg(F.abs(F.col("p50") - F.col("actual"))).alias("mean_absolute_error"),
        F.avg(F.col("actual").between(F.col("p10"), F.col("p90")).cast("double")).alias("coverage"),
        F.avg((loss("p10", 0.1) + loss("p50", 0.5) + loss("p90", 0.9)) / 3.0).alias("pinball_loss"))


FORECAST_ACCURACY_SQL = with_ctes(LINES_CTE, """
wk AS (SELECT product_id, location_id, CAST(date_trunc('week', order_timestamp) AS DATE) AS week,
              SUM(COALESCE(quantity, 0)) AS units FROM lines GROUP BY ALL),
f AS (SELECT DISTINCT * FROM demand_forecast),
s AS (SELECT f.product_id, f.site_id, (f.forecast_week - f.snapshot_date) // 7 AS weeks_ahead,
             CAST(COALESCE(wk.units, 0) AS DOUBLE) AS a, f.mean, f.p10, f.p50, f.p90
      FROM f LEFT JOIN wk ON wk.product_id = f.product_id AND wk.location_id = f.site_id AND wk.week = f.forecast_week
      WHERE f.forecast_week BETWEEN (SELECT min(week) FROM wk) AND (SELECT max(week) FROM wk))""") + """
SELECT product_id, site_id, weeks_ahead, COUNT(*) AS forecasts, AVG(mean - a) AS bias,
       AVG(abs(p50 - a)) AS mean_absolute_error, AVG(CASE WHEN a BETWEEN p10 AND p90 THEN 1.0 ELSE 0.0 END) AS coverage,
       (AVG(greatest(0.1 * (a - p10), -0.9 * (a - p10))) + AVG(greatest(0.5 * (a - p50), -0.5 * (a - p50)))
        + AVG(greatest(0.9 * (a - p90), -0.1 * (a - p90)))) / 3 AS pinball_loss
FROM s GROUP BY ALL
"""


def pinball_loss(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean pinball loss over P10, P50 and P90 of a forecast against actual weekly units."""
    j = forecast.join(actual, ["product_id", "site_id", "forecast_week"])

    def loss(q, tau):
        diff = F.col("units") - F.col(q)
        return F.greatest(diff * tau, diff * (tau - 1.0))

    return j.agg(((F.avg(loss("p10", 0.1)) + F.avg(loss("p50", 0.5)) + F.avg(loss("p90", 0.9))) / 3.0)
                 .alias("pinball_loss"))
