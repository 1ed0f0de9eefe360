"""Payroll: labor cost split, department summaries, site workload and pay recomputation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import norm_text, year_month, zero_if_null
from supplylens.operators.facts import MONEY, gross_pay
from supplylens.plans.sql_common import PAYROLL_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats

# Overtime rule for manufacturing staff: per order, per unit above a free allowance,
# clamped to a floor and a cap; a flat amount for idle months and other staff.
OVERTIME_PER_ORDER = 4000
OVERTIME_PER_EXTRA_UNIT = 500
OVERTIME_FREE_UNITS = 50
OVERTIME_FLOOR = 20_000
OVERTIME_CAP = 150_000
FLAT_OVERTIME = 30_000
# Deductions on base salary + overtime, each truncated to whole yen: pension,
# health insurance, employment insurance, income tax, resident tax.
DEDUCTION_RATES: tuple[str, ...] = ("0.05", "0.09", "0.006", "0.06", "0.06")


def labor_cost_split(payroll_record: DataFrame) -> DataFrame:
    """Gross pay of manufacturing staff, of everyone else, and the total."""
    pay = gross_pay(payroll_record)
    manuf = norm_text("department") == "manufacturing"
    out = pay.agg(F.sum(F.when(manuf, F.col("gross_pay")).otherwise(F.lit(0))).alias("m"),
                  F.sum(F.when(manuf, F.lit(0)).otherwise(F.col("gross_pay"))).alias("o"))
    return out.select(zero_if_null("m").cast(MONEY).alias("manufacturing_labor"),
                      zero_if_null("o").cast(MONEY).alias("other_labor"),
                      (zero_if_null("m") + zero_if_null("o")).cast(MONEY).alias("total_labor"))


LABOR_COST_SPLIT_SQL = with_ctes(PAYROLL_CTE) + """
SELECT CAST(COALESCE(SUM(gross_pay) FILTER (WHERE lower(trim(department)) = 'manufacturing'), 0) AS DECIMAL(38,2))
         AS manufacturing_labor,
       CAST(COALESCE(SUM(gross_pay) FILTER (WHERE lower(trim(department)) IS DISTINCT FROM 'manufacturing'), 0)
         AS DECIMAL(38,2)) AS other_labor,
       CAST(COALESCE(SUM(gross_pay), 0) AS DECIMAL(38,2)) AS total_labor
FROM pay
"""


def payroll_by_department(payroll_record: DataFrame) -> DataFrame:
    """Records, months, employees, net pay total and mean per department, plus an overall row (NULL)."""
    rows = gross_pay(payroll_record).withColumn("department", norm_text("department"))
    out = rows.rollup("department").agg(
        F.count("*").alias("records"), F.count_distinct("payment_period").alias("months"),
        F.count_distinct("employee_id").alias("employees"), F.sum("net_salary").cast(MONEY).alias("total_net"))
    return out.withColumn("mean_net", F.col("total_net").cast("double") / F.col("records"))


PAYROLL_BY_DEPARTMENT_SQL = with_ctes(PAYROLL_CTE) + """
SELECT lower(trim(department)) AS department, COUNT(*) AS records, COUNT(DISTINCT payment_period) AS months,
       COUNT(DISTINCT employee_id) AS employees, CAST(SUM(net_salary) AS DECIMAL(38,2)) AS total_net,
       CAST(SUM(net_salary) AS DOUBLE) / COUNT(*) AS mean_net
FROM pay GROUP BY ROLLUP (lower(trim(department)))
"""


def site_workload(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Orders and ordered units per location and month; orders without lines still count.

    Lines are summed per order first, so the join to the headers is one-to-one.
    """
    heads = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                         "order_header")
    units = (drop_repeats(order_item, "order_item").groupBy("order_id")
             .agg(F.sum(zero_if_null("quantity")).alias("units")))
    return (heads.join(units, "order_id", "left")
            .groupBy("location_id", year_month("order_timestamp").alias("year_month"))
            .agg(F.count("*").alias("orders"), F.sum(zero_if_null("units")).cast("bigint").alias("units")))


SITE_WORKLOAD_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_timestamp, location_id FROM order_header),
u AS (SELECT order_id, SUM(COALESCE(quantity, 0)) AS units FROM (SELECT DISTINCT * FROM order_item) GROUP BY 1)
SELECT h.location_id, strftime(h.order_timestamp, '%Y-%m') AS year_month, COUNT(*) AS orders,
       CAST(SUM(COALESCE(u.units, 0)) AS BIGINT) AS units
FROM h LEFT JOIN u ON h.order_id = u.order_id GROUP BY ALL
"""


def compute_payroll(payroll_record: DataFrame, workload: DataFrame) -> DataFrame:
    """Recompute overtime, deductions and net pay from each site's monthly order workload.

    The site is the cost centre without its ``CC-`` prefix. Manufacturing overtime =
    orders x 4000 + max(units - 50, 0) x 500, clamped to 20,000..150,000, or a flat
    30,000 in a month without orders; other staff get 30,000. Five deductions on
    base + overtime are each truncated to whole yen.
    """
    rows = drop_repeats(payroll_record, "payroll_record").withColumn(
        "_site", F.regexp_replace(F.col("cost_center"), "^CC-", ""))
    # One row per site and month. Its size is known once it is computed, and decides then how it is joined.
    work = workload.select(F.col("location_id").alias("_site"), F.col("year_month").alias("payment_period"), "orders", "units")
    joined = rows.join(work, ["_site", "payment_period"], "left")
    busy = F.least(F.greatest(F.col("orders") * OVERTIME_PER_ORDER
                              + F.greatest(F.col("units") - OVERTIME_FREE_UNITS, F.lit(0)) * OVERTIME_PER_EXTRA_UNIT,
                              F.lit(OVERTIME_FLOOR)), F.lit(OVERTIME_CAP))
    manuf = norm_text("department") == "manufacturing"
    has_orders = F.coalesce(F.col("orders"), F.lit(0)) > 0
    overtime = F.when(manuf & has_orders, busy).otherwise(F.lit(FLAT_OVERTIME)).cast(MONEY)
    taxable = F.col("base_salary") + F.col("overtime_pay")
    deductions = None
    for rate in DEDUCTION_RATES:
        part = (F.col("_taxable") * F.lit(Decimal(rate))).cast("bigint")
        deductions = part if deductions is None else deductions + part
    out = (joined.withColumn("overtime_pay", overtime).withColumn("_taxable", taxable)
           .withColumn("deductions", deductions.cast("decimal(18,2)")))
    net = F.col("_taxable") + zero_if_null("allowances") - F.col("deductions")
    return out.select("payroll_id", "employee_id", "payment_period",
                      F.col("overtime_pay").cast("decimal(18,2)").alias("overtime_pay"), "deductions",
                      net.cast("decimal(18,2)").alias("net_salary"))


COMPUTE_PAYROLL_SQL = f"""
WITH w AS ({SITE_WORKLOAD_SQL}),
p AS (SELECT DISTINCT * FROM payroll_record),
j AS (SELECT p.*, w.orders, w.units FROM p LEFT JOIN w
        ON w.location_id = regexp_replace(p.cost_center, '^CC-', '') AND w.year_month = p.payment_period),
o AS (SELECT *, CASE WHEN lower(trim(department)) = 'manufacturing' AND COALESCE(orders, 0) > 0
                     THEN least(greatest(orders * 4000 + greatest(units - 50, 0) * 500, 20000), 150000)
                     ELSE 30000 END AS ot FROM j),
t AS (SELECT *, base_salary + ot AS taxable FROM o),
d AS (SELECT *, trunc(taxable * 0.05) + trunc(taxable * 0.09) + trunc(taxable * 0.006) + trunc(taxable * 0.06)
                + trunc(taxable * 0.06) AS ded FROM t)
SELECT payroll_id, employee_id, payment_period, CAST(ot AS DECIMAL(18,2)) AS overtime_pay,
       CAST(ded AS DECIMAL(18,2)) AS deductions,
       CAST(taxable + COALESCE(allowances, 0) - ded AS DECIMAL(18,2)) AS net_salary
FROM d
"""
