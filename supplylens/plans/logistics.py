"""Shipments and freight: splitting lines into shipments, rating freight, cost reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.calendar import billing_date
from supplylens.functions.columns import norm_text, pct
from supplylens.operators.facts import MONEY
from supplylens.operators.windows import sequence_numbers
from supplylens.sources.catalog import drop_repeats

# Freight tariff: base charge per shipment by transport mode, plus a rate per unit.
FREIGHT_BASE_BY_MODE: dict[str, int] = {"road": 100_000, "sea": 200_000, "air": 350_000}
FREIGHT_UNIT_RATE = 25_000
# Expedite surcharge as a share of the freight charge, when the first line is delayed.
EXPEDITE_RATE = 0.4


def split_shipments(lines: DataFrame, shipments_col: str = "planned_shipments") -> DataFrame:
    """Split each line's quantity over its planned number of shipments.

    Shipment k of n gets quantity div n; the last also gets the remainder; empty
    shipments are dropped. Lines with NULL or non-positive quantity are skipped.
    Per line the shipped quantities sum to the ordered quantity.
    """
    n = F.col(shipments_col)
    q = F.col("quantity")
    seqs = (lines.filter(q.isNotNull() & (q > 0) & n.isNotNull() & (n > 0))
            .withColumn("shipment_seq", F.explode(F.sequence(F.lit(1), n.cast("int")))))
    share = F.expr(f"quantity div {shipments_col}")
    rest = F.when(F.col("shipment_seq") == n, q - share * n).otherwise(F.lit(0))
    return (seqs.withColumn("quantity", (share + rest).cast("bigint"))
            .filter(F.col("quantity") != 0)
            .select("order_id", "line_number", F.col("shipment_seq").cast("int").alias("shipment_seq"), "quantity"))


def rate_freight(shipment_item: DataFrame, base_by_mode: dict[str, int] | None = None,
                 unit_rate: int = FREIGHT_UNIT_RATE, expedite_rate: float = EXPEDITE_RATE) -> DataFrame:
    """Freight per shipment from mode and units, plus an expedite charge when its first line is delayed.

    Mode and status come from the first line (smallest order, then line number).
    freight = base(mode) + units x unit rate; expedite = trunc(freight x rate).
    Billed at the end of the month after dispatch. Unknown modes get no rows.
    """
    rates = base_by_mode or FREIGHT_BASE_BY_MODE
    ships = drop_repeats(shipment_item, "shipment_item")
    first = F.min(F.struct("order_id", "line_number", "transportation_mode", "delivery_status"))
    per = ships.groupBy("shipment_id").agg(
        F.sum("quantity").alias("units"), first.alias("first_line"),
        F.min("actual_ship_timestamp").alias("first_ship"))
    base = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v))])
    mode_base = F.try_element_at(base, F.col("first_line.transportation_mode"))
    freight = (mode_base + F.col("units") * F.lit(unit_rate)).cast(MONEY)
    delayed = norm_text(F.col("first_line.delivery_status")) == "delayed"
    expedite = (freight * F.lit(Decimal(str(expedite_rate)))).cast("bigint").cast(MONEY)
    charges = F.when(delayed, F.array(F.struct(F.lit("freight").alias("cost_type"), freight.alias("amount")),
                                      F.struct(F.lit("expedite").alias("cost_type"), expedite.alias("amount"))))
    charges = charges.otherwise(F.array(F.struct(F.lit("freight").alias("cost_type"), freight.alias("amount"))))
    rated = (per.filter(mode_base.isNotNull())
             .select("shipment_id", billing_date(F.to_date("first_ship")).alias("billing_date"),
                     F.explode(charges).alias("c")))
    return rated.select("shipment_id", F.col("c.cost_type").alias("cost_type"),
                        F.col("c.amount").cast("decimal(18,2)").alias("cost_amount"), "billing_date")


RATE_FREIGHT_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipment_item),
fl AS (SELECT shipment_id, transportation_mode AS mode, delivery_status AS status FROM (
         SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY order_id, line_number,
                                      transportation_mode NULLS FIRST, delivery_status NULLS FIRST) AS rn FROM s)
       WHERE rn = 1),
per AS (SELECT shipment_id, SUM(quantity) AS units, MIN(actual_ship_timestamp) AS first_ship, ANY_VALUE(fl.mode) AS mode,
               ANY_VALUE(fl.status) AS status
        FROM s JOIN fl USING (shipment_id) GROUP BY 1),
r AS (SELECT shipment_id, CASE mode WHEN 'road' THEN 100000 WHEN 'sea' THEN 200000 WHEN 'air' THEN 350000 END
               + units * 25000 AS freight, status,
             last_day(date_trunc('month', CAST(first_ship AS DATE)) + INTERVAL 1 MONTH) AS billing_date
      FROM per WHERE mode IN ('road', 'sea', 'air'))
SELECT shipment_id, 'freight' AS cost_type, CAST(freight AS DECIMAL(18,2)) AS cost_amount, billing_date FROM r
UNION ALL
SELECT shipment_id, 'expedite', CAST(trunc(freight * 0.4) AS DECIMAL(18,2)), billing_date FROM r
WHERE lower(trim(status)) = 'delayed'
"""


def assign_cost_ids(charges: DataFrame) -> DataFrame:
    """Gap-free ids per billing year, ``COST-<year>-<n>`` with n zero-padded to at least 3 digits.

    Within a year rows are ordered by billing date, shipment and cost type. The
    numbering never pulls a whole year into one task (see ``sequence_numbers``).
    """
    with_year = charges.withColumn("_year", F.year("billing_date"))
    # A date column holds at most 10,000 distinct years, which bounds the number of groups.
    numbered = sequence_numbers(with_year, ["billing_date", "shipment_id", "cost_type"], ["_year"], name="_n",
                                max_groups=10_000)
    cost_id = F.format_string("COST-%d-%03d", F.col("_year"), F.col("_n"))
    return numbered.select(cost_id.alias("cost_id"), "shipment_id", "cost_type", "billing_date")


ASSIGN_COST_IDS_SQL = f"""
SELECT 'COST-' || year(billing_date) || '-' || printf('%03d', row_number() OVER (PARTITION BY year(billing_date)
          ORDER BY billing_date, shipment_id, cost_type)) AS cost_id,
       shipment_id, cost_type, billing_date
FROM ({RATE_FREIGHT_SQL})
"""


def _costs(transport_cost: DataFrame) -> DataFrame:
    return drop_repeats(transport_cost.select("cost_id", "cost_type", "cost_amount", "billing_date"),
                        "transport_cost").withColumn("cost_type", norm_text("cost_type"))


def transport_cost_by_type(transport_cost: DataFrame) -> DataFrame:
    """Records, amount and share per cost type, plus a 'total' row (rollup)."""
    costs = _costs(transport_cost)
    g = F.grouping_id()
    rolled = (costs.rollup("cost_type")
              .agg(g.alias("_g"), F.count("*").alias("records"), F.sum("cost_amount").cast(MONEY).alias("amount")))
    everything = Window.partitionBy()  # one row per cost type: a handful of rows
    total = F.max(F.when(F.col("_g") == 1, F.col("amount"))).over(everything)
    return rolled.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("cost_type")).alias("cost_type"),
                         "records", "amount", pct("amount", total).alias("share_pct"))


TRANSPORT_COST_BY_TYPE_SQL = """
WITH c AS (SELECT lower(trim(cost_type)) AS cost_type, cost_amount FROM (SELECT DISTINCT * FROM transport_cost)),
t AS (SELECT cost_type, COUNT(*) AS records, SUM(cost_amount) AS amount FROM c GROUP BY 1
      UNION ALL SELECT 'total', COUNT(*), SUM(cost_amount) FROM c)
SELECT cost_type, records, CAST(amount AS DECIMAL(38,2)) AS amount,
       CASE WHEN (SELECT SUM(cost_amount) FROM c) <> 0
            THEN CAST(amount AS DOUBLE) / CAST((SELECT SUM(cost_amount) FROM c) AS DOUBLE) * 100 END AS share_pct
FROM t
"""


def transport_cost_by_year(transport_cost: DataFrame) -> DataFrame:
    """Per billing year: records, freight, expedite, total and the two shares in percent."""
    costs = _costs(transport_cost)

    def part(kind):
        return F.sum(F.when(F.col("cost_type") == kind, F.col("cost_amount")).otherwise(F.lit(0))).cast(MONEY)

    out = costs.groupBy(F.year("billing_date").alias("billing_year")).agg(
        F.count("*").alias("records"), part("freight").alias("freight"), part("expedite").alias("expedite"),
        F.sum("cost_amount").cast(MONEY).alias("total"))
    return out.withColumns({"freight_pct": pct("freight", "total"), "expedite_pct": pct("expedite", "total")})


TRANSPORT_COST_BY_YEAR_SQL = """
WITH c AS (SELECT lower(trim(cost_type)) AS cost_type, cost_amount, billing_date
           FROM (SELECT DISTINCT * FROM transport_cost)),
y AS (SELECT CAST(year(billing_date) AS INTEGER) AS billing_year, COUNT(*) AS records,
             SUM(CASE WHEN cost_type = 'freight' THEN cost_amount ELSE 0 END) AS freight,
             SUM(CASE WHEN cost_type = 'expedite' THEN cost_amount ELSE 0 END) AS expedite,
             SUM(cost_amount) AS total FROM c GROUP BY 1)
SELECT billing_year, records, CAST(freight AS DECIMAL(38,2)) AS freight, CAST(expedite AS DECIMAL(38,2)) AS expedite,
       CAST(total AS DECIMAL(38,2)) AS total,
       CASE WHEN total <> 0 THEN CAST(freight AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS freight_pct,
       CASE WHEN total <> 0 THEN CAST(expedite AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS expedite_pct
FROM y
"""
