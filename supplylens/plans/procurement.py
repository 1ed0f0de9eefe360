"""Purchasing: spend reports, header roll-ups, line repairs, PO derivation and cloning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import classify_by_prefix, is_blank, pct, trunc_yen, zero_if_null
from supplylens.operators.bom import explode_bom
from supplylens.operators.facts import MONEY, po_lines
from supplylens.operators.lines import broadcast_if_bounded
from supplylens.operators.windows import continue_sequence
from supplylens.plans.quality import expected_line_amounts
from supplylens.plans.sql_common import LINES_CTE, PO_LINES_CTE, with_ctes
from supplylens.sources.catalog import drop_repeats, table_schema

# Category of a direct material by its id prefix; first match wins, else "Other Parts".
MATERIAL_PREFIX_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("ENG-", "Engine Parts"),
    ("TRN-", "Transmission Parts"),
    ("ECU-", "Electronic Control Units"),
    ("BAT-", "Battery Components"),
    ("MTR-", "Motor Components"),
    ("INV-", "Inverter Components"),
    ("MAT-", "Raw Materials"),
    ("CMP-", "Electronic Components"),
    ("EXH-", "Exhaust Parts"),
    ("MFL-", "Muffler Parts"),
    ("ARM-", "Suspension Arms"),
    ("INT-", "Interior Parts"),
    ("SUS-", "Suspension Systems"),
)
OTHER_PARTS = "Other Parts"

# Money columns of a purchase line.
PO_LINE_MONEY_COLUMNS: tuple[str, ...] = (
    "unit_price_ex_tax", "line_subtotal_incl_tax", "line_subtotal_ex_tax", "line_tax_amount",
    "line_shipping_fee_incl_tax", "line_discount_incl_tax", "line_total_incl_tax", "reference_price_ex_tax",
)


def _items(po_item: DataFrame) -> DataFrame:
    return drop_repeats(po_item, "po_item")


def material_category(material_id: str = "material_id"):
    return classify_by_prefix(material_id, MATERIAL_PREFIX_CATEGORIES, OTHER_PARTS)


# --------------------------------------------------------------------------- spend reports

def classify_material_by_prefix(po_item: DataFrame) -> DataFrame:
    """Direct materials grouped by id-prefix category: lines, distinct materials, spend."""
    direct = (_items(po_item.select("purchase_order_id", "line_number", "material_id", "material_type",
                                    "line_total_incl_tax"))
              .filter(F.col("material_type") == "direct"))
    return (direct.groupBy(material_category().alias("material_category"))
            .agg(F.count("*").alias("lines"), F.count_distinct("material_id").alias("materials"),
                 F.sum("line_total_incl_tax").cast(MONEY).alias("spend")))


def _prefix_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN starts_with({col}, '{p}') THEN '{label}'" for p, label in MATERIAL_PREFIX_CATEGORIES)
    return f"CASE {whens} ELSE '{OTHER_PARTS}' END"


CLASSIFY_MATERIAL_BY_PREFIX_SQL = f"""
SELECT {_prefix_case_sql('material_id')} AS material_category, COUNT(*) AS lines,
       COUNT(DISTINCT material_id) AS materials, CAST(SUM(line_total_incl_tax) AS DECIMAL(38,2)) AS spend
FROM (SELECT DISTINCT * FROM po_item) WHERE material_type = 'direct' GROUP BY 1
"""


def procurement_spend(po_item: DataFrame) -> DataFrame:
    """Direct against indirect: lines, tax-inclusive spend, shares and indirect-to-direct ratio."""
    items = (_items(po_item.select("purchase_order_id", "line_number", "material_type", "line_total_incl_tax"))
             .filter(F.col("material_type").isin("direct", "indirect")))
    per_type = items.groupBy("material_type").agg(F.count("*").alias("lines"),
                                                  F.sum("line_total_incl_tax").cast(MONEY).alias("spend"))
    everything = Window.partitionBy()  # at most two rows: one per material type
    direct = F.sum(F.when(F.col("material_type") == "direct", F.col("spend"))).over(everything)
    indirect = F.sum(F.when(F.col("material_type") == "indirect", F.col("spend"))).over(everything)
    return per_type.select(
        "material_type", "lines", "spend",
        pct("lines", F.sum("lines").over(everything)).alias("line_share_pct"),
        pct("spend", F.sum("spend").over(everything)).alias("spend_share_pct"),
        pct(F.coalesce(indirect, F.lit(0)), F.coalesce(direct, F.lit(0))).alias("indirect_to_direct_pct"))


PROCUREMENT_SPEND_SQL = """
WITH t AS (SELECT material_type, COUNT(*) AS lines, SUM(line_total_incl_tax) AS spend
           FROM (SELECT DISTINCT * FROM po_item) WHERE material_type IN ('direct', 'indirect') GROUP BY 1),
tot AS (SELECT SUM(lines) AS l, SUM(spend) AS s,
               COALESCE(SUM(spend) FILTER (WHERE material_type = 'direct'), 0) AS d,
               COALESCE(SUM(spend) FILTER (WHERE material_type = 'indirect'), 0) AS i FROM t)
SELECT material_type, lines, CAST(spend AS DECIMAL(38,2)) AS spend,
       CASE WHEN l <> 0 THEN CAST(lines AS DOUBLE) / l * 100 END AS line_share_pct,
       CASE WHEN s <> 0 THEN CAST(spend AS DOUBLE) / CAST(s AS DOUBLE) * 100 END AS spend_share_pct,
       CASE WHEN d <> 0 THEN CAST(i AS DOUBLE) / CAST(d AS DOUBLE) * 100 END AS indirect_to_direct_pct
FROM t, tot
"""


def indirect_spend_by_category(po_item: DataFrame) -> DataFrame:
    """Indirect purchasing per category: lines, amount, share and rank, largest first."""
    items = (_items(po_item.select("purchase_order_id", "line_number", "material_type", "material_category",
                                   "line_total_incl_tax"))
             .filter(F.col("material_type") == "indirect"))
    per_cat = items.groupBy("material_category").agg(F.count("*").alias("lines"),
                                                     F.sum("line_total_incl_tax").cast(MONEY).alias("amount"))
    everything = Window.partitionBy()  # one row per category: a handful of rows
    order = Window.orderBy(F.col("amount").desc(), F.col("material_category").asc_nulls_last())
    return per_cat.select("material_category", "lines", "amount",
                          pct("amount", F.sum("amount").over(everything)).alias("share_pct"),
                          F.row_number().over(order).alias("rank"))


INDIRECT_SPEND_BY_CATEGORY_SQL = """
WITH t AS (SELECT material_category, COUNT(*) AS lines, SUM(line_total_incl_tax) AS amount
           FROM (SELECT DISTINCT * FROM po_item) WHERE material_type = 'indirect' GROUP BY 1)
SELECT material_category, lines, CAST(amount AS DECIMAL(38,2)) AS amount,
       CASE WHEN SUM(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) * 100
       END AS share_pct,
       CAST(row_number() OVER (ORDER BY amount DESC, material_category ASC NULLS LAST) AS INTEGER) AS rank
FROM t
"""


def indirect_spend_by_po(po_item: DataFrame) -> DataFrame:
    """Per purchase order with indirect lines: their count and tax-inclusive total."""
    items = (_items(po_item.select("purchase_order_id", "line_number", "material_type", "line_total_incl_tax"))
             .filter(F.col("material_type") == "indirect"))
    return items.groupBy("purchase_order_id").agg(
        F.count("*").alias("indirect_lines"), F.sum("line_total_incl_tax").cast(MONEY).alias("indirect_total"))


INDIRECT_SPEND_BY_PO_SQL = """
SELECT purchase_order_id, COUNT(*) AS indirect_lines, CAST(SUM(line_total_incl_tax) AS DECIMAL(38,2)) AS indirect_total
FROM (SELECT DISTINCT * FROM po_item) WHERE material_type = 'indirect' GROUP BY 1
"""


def procurement_profile(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Purchasing profile per (type, category), per type and overall, in one rollup.

    Lines are first summed per supplier and location. Only these sums are copied for the
    rollup's levels and its distinct counts, so that work doesn't grow with the lines.
    """
    amount = F.col("line_total_incl_tax")
    sums = (po_lines(po_header, po_item, ["material_type", "material_category", "line_total_incl_tax", "received_date"],
                     ("order_date", "supplier_id", "location_id"))
            .groupBy("material_type", "material_category", "supplier_id", "location_id")
            .agg(F.count("*").alias("n"), F.count(amount).alias("n_amounts"), F.sum(amount).alias("amount"),
                 F.sum(amount.cast("double")).alias("amount_double"), F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"), F.min("received_date").alias("first_receipt"),
                 F.max("received_date").alias("last_receipt")))
    g = F.grouping_id()
    level = F.when(g == 0, F.lit("category")).when(g == 1, F.lit("type")).otherwise(F.lit("all"))
    return (sums.rollup("material_type", "material_category")
            .agg(level.alias("level"), F.sum("n").alias("lines"), F.sum("amount").cast(MONEY).alias("total_amount"),
                 F.try_divide(F.sum("amount_double"), F.sum("n_amounts")).alias("mean_amount"),
                 F.min("first_order").alias("first_order_date"), F.max("last_order").alias("last_order_date"),
                 F.min("first_receipt").alias("first_received"), F.max("last_receipt").alias("last_received"),
                 F.count_distinct("supplier_id").alias("suppliers"), F.count_distinct("location_id").alias("locations"))
            .select("level", "material_type", "material_category", F.coalesce("lines", F.lit(0)).alias("lines"), "total_amount",
                    "mean_amount", "first_order_date", "last_order_date", "first_received", "last_received", "suppliers", "locations"))


PROCUREMENT_PROFILE_SQL = with_ctes(PO_LINES_CTE) + """
SELECT CASE GROUPING(material_type, material_category) WHEN 0 THEN 'category' WHEN 1 THEN 'type' ELSE 'all' END
         AS level, material_type, material_category, COUNT(*) AS lines,
       CAST(SUM(line_total_incl_tax) AS DECIMAL(38,2)) AS total_amount,
       AVG(CAST(line_total_incl_tax AS DOUBLE)) AS mean_amount, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, MIN(received_date) AS first_received, MAX(received_date) AS last_received,
       COUNT(DISTINCT supplier_id) AS suppliers, COUNT(DISTINCT po_location_id) AS locations
FROM po GROUP BY ROLLUP (material_type, material_category)
"""


def top_products_by_po_lines(po_item: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most purchase lines, ties by product id."""
    items = _items(po_item.select("purchase_order_id", "line_number", "product_id")).filter(
        F.col("product_id").isNotNull())
    top = (items.groupBy("product_id").agg(F.count("*").alias("lines"))
           .orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k))
    order = Window.orderBy(F.col("lines").desc(), F.col("product_id").asc())  # at most k rows
    return top.select(F.row_number().over(order).alias("rank"), "product_id", "lines")


TOP_PRODUCTS_BY_PO_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, lines
FROM (SELECT product_id, COUNT(*) AS lines FROM (SELECT DISTINCT * FROM po_item) WHERE product_id IS NOT NULL
      GROUP BY 1 ORDER BY lines DESC, product_id LIMIT 10)
"""


def period_slice(po_header: DataFrame, po_item: DataFrame, year: int = 2024, month: int = 3,
                 material_types: tuple[str, ...] = ("indirect",), id_prefixes: tuple[str, ...] = ("IDM-",)) -> DataFrame:
    """Purchase lines (repeats as stored) of one calendar month, filtered by type list and id prefix.

    The month is a half-open date range on the raw column, so it pushes down to the
    header scan.
    """
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    header = po_header.filter((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 1)))
    items = po_item.filter(F.col("material_type").isin(*material_types))
    if id_prefixes:
        cond = None
        for p in id_prefixes:
            c = F.col("material_id").startswith(p)
            cond = c if cond is None else cond | c
        items = items.filter(cond)
    return (items.join(header.select("purchase_order_id", "order_date"), "purchase_order_id")
            .select("purchase_order_id", "line_number", "material_id", "order_date", "line_total_incl_tax"))


PERIOD_SLICE_SQL = """
SELECT i.purchase_order_id, i.line_number, i.material_id, h.order_date, i.line_total_incl_tax
FROM po_item i JOIN po_header h ON i.purchase_order_id = h.purchase_order_id
WHERE h.order_date >= DATE '2024-03-01' AND h.order_date < DATE '2024-04-01'
  AND i.material_type IN ('indirect') AND starts_with(i.material_id, 'IDM-')
"""


def _unit_costs(po_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """(product_id, spend, units, unit_cost) of the vehicles that were ordered."""
    spend = (_items(po_item.select("purchase_order_id", "line_number", "product_id", "line_total_incl_tax"))
             .filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("line_total_incl_tax").cast(MONEY).alias("spend")))
    units = (drop_repeats(order_item, "order_item").groupBy("product_id")
             .agg(F.sum(zero_if_null("quantity")).alias("units")))
    return spend.join(units, "product_id").filter(F.col("units") > 0).select(
        "product_id", "spend", "units", (F.col("spend").cast("double") / F.col("units").cast("double")).alias("unit_cost"))


def unit_cost_by_product(po_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """Tax-inclusive purchase spend per ordered unit of each vehicle, dearest first."""
    order = Window.orderBy(F.col("unit_cost").desc(), F.col("product_id").asc())  # one row per product
    return _unit_costs(po_item, order_item).withColumn("rank", F.row_number().over(order))


UNIT_COST_BY_PRODUCT_SQL = """
WITH s AS (SELECT product_id, SUM(line_total_incl_tax) AS spend FROM (SELECT DISTINCT * FROM po_item)
           WHERE product_id IS NOT NULL GROUP BY 1),
u AS (SELECT product_id, SUM(COALESCE(quantity, 0)) AS units FROM (SELECT DISTINCT * FROM order_item) GROUP BY 1),
j AS (SELECT s.product_id, s.spend, u.units, CAST(s.spend AS DOUBLE) / CAST(u.units AS DOUBLE) AS unit_cost
      FROM s JOIN u ON s.product_id = u.product_id WHERE u.units > 0)
SELECT product_id, CAST(spend AS DECIMAL(38,2)) AS spend, CAST(units AS BIGINT) AS units, unit_cost,
       CAST(row_number() OVER (ORDER BY unit_cost DESC, product_id) AS INTEGER) AS rank FROM j
"""


def order_material_cost(po_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """Parts cost of each order per vehicle: unit cost x ordered quantity, truncated at the end.

    The unit costs' size is known once they are computed, and decides then how they are joined.
    """
    unit = _unit_costs(po_item, order_item).select("product_id", "unit_cost")
    per_order = (drop_repeats(order_item, "order_item").groupBy("order_id", "product_id")
                 .agg(F.sum(zero_if_null("quantity")).alias("quantity")))
    return (per_order.join(unit, "product_id")
            .select("order_id", "product_id", "quantity",
                    (F.col("unit_cost") * F.col("quantity")).cast("bigint").alias("material_cost")))


ORDER_MATERIAL_COST_SQL = f"""
WITH uc AS ({UNIT_COST_BY_PRODUCT_SQL}),
q AS (SELECT order_id, product_id, SUM(COALESCE(quantity, 0)) AS quantity FROM (SELECT DISTINCT * FROM order_item)
      GROUP BY ALL)
SELECT q.order_id, q.product_id, CAST(q.quantity AS BIGINT) AS quantity,
       CAST(trunc(uc.unit_cost * q.quantity) AS BIGINT) AS material_cost
FROM q JOIN uc ON q.product_id = uc.product_id
"""


def approx_receipt_delay_quantiles(po_header: DataFrame, po_item: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, P90 and P99 receipt delay in days per supplier (exact line counts).

    ``percentile_approx`` keeps a bounded sketch per supplier and merges sketches
    map-side, so a supplier holding a large share of lines never buffers them all.
    """
    lines = (po_lines(po_header, po_item, ["received_date"], ("expected_delivery_date", "supplier_id"))
             .filter(F.col("received_date").isNotNull())
             .withColumn("delay", F.datediff("received_date", "expected_delivery_date")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("supplier_id").agg(F.count("*").alias("lines"), q.alias("q"))
            .select("supplier_id", "lines", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def frequent_materials(po_item: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Materials holding at least ``min_share`` of all counted purchase lines (every stored row).

    Counts are exact: one aggregation with map-side combining, compared with the
    one-row total.
    """
    counted = po_item.filter(~is_blank("material_id"))
    per = counted.groupBy("material_id").agg(F.count("*").alias("lines"))
    total = F.broadcast(counted.agg(F.count("*").alias("_total")).withColumn("_one", F.lit(1)))
    return (per.withColumn("_one", F.lit(1)).join(total, "_one")
            .filter(F.col("lines") >= F.col("_total") * F.lit(min_share))
            .select("material_id", "lines"))


FREQUENT_MATERIALS_SQL = """
WITH c AS (SELECT material_id, COUNT(*) AS lines FROM po_item
           WHERE material_id IS NOT NULL AND trim(material_id) <> '' GROUP BY 1)
SELECT material_id, lines FROM c WHERE lines >= 0.01 * (SELECT SUM(lines) FROM c)
"""


def indirect_po_headers(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Purchase orders with at least one indirect line (semi-join)."""
    indirect = po_item.filter(F.col("material_type") == "indirect").select("purchase_order_id")
    return (po_header.join(indirect, "purchase_order_id", "left_semi")
            .select("purchase_order_id", "order_date", "supplier_id", "order_total_incl_tax"))


INDIRECT_PO_HEADERS_SQL = """
SELECT purchase_order_id, order_date, supplier_id, order_total_incl_tax FROM po_header h
WHERE EXISTS (SELECT 1 FROM po_item i WHERE i.purchase_order_id = h.purchase_order_id AND i.material_type = 'indirect')
"""


def po_headers_without_lines(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Purchase orders with no lines at all (anti-join)."""
    return (po_header.join(po_item.select("purchase_order_id"), "purchase_order_id", "left_anti")
            .select("purchase_order_id", "order_date", "supplier_id", "order_subtotal_ex_tax",
                    "order_total_incl_tax"))


PO_HEADERS_WITHOUT_LINES_SQL = """
SELECT purchase_order_id, order_date, supplier_id, order_subtotal_ex_tax, order_total_incl_tax FROM po_header h
WHERE NOT EXISTS (SELECT 1 FROM po_item i WHERE i.purchase_order_id = h.purchase_order_id)
"""


# --------------------------------------------------------------------------- header roll-up and line repairs

def roll_up_po_header(po_item: DataFrame) -> DataFrame:
    """Header totals as sums of their lines; shipping ex tax = trunc(sum of line shipping / 1.1)."""
    items = _items(po_item.select("purchase_order_id", "line_number", "line_subtotal_ex_tax", "line_tax_amount",
                                  "line_discount_incl_tax", "line_total_incl_tax", "line_shipping_fee_incl_tax"))

    def total(c):
        return F.sum(zero_if_null(c)).cast(MONEY)

    out = items.groupBy("purchase_order_id").agg(
        total("line_subtotal_ex_tax").alias("order_subtotal_ex_tax"),
        total("line_shipping_fee_incl_tax").alias("_shipping_incl"),
        total("line_tax_amount").alias("tax_amount"),
        total("line_discount_incl_tax").alias("discount_amount_incl_tax"),
        total("line_total_incl_tax").alias("order_total_incl_tax"))
    return out.select("purchase_order_id", "order_subtotal_ex_tax",
                      trunc_yen(F.col("_shipping_incl") / F.lit(Decimal("1.1")), MONEY).alias("shipping_fee_ex_tax"),
                      "tax_amount", "discount_amount_incl_tax", "order_total_incl_tax",
                      F.col("order_total_incl_tax").alias("payment_amount"))


ROLL_UP_PO_HEADER_SQL = """
WITH s AS (SELECT purchase_order_id, SUM(COALESCE(line_subtotal_ex_tax, 0)) AS sub,
                  SUM(COALESCE(line_shipping_fee_incl_tax, 0)) AS ship, SUM(COALESCE(line_tax_amount, 0)) AS tax,
                  SUM(COALESCE(line_discount_incl_tax, 0)) AS disc, SUM(COALESCE(line_total_incl_tax, 0)) AS tot
           FROM (SELECT DISTINCT * FROM po_item) GROUP BY 1)
SELECT purchase_order_id, CAST(sub AS DECIMAL(38,2)) AS order_subtotal_ex_tax,
       CAST(CASE WHEN ship >= 0 THEN CAST(ship * 100 AS HUGEINT) * 10 // 1100
                 ELSE -((CAST(-ship * 100 AS HUGEINT) * 10) // 1100) END AS DECIMAL(38,2)) AS shipping_fee_ex_tax,
       CAST(tax AS DECIMAL(38,2)) AS tax_amount, CAST(disc AS DECIMAL(38,2)) AS discount_amount_incl_tax,
       CAST(tot AS DECIMAL(38,2)) AS order_total_incl_tax, CAST(tot AS DECIMAL(38,2)) AS payment_amount
FROM s
"""

PO_HEADER_TOTAL_MISMATCHES_SQL = f"""
WITH r AS ({ROLL_UP_PO_HEADER_SQL})
SELECT h.purchase_order_id, h.order_total_incl_tax AS stored_total, r.order_total_incl_tax AS rolled_total,
       CAST(h.order_total_incl_tax - r.order_total_incl_tax AS DECIMAL(38,2)) AS difference
FROM po_header h JOIN r ON h.purchase_order_id = r.purchase_order_id
WHERE h.order_subtotal_ex_tax IS DISTINCT FROM r.order_subtotal_ex_tax OR h.tax_amount IS DISTINCT FROM r.tax_amount
   OR h.order_total_incl_tax IS DISTINCT FROM r.order_total_incl_tax
"""


def push_charges_to_last_line(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Put each PO's shipping fee and discount on its last line(s), zero on the others.

    The last line number per PO is an aggregation with a map-side phase, joined back
    on the PO id, so even a PO with a huge number of lines is never gathered into
    one task.
    """
    lines = po_lines(po_header, po_item, [], ("shipping_fee_ex_tax", "discount_amount_incl_tax"))
    last_lines = lines.groupBy("purchase_order_id").agg(F.max("line_number").alias("_last"))
    lines = lines.join(last_lines, "purchase_order_id")
    is_last = F.col("line_number") == F.col("_last")
    zero = F.lit(0).cast("decimal(18,2)")
    return lines.select(
        "purchase_order_id", "line_number",
        F.when(is_last, F.col("shipping_fee_ex_tax")).otherwise(zero).alias("line_shipping_fee_incl_tax"),
        F.when(is_last, F.col("discount_amount_incl_tax")).otherwise(zero).alias("line_discount_incl_tax"))


PUSH_CHARGES_TO_LAST_LINE_SQL = """
WITH l AS (SELECT DISTINCT i.purchase_order_id, i.line_number, h.shipping_fee_ex_tax, h.discount_amount_incl_tax
           FROM (SELECT DISTINCT * FROM po_item) i JOIN po_header h ON i.purchase_order_id = h.purchase_order_id),
m AS (SELECT *, MAX(line_number) OVER (PARTITION BY purchase_order_id) AS last_line FROM l)
SELECT purchase_order_id, line_number,
       CASE WHEN line_number = last_line THEN shipping_fee_ex_tax ELSE 0 END AS line_shipping_fee_incl_tax,
       CASE WHEN line_number = last_line THEN discount_amount_incl_tax ELSE 0 END AS line_discount_incl_tax
FROM m
"""

# Descriptive values of the line that backfills a purchase order without lines.
BACKFILL_TEMPLATE: dict[str, str] = {
    "material_id": "IDM-BACKFILL",
    "material_name": "Header-level purchase (backfilled line)",
    "material_category": "Other",
    "purchase_rule": "backfill",
}


def backfill_po_lines(po_header: DataFrame, po_item: DataFrame,
                      template: dict[str, str] | None = None) -> DataFrame:
    """One line for every purchase order that has none, carrying the header's amounts.

    Full ``po_item`` rows; an anti-join makes a second run over the appended table
    add nothing.
    """
    tpl = dict(BACKFILL_TEMPLATE, **(template or {}))
    missing = po_header.join(po_item.select("purchase_order_id"), "purchase_order_id", "left_anti")
    given = {
        "purchase_order_id": F.col("purchase_order_id"),
        "line_number": F.lit(1),
        "material_type": F.lit("indirect"),
        "quantity": F.lit(1),
        "unit_price_ex_tax": F.col("order_subtotal_ex_tax"),
        "line_subtotal_ex_tax": F.col("order_subtotal_ex_tax"),
        "line_tax_amount": F.col("tax_amount"),
        "line_subtotal_incl_tax": F.col("order_subtotal_ex_tax") + zero_if_null("tax_amount"),
        "line_shipping_fee_incl_tax": F.col("shipping_fee_ex_tax"),
        "line_discount_incl_tax": F.col("discount_amount_incl_tax"),
        "line_total_incl_tax": F.col("order_total_incl_tax"),
        "ship_date": F.col("order_date"),
    }
    for k, v in tpl.items():
        given[k] = F.lit(v)
    schema = table_schema("po_item")
    return missing.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


BACKFILL_PO_LINES_SQL = """
SELECT purchase_order_id, 1 AS line_number, 'indirect' AS material_type, CAST(1 AS BIGINT) AS quantity,
       order_subtotal_ex_tax AS line_subtotal_ex_tax, tax_amount AS line_tax_amount,
       shipping_fee_ex_tax AS line_shipping_fee_incl_tax, discount_amount_incl_tax AS line_discount_incl_tax,
       order_total_incl_tax AS line_total_incl_tax
FROM po_header h WHERE NOT EXISTS (SELECT 1 FROM po_item i WHERE i.purchase_order_id = h.purchase_order_id)
"""


def clone_purchase_orders(po_header: DataFrame, po_item: DataFrame, day_shift: int = 6,
                          quantity_factor: float = 1.0, price_factor: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Copy the purchase orders that have an indirect line under new ids.

    Returns (clone lines, clone headers). Each source PO gets the next free number
    after the largest numeric id suffix, in id order. Dates shift by ``day_shift``;
    quantity = max(1, trunc(q x factor)); unit price = trunc(price x factor);
    amounts are recomputed with the line's tax rate; headers are rolled up from the
    cloned lines.
    """
    sources = po_header.join(po_item.filter(F.col("material_type") == "indirect").select("purchase_order_id"),
                             "purchase_order_id", "left_semi")
    ids = continue_sequence(po_header.select("purchase_order_id"), "purchase_order_id",
                            sources.select("purchase_order_id"), ["purchase_order_id"], name="new_id")
    ids = ids.select(F.col("purchase_order_id").alias("source_purchase_order_id"), "new_id")
    lines = _items(po_item).join(ids, F.col("purchase_order_id") == F.col("source_purchase_order_id"))
    qf = F.lit(Decimal(str(quantity_factor)))
    pf = F.lit(Decimal(str(price_factor)))
    shifted = {c: F.date_add(F.col(c), day_shift) for c in ("ship_date", "received_date")}
    cloned = (lines.withColumns({
        "purchase_order_id": F.col("new_id"),
        "quantity": F.greatest(F.lit(1).cast("bigint"), (F.col("quantity") * qf).cast("bigint")),
        "unit_price_ex_tax": trunc_yen(F.col("unit_price_ex_tax") * pf),
        **shifted,
    }))
    cloned = expected_line_amounts(cloned).withColumns({
        "line_subtotal_ex_tax": F.col("exp_subtotal_ex_tax").cast("decimal(18,2)"),
        "line_tax_amount": F.col("exp_tax_amount").cast("decimal(18,2)"),
        "line_subtotal_incl_tax": F.col("exp_subtotal_incl_tax").cast("decimal(18,2)"),
        "line_total_incl_tax": F.col("exp_total_incl_tax").cast("decimal(18,2)"),
    })
    schema = table_schema("po_item")
    clone_lines = cloned.select("source_purchase_order_id", *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    rolled = roll_up_po_header(clone_lines.drop("source_purchase_order_id"))
    src_head = po_header.join(ids, F.col("purchase_order_id") == F.col("source_purchase_order_id"))
    head = (src_head.drop(*[c for c in rolled.columns if c != "purchase_order_id"])
            .withColumn("purchase_order_id", F.col("new_id"))
            .withColumns({c: F.date_add(F.col(c), day_shift)
                          for c in ("order_date", "expected_delivery_date", "payment_date")})
            .join(rolled, "purchase_order_id", "left"))
    h_schema = table_schema("po_header")
    clone_headers = head.select(*[F.col(f.name).cast(f.dataType) for f in h_schema.fields])
    order_dates = clone_headers.select(F.col("purchase_order_id"), F.col("order_date"))
    clone_lines = clone_lines.join(order_dates, "purchase_order_id", "left")
    return clone_lines, clone_headers


# Clone lines with day_shift 6 and both factors 1.0.
CLONE_PURCHASE_ORDERS_SQL = """
WITH src AS (SELECT purchase_order_id, order_date FROM po_header h
             WHERE EXISTS (SELECT 1 FROM po_item i WHERE i.purchase_order_id = h.purchase_order_id
                                                     AND i.material_type = 'indirect')),
suffix AS (SELECT regexp_extract(purchase_order_id, '([^-]*)$', 1) AS s FROM po_header),
m AS (SELECT COALESCE(MAX(CAST(s AS DECIMAL(38,0))) FILTER (WHERE regexp_full_match(s, '[0-9]+')), 0) AS mx
      FROM suffix),
ids AS (SELECT s.purchase_order_id AS src_id, s.order_date,
               'PO-' || printf('%09d', CAST(m.mx AS BIGINT) + row_number() OVER (ORDER BY s.purchase_order_id)) AS new_id
        FROM src s, m),
l AS (SELECT i.*, ids.new_id, ids.src_id, ids.order_date AS h_date,
             greatest(1, CAST(trunc(i.quantity * 1.0) AS BIGINT)) AS q,
             CAST(trunc(i.unit_price_ex_tax * 1.0) AS DECIMAL(18,2)) AS p
      FROM (SELECT DISTINCT * FROM po_item) i JOIN ids ON i.purchase_order_id = ids.src_id),
a AS (SELECT *, CAST(q * p AS DECIMAL(38,2)) AS sub FROM l),
b AS (SELECT *, CAST(trunc(sub * line_tax_rate) AS DECIMAL(38,2)) AS tax FROM a)
SELECT src_id AS source_purchase_order_id, new_id AS purchase_order_id, line_number, h_date + 6 AS order_date,
       q AS quantity, p AS unit_price_ex_tax, CAST(sub AS DECIMAL(18,2)) AS line_subtotal_ex_tax,
       CAST(tax AS DECIMAL(18,2)) AS line_tax_amount,
       CAST(sub + tax + COALESCE(line_shipping_fee_incl_tax, 0) - COALESCE(line_discount_incl_tax, 0) AS DECIMAL(18,2))
         AS line_total_incl_tax
FROM b
"""


# All columns but the ids, which only have to be new and unique.
DERIVE_DIRECT_PURCHASE_ORDERS_SQL = with_ctes(LINES_CTE, f"""
req AS (SELECT l.order_id, l.line_number, l.product_id, l.order_timestamp, b.bom_id, b.component_product_id,
               b.supplier_id, CAST(trunc(l.quantity * b.component_quantity_per) AS BIGINT) AS q
        FROM lines l JOIN bom_line b ON b.product_id = l.product_id AND b.site_id = l.location_id),
pos AS (SELECT * FROM req WHERE q > 0)""") + f"""
SELECT order_id, line_number, bom_id, component_product_id AS material_id, product_id, supplier_id, q AS quantity,
       CAST(order_timestamp AS DATE) AS order_date, CAST(order_timestamp AS DATE) + 7 AS expected_delivery_date,
       CAST(order_timestamp AS DATE) + 37 AS payment_due_date, 'direct' AS material_type,
       {_prefix_case_sql('component_product_id')} AS material_category
FROM pos
"""


def derive_direct_purchase_orders(lines: DataFrame, bom_line: DataFrame, existing_po_ids: DataFrame) -> DataFrame:
    """One single-line direct PO per positive component requirement of the sales lines.

    Due 7 days after the order date, payable 30 days after that. Ids continue the
    existing numbering, so they never collide with earlier runs' POs once appended.
    Which requirement gets which number is left open, so none is moved to number it.
    """
    req = (explode_bom(lines, bom_line, extra_line_cols=("order_timestamp",), extra_bom_cols=("supplier_id",))
           .filter(F.col("required_quantity") > 0))
    numbered = continue_sequence(existing_po_ids, "purchase_order_id", req, [], name="purchase_order_id")
    order_date = F.to_date("order_timestamp")
    return numbered.select(
        "purchase_order_id", "order_id", "line_number", "bom_id", F.col("component_product_id").alias("material_id"),
        "product_id", "supplier_id", F.col("required_quantity").alias("quantity"), order_date.alias("order_date"),
        F.date_add(order_date, 7).alias("expected_delivery_date"),
        F.date_add(order_date, 37).alias("payment_due_date"), F.lit("direct").alias("material_type"),
        material_category("component_product_id").alias("material_category"))


def direct_po_tables(purchase_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(po_header rows, po_item rows) for single-line direct POs from ``derive_direct_purchase_orders``.

    Amounts stay NULL until the supplier prices the order.
    """
    head_values = {
        "purchase_order_id": F.col("purchase_order_id"), "order_date": F.col("order_date"),
        "expected_delivery_date": F.col("expected_delivery_date"), "supplier_id": F.col("supplier_id"),
        "payment_date": F.col("payment_due_date"), "order_status": F.lit("ordered"),
    }
    line_values = {
        "purchase_order_id": F.col("purchase_order_id"), "line_number": F.lit(1),
        "material_id": F.col("material_id"), "material_category": F.col("material_category"),
        "material_type": F.col("material_type"), "product_id": F.col("product_id"), "quantity": F.col("quantity"),
        "receiving_status": F.lit("pending"),
    }
    heads = purchase_orders.select(*[head_values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in table_schema("po_header").fields])
    lines = purchase_orders.select(*[line_values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in table_schema("po_item").fields])
    return heads, lines


def append_purchase_orders(spark, po_header_path: str, po_item_path: str, headers: DataFrame,
                           lines: DataFrame) -> tuple[int, int]:
    """Append new purchase-order headers and lines; rows whose key already exists are skipped.

    Returns (headers appended, lines appended). Running it again appends nothing.
    """
    from supplylens.sources.sinks import append_new_rows

    n_heads = append_new_rows(spark, po_header_path, headers, ["purchase_order_id"])
    n_lines = append_new_rows(spark, po_item_path, lines, ["purchase_order_id", "line_number"])
    return n_heads, n_lines


def append_clones(spark, po_header_path: str, po_item_path: str, batch: str, **parameters) -> DataFrame:
    """Clone purchase orders with ``clone_purchase_orders`` and append them to the stored tables; returns the clones' lines.

    ``batch`` is the folder of this batch of clones. They are numbered and written there
    before anything is appended, so repeating a batch, also after a stop, appends what is
    missing and never clones anew.
    """
    from supplylens.sources.versions import path_exists, publish_table, read_table

    made = clone_purchase_orders(read_table(spark, po_header_path), read_table(spark, po_item_path), **parameters)
    for name, rows in zip(("lines", "headers"), made):
        if not path_exists(spark, f"{batch}/{name}"):
            publish_table(rows, f"{batch}/{name}")
    lines = spark.read.parquet(f"{batch}/lines")
    append_purchase_orders(spark, po_header_path, po_item_path, spark.read.parquet(f"{batch}/headers"),
                           lines.drop("source_purchase_order_id", "order_date"))
    return lines


def rescale_po_amounts(po_item: DataFrame, factor: float = 3, product_factors: DataFrame | None = None) -> DataFrame:
    """Multiply the eight money columns by a factor, each truncated to whole yen on its own.

    The factor is ``factor``, or with ``product_factors`` (product_id, factor) the
    line's vehicle factor, 1 for vehicles without one. Every other column, and every
    row including repeats, is kept as stored, so totals may drift from their parts.
    """
    if product_factors is None:
        f = F.lit(Decimal(str(factor)))
        return po_item.withColumns({c: trunc_yen(F.col(c) * f) for c in PO_LINE_MONEY_COLUMNS})
    factors = broadcast_if_bounded(product_factors.select("product_id", F.col("factor").alias("_factor")))
    joined = po_item.join(factors, "product_id", "left")
    f = F.coalesce(F.col("_factor").cast("decimal(18,6)"), F.lit(Decimal(1)))
    return joined.withColumns({c: trunc_yen(F.col(c) * f) for c in PO_LINE_MONEY_COLUMNS}).select(*po_item.columns)


PO_AMOUNT_RESCALE_SQL = "SELECT purchase_order_id, line_number, " + ", ".join(
    f"CAST(trunc({c} * 3) AS DECIMAL(18,2)) AS {c}" for c in PO_LINE_MONEY_COLUMNS) + " FROM po_item"

