"""Shared common-table expressions for the DuckDB reference SQL of the jobs.

The reference SQL states each job's result in the most direct relational form
(range join plus ``row_number`` for prices), independent of how the Spark plans are
built, so tests can compare the two. Tables are registered as views under their
own names.
"""

# Sales lines: order_item joined to order_header, exact repeats once.
LINES_CTE = """
hdr AS (SELECT DISTINCT order_id, order_timestamp, location_id, customer_id FROM order_header),
itm AS (SELECT DISTINCT order_id, line_number, product_id, quantity, promised_delivery_date, pricing_date
        FROM order_item),
lines AS (
  SELECT i.order_id, i.line_number, i.product_id, i.quantity, i.promised_delivery_date, i.pricing_date,
         h.order_timestamp, h.location_id, h.customer_id,
         strftime(h.order_timestamp, '%Y-%m') AS year_month,
         row_number() OVER () AS line_key
  FROM itm i JOIN hdr h ON i.order_id = h.order_id)"""

# Valid (non-inverted) price conditions and the best dealer / standard match per line.
PRICE_HITS_CTE = """
pc AS (SELECT * FROM price_condition WHERE valid_to IS NULL OR valid_from <= valid_to),
dealer_hit AS (
  SELECT l.line_key, p.price_condition_id, p.selling_price_ex_tax, p.list_price_ex_tax,
         p.minimum_order_quantity,
         row_number() OVER (PARTITION BY l.line_key
                            ORDER BY p.valid_from, p.valid_to NULLS LAST, p.price_condition_id) AS rn
  FROM lines l JOIN pc p
    ON p.product_id = l.product_id AND p.customer_id = l.customer_id
   AND p.valid_from <= l.pricing_date AND (p.valid_to IS NULL OR l.pricing_date <= p.valid_to)),
default_hit AS (
  SELECT l.line_key, p.price_condition_id, p.selling_price_ex_tax, p.list_price_ex_tax,
         p.minimum_order_quantity,
         row_number() OVER (PARTITION BY l.line_key
                            ORDER BY p.valid_from, p.valid_to NULLS LAST, p.price_condition_id) AS rn
  FROM lines l JOIN pc p
    ON p.product_id = l.product_id AND (p.customer_id IS NULL OR p.customer_id = 'DEFAULT')
   AND p.valid_from <= l.pricing_date AND (p.valid_to IS NULL OR l.pricing_date <= p.valid_to))"""

# Lines priced with the dealer rule, falling back to the standard price.
PRICED_CTE = LINES_CTE + "," + PRICE_HITS_CTE + """,
priced AS (
  SELECT l.*,
         CASE WHEN d.line_key IS NOT NULL THEN d.price_condition_id ELSE f.price_condition_id END
           AS price_condition_id,
         CASE WHEN d.line_key IS NOT NULL THEN d.selling_price_ex_tax ELSE f.selling_price_ex_tax END
           AS selling_price_ex_tax,
         CASE WHEN d.line_key IS NOT NULL THEN d.list_price_ex_tax ELSE f.list_price_ex_tax END
           AS list_price_ex_tax,
         CASE WHEN d.line_key IS NOT NULL THEN d.minimum_order_quantity ELSE f.minimum_order_quantity END
           AS minimum_order_quantity,
         CASE WHEN d.line_key IS NOT NULL THEN 'customer' WHEN f.line_key IS NOT NULL THEN 'default' END
           AS price_source,
         COALESCE(l.quantity * (CASE WHEN d.line_key IS NOT NULL THEN d.selling_price_ex_tax
                                     ELSE f.selling_price_ex_tax END), 0) AS revenue
  FROM lines l
  LEFT JOIN dealer_hit d ON d.line_key = l.line_key AND d.rn = 1
  LEFT JOIN default_hit f ON f.line_key = l.line_key AND f.rn = 1)"""

# Lines priced by the dealer rule only.
DEALER_PRICED_CTE = LINES_CTE + "," + PRICE_HITS_CTE + """,
dealer_priced AS (
  SELECT l.*, d.price_condition_id, d.selling_price_ex_tax
  FROM lines l LEFT JOIN dealer_hit d ON d.line_key = l.line_key AND d.rn = 1)"""

# Purchase lines (exact repeats once) with their header.
PO_LINES_CTE = """
poi AS (SELECT DISTINCT * FROM po_item),
po AS (SELECT i.*, h.order_date, h.expected_delivery_date, h.supplier_id, h.supplier_name,
              h.location_id AS po_location_id
       FROM poi i JOIN po_header h ON i.purchase_order_id = h.purchase_order_id)"""

# Payroll rows (exact repeats once) with gross pay.
PAYROLL_CTE = """
pay AS (SELECT *, base_salary + overtime_pay + COALESCE(allowances, 0) AS gross_pay
        FROM (SELECT DISTINCT * FROM payroll_record))"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts)
