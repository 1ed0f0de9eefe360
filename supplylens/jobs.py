"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw tables as ``<table>.parquet``. Each function reads the
tables it needs through the typed catalog and returns the job's result lazily;
nothing is collected to the driver. Jobs that write (Gold tables, forecasts) take
their output folder from the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supplylens.operators.lines import order_lines as _order_lines
from supplylens.plans import (
    bom,
    gold,
    inventory,
    kpis,
    logistics,
    payroll,
    planning,
    procurement,
    profiling,
    purchase_match,
    quality,
    reports,
    sales,
    shipment_issue,
    silver,
)
from supplylens.session import new_run_dir, shared_dir
from supplylens.sources.catalog import COPY_KEYS, PRIMARY_KEYS, SourceTables, drop_repeats


def _t(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _distinct(spark: SparkSession, source_dir: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Some columns of a table whose exact repeated rows count once; reads no others where a key marks the copies."""
    rows, key = _t(spark, source_dir).table(table), COPY_KEYS.get(table)
    return drop_repeats(rows.select(*dict.fromkeys([*key, *columns])) if key else rows, table)


# --------------------------------------------------------------------------- Gold KPIs

def gross_margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and gross margin rate per vehicle."""
    t = _t(spark, source_dir)
    return kpis.gross_margin_by_product(t.order_header, t.order_item, t.price_condition, t.po_header, t.po_item,
                                        t.product_master)


def ev_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of revenue from electric vehicles (detail category EV)."""
    t = _t(spark, source_dir)
    return kpis.ev_sales_share(t.order_header, t.order_item, t.price_condition, t.product_master)


def ev_sales_share_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly EV revenue share per fulfilling location (NULL location is its own group)."""
    t = _t(spark, source_dir)
    return kpis.ev_sales_share_by_area(t.order_header, t.order_item, t.price_condition, t.product_master)


def safety_adoption_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of revenue from vehicles whose hierarchy ends in ``/adas``."""
    t = _t(spark, source_dir)
    return kpis.safety_adoption_rate(t.order_header, t.order_item, t.price_condition, t.product_master)


def safety_adoption_rate_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly safety-equipment revenue share per fulfilling location."""
    t = _t(spark, source_dir)
    return kpis.safety_adoption_rate_by_area(t.order_header, t.order_item, t.price_condition, t.product_master)


def inventory_rotation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inventory rotation in days: month-end stock value / direct spend x 30."""
    t = _t(spark, source_dir)
    return kpis.inventory_rotation(t.inventory_monthly, t.price_condition, t.po_header, t.po_item)


def inventory_rotation_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inventory rotation in days per vehicle."""
    t = _t(spark, source_dir)
    return kpis.inventory_rotation_by_product(t.inventory_monthly, t.price_condition, t.po_header, t.po_item,
                                              t.product_master)


def monthly_ebitda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, gross margin, operating expenses and EBITDA for the company."""
    t = _t(spark, source_dir)
    return kpis.monthly_ebitda(t.order_header, t.order_item, t.price_condition, t.po_header, t.po_item,
                               t.payroll_record)


def ebitda_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly EBITDA per vehicle, operating expenses allocated by revenue share."""
    t = _t(spark, source_dir)
    return kpis.ebitda_by_product(t.order_header, t.order_item, t.price_condition, t.po_header, t.po_item,
                                  t.payroll_record, t.product_master)


def on_time_shipment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle and order month: orders, orders fully dispatched by the promised time, rate."""
    t = _t(spark, source_dir)
    return kpis.on_time_shipment_rate(t.order_header, t.order_item, t.shipment_item, t.product_master)


def supplier_lead_time_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier, part, vehicle and PO month: POs, on-time receipts and the rate."""
    t = _t(spark, source_dir)
    return kpis.supplier_lead_time_compliance(t.po_header, t.po_item, t.product_master)


def emergency_transport_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of transport cost spent on expedite shipping, by billing month."""
    t = _t(spark, source_dir)
    return kpis.emergency_transport_share(t.transport_cost)


# --------------------------------------------------------------------------- orders and shipments

def shipment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no shipment line at all."""
    t = _t(spark, source_dir)
    return quality.shipment_coverage(t.order_header, t.shipment_item)


def reconcile_line_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered against shipped quantity per (order, line, product); shipped absent = 0."""
    t = _t(spark, source_dir)
    return quality.reconcile_line_quantities(t.order_item, t.shipment_item)


def reconcile_product_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered against shipped quantity per (order, product), for orders with a header."""
    t = _t(spark, source_dir)
    return quality.reconcile_product_quantities(t.order_header, t.order_item, t.shipment_item)


def shipment_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (order, shipment) with an order header: does the shipment leave after the order?"""
    t = _t(spark, source_dir)
    return quality.shipment_chronology(t.order_header, t.shipment_item)


def split_shipment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sent in more than one shipment, with shipment and line counts; every order."""
    t = _t(spark, source_dir)
    return quality.split_shipment_orders(t.order_item, t.shipment_item)


def order_shipment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four order/shipment checks and an overall verdict: checked, failed, pass rate, passed."""
    t = _t(spark, source_dir)
    return quality.order_shipment_reconciliation(t.order_header, t.order_item, t.shipment_item)


def derive_delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct shipment row with the status its arrival and promised times imply."""
    t = _t(spark, source_dir)
    return quality.derive_delivery_status(t.shipment_item, t.order_item).drop("delivery_status")


def delivery_status_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose stored status differs from the implied one (arrivals before ``as_of``)."""
    t = _t(spark, source_dir)
    return quality.delivery_status_violations(t.shipment_item, t.order_item)


def rate_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight per shipment from mode and units, plus an expedite charge when its first line is delayed."""
    t = _t(spark, source_dir)
    return logistics.rate_freight(t.shipment_item)


def assign_cost_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free ids per billing year, ``COST-<year>-<n>`` with n zero-padded to at least 3 digits."""
    t = _t(spark, source_dir)
    return logistics.assign_cost_ids(logistics.rate_freight(t.shipment_item))


def transport_cost_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, amount and share per cost type, plus a 'total' row (rollup)."""
    return logistics.transport_cost_by_type(_t(spark, source_dir).transport_cost)


def transport_cost_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per billing year: records, freight, expedite, total and the two shares in percent."""
    return logistics.transport_cost_by_year(_t(spark, source_dir).transport_cost)


# --------------------------------------------------------------------------- price master and integrity

def inverted_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price conditions whose interval ends before it starts."""
    return quality.inverted_validity(_t(spark, source_dir).price_condition)


def overlapping_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered pairs of conditions of one (product, customer) whose intervals overlap."""
    return quality.overlapping_validity(_t(spark, source_dir).price_condition)


def discount_rate_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions whose stored discount rate differs from (list - selling) / list by more than ``tolerance``."""
    return quality.discount_rate_mismatches(_t(spark, source_dir).price_condition)


def condition_id_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions whose id is not the one derived from product, customer and start date."""
    return quality.condition_id_mismatches(_t(spark, source_dir).price_condition)


def promotion_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions and promotional conditions per customer, plus '*ALL*' with the overall share."""
    return reports.promotion_stats(_t(spark, source_dir).price_condition)


def non_dealer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer is missing, unknown, or a partner that is not a dealer."""
    t = _t(spark, source_dir)
    return quality.non_dealer_orders(t.order_header, t.partner_master)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values with no parent, per relation, with the number of child rows holding each."""
    t = _t(spark, source_dir)
    names = {c for rel in quality.RELATIONS for c in (rel[0], rel[2])}
    return quality.orphan_keys({n: t.table(n) for n in names})


def region_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose vehicle's market differs from the ordering customer's region."""
    t = _t(spark, source_dir)
    return quality.region_violations(t.order_header, t.order_item, t.product_master, t.partner_master)


def unpriced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines no dealer or standard price covers, with the reason."""
    t = _t(spark, source_dir)
    return quality.unpriced_lines(t.order_header, t.order_item, t.price_condition)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key breaches per table, telling exact double loads (distinct_rows = 1) from conflicts."""
    t = _t(spark, source_dir)
    return quality.duplicate_keys({n: t.table(n) for n in PRIMARY_KEYS})


def missing_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a missing (NULL or blank) material or product id, over every stored row."""
    t = _t(spark, source_dir)
    return quality.missing_value_counts(t.po_item, t.order_item)


def eligible_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer and vehicle pairs allowed to trade: equi-join on the normalised market."""
    t = _t(spark, source_dir)
    return sales.eligible_products(t.partner_master, t.product_master)


# --------------------------------------------------------------------------- sales lines

def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines joined to their headers, with the order month."""
    t = _t(spark, source_dir)
    return _order_lines(t.order_header, t.order_item)


def price_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the dealer-specific price valid on its pricing date (or NULL)."""
    t = _t(spark, source_dir)
    return sales.dealer_priced_lines(t.order_header, t.order_item, t.price_condition)


def price_lines_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line priced by the dealer rule, else the standard price, and which applied."""
    t = _t(spark, source_dir)
    return sales.default_priced_lines(t.order_header, t.order_item, t.price_condition)


def latest_line_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One version per (order, line): greatest quantity, then smallest product, then latest dates."""
    return sales.latest_line_version(_t(spark, source_dir).order_item)


def calendar_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its date, year, month, month end, billing date and payday."""
    return sales.order_calendar(_t(spark, source_dir).order_header)


def derive_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promised delivery = order time + the location's lead time; pricing date = order date."""
    t = _t(spark, source_dir)
    return sales.derive_order_dates(t.order_header, t.order_item)


def enforce_minimum_order_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raise each line's quantity to the minimum order quantity of its price (1 when none)."""
    t = _t(spark, source_dir)
    return sales.enforce_minimum_order_quantity(t.order_header, t.order_item, t.price_condition)


def first_lines_per_order(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every order, in line order (window per order)."""
    return sales.first_lines_per_order(_t(spark, source_dir).order_item, n)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` orders, sorted, with how many orders were left out."""
    return sales.preview_rows(_t(spark, source_dir).order_header, n)


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax-inclusive revenue over dealer-priced lines, with priced and unpriced line counts."""
    t = _t(spark, source_dir)
    return reports.total_revenue(t.order_header, t.order_item, t.price_condition)


def order_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, active months and mean orders per active month per customer, plus '*ALL*'."""
    return reports.order_cadence(_t(spark, source_dir).order_header)


def order_line_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, lines per order, total and mean quantity over all sales lines."""
    return reports.order_line_stats(_t(spark, source_dir).order_item)


def approx_active_dealers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per location and month (HyperLogLog++ sketches)."""
    return reports.approx_active_dealers_by_month(_t(spark, source_dir).order_header)


def site_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and ordered units per location and month; orders without lines still count."""
    t = _t(spark, source_dir)
    return payroll.site_workload(t.order_header, t.order_item)


# --------------------------------------------------------------------------- reports

def cost_profit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profit and loss over the whole span, tax-inclusive."""
    t = _t(spark, source_dir)
    return reports.cost_profit_report(t.order_header, t.order_item, t.price_condition, t.po_item, t.payroll_record,
                                      t.transport_cost)


def cost_structure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transport and expedite burdens and each cost component's share, one row per metric."""
    t = _t(spark, source_dir)
    return reports.cost_structure_report(t.order_header, t.order_item, t.price_condition, t.po_item,
                                         t.payroll_record, t.transport_cost)


# --------------------------------------------------------------------------- purchasing

def procurement_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct against indirect: lines, tax-inclusive spend, shares and indirect-to-direct ratio."""
    return procurement.procurement_spend(_t(spark, source_dir).po_item)


def indirect_spend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indirect purchasing per category: lines, amount, share and rank, largest first."""
    return procurement.indirect_spend_by_category(_t(spark, source_dir).po_item)


def indirect_spend_by_po(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase order with indirect lines: their count and tax-inclusive total."""
    return procurement.indirect_spend_by_po(_t(spark, source_dir).po_item)


def classify_material_by_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct materials grouped by id-prefix category: lines, distinct materials, spend."""
    return procurement.classify_material_by_prefix(_t(spark, source_dir).po_item)


def procurement_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing profile per (type, category), per type and overall, in one rollup."""
    t = _t(spark, source_dir)
    return procurement.procurement_profile(t.po_header, t.po_item)


def top_products_by_po_lines(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most purchase lines, ties by product id."""
    return procurement.top_products_by_po_lines(_t(spark, source_dir).po_item, k)


def period_slice(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3,
                 material_types: tuple[str, ...] = ("indirect",), id_prefixes: tuple[str, ...] = ("IDM-",)) -> DataFrame:
    """Purchase lines (repeats as stored) of one calendar month, filtered by type list and id prefix."""
    t = _t(spark, source_dir)
    return procurement.period_slice(t.po_header, t.po_item, year, month, material_types, id_prefixes)


def unit_cost_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax-inclusive purchase spend per ordered unit of each vehicle, dearest first."""
    t = _t(spark, source_dir)
    return procurement.unit_cost_by_product(t.po_item, t.order_item)


def order_material_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts cost of each order per vehicle: unit cost x ordered quantity, truncated at the end."""
    t = _t(spark, source_dir)
    return procurement.order_material_cost(t.po_item, t.order_item)


def approx_receipt_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, P90 and P99 receipt delay in days per supplier (exact line counts)."""
    t = _t(spark, source_dir)
    return procurement.approx_receipt_delay_quantiles(t.po_header, t.po_item)


def frequent_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials holding at least ``min_share`` of all counted purchase lines (every stored row)."""
    return procurement.frequent_materials(_t(spark, source_dir).po_item)


def indirect_po_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase orders with at least one indirect line (semi-join)."""
    t = _t(spark, source_dir)
    return procurement.indirect_po_headers(t.po_header, t.po_item)


def po_headers_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase orders with no lines at all (anti-join)."""
    t = _t(spark, source_dir)
    return procurement.po_headers_without_lines(t.po_header, t.po_item)


def roll_up_po_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header totals as sums of their lines; shipping ex tax = trunc(sum of line shipping / 1.1)."""
    return procurement.roll_up_po_header(_t(spark, source_dir).po_item)


def po_line_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines whose stored amounts differ from the recomputed ones, naming the columns."""
    return quality.po_line_amount_mismatches(_t(spark, source_dir).po_item)


def po_header_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers with lines whose stored subtotal, tax or total differs from the lines' roll-up."""
    t = _t(spark, source_dir)
    return quality.po_header_total_mismatches(t.po_header, t.po_item)


def push_charges_to_last_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put each PO's shipping fee and discount on its last line(s), zero on the others."""
    t = _t(spark, source_dir)
    return procurement.push_charges_to_last_line(t.po_header, t.po_item)


def backfill_po_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line for every purchase order that has none, carrying the header's amounts."""
    t = _t(spark, source_dir)
    return procurement.backfill_po_lines(t.po_header, t.po_item).select(
        "purchase_order_id", "line_number", "material_type", "quantity", "line_subtotal_ex_tax", "line_tax_amount",
        "line_shipping_fee_incl_tax", "line_discount_incl_tax", "line_total_incl_tax")


def clone_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the purchase orders that have an indirect line under new ids."""
    t = _t(spark, source_dir)
    lines, _headers = procurement.clone_purchase_orders(t.po_header, t.po_item)
    return lines.select("source_purchase_order_id", "purchase_order_id", "line_number", "order_date", "quantity",
                        "unit_price_ex_tax", "line_subtotal_ex_tax", "line_tax_amount", "line_total_incl_tax")


def derive_direct_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One single-line direct PO per positive component requirement of the sales lines."""
    t = _t(spark, source_dir)
    return procurement.derive_direct_purchase_orders(_order_lines(t.order_header, t.order_item), t.bom_line,
                                                     t.po_header.select("purchase_order_id"))


def describe_numeric(spark: SparkSession, source_dir: str, table: str = "po_item") -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max per numeric column."""
    return profiling.describe_numeric(_t(spark, source_dir).table(table))


# --------------------------------------------------------------------------- bill of materials

def explode_bom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single-level component requirements of every sales line at its fulfilling plant."""
    t = _t(spark, source_dir)
    return bom.component_requirements(t.order_header, t.order_item, t.bom_line)


def multi_level_bom_explosion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf-component requirements per plant, order month and component through every BOM level."""
    t = _t(spark, source_dir)
    return bom.multi_level_bom_explosion(t.order_header, t.order_item, t.bom_line)


def bom_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parent item: BOM lines, distinct components and sites, first name and sorted component list."""
    return bom.bom_summary(_t(spark, source_dir).bom_line)


def normalize_bom_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove ``phrase``, then replace a leading model name with the parent product id, once."""
    t = _t(spark, source_dir)
    return bom.normalize_bom_names(t.bom_line, t.product_master)


# --------------------------------------------------------------------------- demand and stock

def monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered units, lines and distinct orders per vehicle, fulfilling location and month."""
    t = _t(spark, source_dir)
    return inventory.monthly_demand(t.order_header, t.order_item)


def monthly_demand_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units for every observed (vehicle, location) over every month of the span, zero-filled."""
    t = _t(spark, source_dir)
    return inventory.monthly_demand_dense(t.order_header, t.order_item)


def roll_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end stock per vehicle and location carried over the dense demand series."""
    t = _t(spark, source_dir)
    return inventory.roll_inventory(t.order_header, t.order_item)


def current_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per vehicle and location from last month's stock and this month's demand."""
    t = _t(spark, source_dir)
    return inventory.current_inventory(t.order_header, t.order_item, t.inventory_monthly)


def inventory_sufficiency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's demand per vehicle and location tested against that month's recorded stock."""
    t = _t(spark, source_dir)
    return inventory.inventory_sufficiency_report(t.order_header, t.order_item, t.inventory_monthly)


def sufficiency_by_product_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle and location: months tested, months sufficient, rate (no data counts as short)."""
    t = _t(spark, source_dir)
    return inventory.sufficiency_by_product_site(t.order_header, t.order_item, t.inventory_monthly)


def inventory_sufficiency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: sufficient rows over all rows of the sufficiency report."""
    t = _t(spark, source_dir)
    return inventory.sufficiency_rate(
        inventory.inventory_sufficiency_report(t.order_header, t.order_item, t.inventory_monthly))


def lines_without_bom(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: how many sales lines have no bill of materials at their plant."""
    t = _t(spark, source_dir)
    return bom.lines_without_bom_count(t.order_header, t.order_item, t.bom_line)


def days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock / demand x 30 per vehicle, location and month with demand and stock, against the target band."""
    t = _t(spark, source_dir)
    return inventory.days_of_cover(t.order_header, t.order_item, t.inventory_monthly)


def inventory_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and quantity statistics per (normalised) status and overall ('*ALL*')."""
    return inventory.inventory_stats(_t(spark, source_dir).inventory_monthly)


def weekly_demand_quantile_forecast(spark: SparkSession, source_dir: str, horizon_weeks: int = 4) -> DataFrame:
    """Forecast weekly demand quantiles per (product, site) for the weeks after the history."""
    t = _t(spark, source_dir)
    return planning.weekly_demand_quantile_forecast(_order_lines(t.order_header, t.order_item), horizon_weeks)


# --------------------------------------------------------------------------- payroll and profiling

def labor_cost_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross pay of manufacturing staff, of everyone else, and the total."""
    return payroll.labor_cost_split(_t(spark, source_dir).payroll_record)


def payroll_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, months, employees, net pay total and mean per department, plus an overall row (NULL)."""
    return payroll.payroll_by_department(_t(spark, source_dir).payroll_record)


def compute_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute overtime, deductions and net pay from each site's monthly order workload."""
    t = _t(spark, source_dir)
    return payroll.compute_payroll(t.payroll_record, payroll.site_workload(t.order_header, t.order_item))


def chart_series(spark: SparkSession, source_dir: str, table: str = "payroll_record", x: str = "payment_period",
                 measures: tuple[str, ...] = profiling.PAY_SERIES) -> DataFrame:
    """The sum of each measure for each value of ``x``, as (x, series, value); by default monthly pay by component."""
    return profiling.chart_series(_distinct(spark, source_dir, table, [x, *measures]), x, measures)


def value_counts(spark: SparkSession, source_dir: str, table: str = "shipment_item",
                 columns: tuple[str, ...] = ("carrier_name", "transportation_mode", "delivery_status")) -> DataFrame:
    """Frequency of each non-null value of each listed column (values compared exactly)."""
    return profiling.value_counts(_t(spark, source_dir).table(table), columns)


def aggregate_by(spark: SparkSession, source_dir: str, table: str = "transport_cost", category: str = "cost_type",
                 measure: str = "cost_amount", time_column: str = "billing_date", grain: str = "month",
                 how: tuple[str, ...] = ("sum", "mean", "count", "min", "max", "median")) -> DataFrame:
    """Any measure per category and day, month or year; by default transport cost by stored type and billing month."""
    rows = _distinct(spark, source_dir, table, [category, measure, time_column])
    return profiling.aggregate_by(rows, category, measure, time_column, grain, how)


def select_by_type(spark: SparkSession, source_dir: str, table: str = "payroll_record", kind: str = "numeric") -> DataFrame:
    """The numeric or the text columns (``kind`` numeric or categorical) of a table, all rows as stored."""
    return profiling.select_by_type(_t(spark, source_dir).table(table), kind)


# --------------------------------------------------------------------------- written tables and checks of plans

def policy_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the recommended stock policy per vehicle and site from the newest stored forecast."""
    folder = new_run_dir(spark, "policy")
    run_id = folder.rsplit("/", 1)[-1]
    planning.policy_table(_t(spark, source_dir).demand_forecast, run_id).write.parquet(folder)
    return spark.read.parquet(folder)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored weekly forecasts against ordered units, per vehicle, site and weeks ahead."""
    t = _t(spark, source_dir)
    return planning.forecast_accuracy(t.demand_forecast, _order_lines(t.order_header, t.order_item))


def three_way_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase order against its receipts and payment, with the first discrepancy."""
    t = _t(spark, source_dir)
    return purchase_match.three_way_match(t.po_header, t.po_item)


def issue_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write numbered shipment headers and lines for all planned orders; returns the lines."""
    t = _t(spark, source_dir)
    lines = _order_lines(t.order_header, t.order_item)
    return shipment_issue.issue_shipments(lines, t.shipment_plan, new_run_dir(spark, "shipments"))


def silver_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean sales lines and the quarantine of lines that break a reference rule; returns both."""
    t = _t(spark, source_dir)
    lines = silver.conformed_sales_lines(t.order_header, t.order_item, t.product_master, t.partner_master)
    return silver.write_silver_sales_lines(lines, new_run_dir(spark, "silver-sales-lines"))


def kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main KPIs of each month, from the newest finished Gold run over these sources; makes one if there is none."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return gold.kpi_scorecard(spark, source_dir, f"{shared_dir(spark)}/gold-{source}")


def replenishment_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn demand, choose the cheapest stock policy and propose orders against current stock; writes all three."""
    t = _t(spark, source_dir)
    return planning.replenishment_run(_order_lines(t.order_header, t.order_item), t.inventory_monthly,
                                      new_run_dir(spark, "replenishment"))


def material_requirements_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component requirements per plant and supplier for the next four weeks of forecast demand."""
    t = _t(spark, source_dir)
    return planning.material_requirements_plan(t.demand_forecast, t.inventory_monthly, t.bom_line)


def vehicles_without_bom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles to build that no parts are planned for, since the plant has no bill of materials for them."""
    t = _t(spark, source_dir)
    return planning.vehicles_without_bom(t.demand_forecast, t.inventory_monthly, t.bom_line)
