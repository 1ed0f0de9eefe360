"""One small company, hand-computed: KPIs, reconciliation, sufficiency and the P&L on the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from supplylens.plans import inventory, kpis, quality, reports
from supplylens.sources.catalog import table_schema

D, T = dt.date, dt.datetime


def _full(spark, table, rows):
    schema = table_schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def company(spark):
    """Three orders in January-February 2024, their prices, purchases, payroll, freight, shipments and stock."""
    oh = _full(spark, "order_header", [
        dict(order_id="O1", order_timestamp=T(2024, 1, 31, 9), location_id="L1", customer_id="C1"),
        dict(order_id="O2", order_timestamp=T(2024, 2, 1, 10), location_id="L1", customer_id="C1"),
        dict(order_id="O3", order_timestamp=T(2024, 2, 10, 11), location_id="L2", customer_id="C2")])

    def line(o, n, p, q, t):
        return dict(order_id=o, line_number=n, product_id=p, quantity=q, pricing_date=t.date(),
                    promised_delivery_date=t + dt.timedelta(days=7))

    oi = _full(spark, "order_item", [line("O1", 1, "EV1", 2, T(2024, 1, 31, 9)), line("O1", 2, "GAS1", 3, T(2024, 1, 31, 9)),
                                     line("O2", 1, "EV1", 1, T(2024, 2, 1, 10)), line("O3", 1, "GAS1", 5, T(2024, 2, 10, 11))])

    def cond(i, p, c, lst, sell, f, t=None):
        return dict(price_condition_id=i, product_id=p, customer_id=c, list_price_ex_tax=Decimal(lst),
                    selling_price_ex_tax=Decimal(sell), valid_from=f, valid_to=t, discount_rate=Decimal(0),
                    price_type="standard")

    pc = _full(spark, "price_condition", [
        cond("A", "EV1", "C1", 1000, 950, D(2024, 1, 1), D(2024, 1, 31)), cond("B", "EV1", "C1", 1000, 900, D(2024, 2, 1)),
        cond("C", "GAS1", "C1", 500, 480, D(2024, 1, 1), D(9999, 12, 31)),
        cond("E", "GAS1", "DEFAULT", 500, 500, D(2024, 1, 1), D(9999, 12, 31))])
    ph = _full(spark, "po_header", [dict(purchase_order_id=f"PO{i}", order_date=d, expected_delivery_date=d,
                                         supplier_id="S1") for i, d in
                                    enumerate([D(2024, 1, 31), D(2024, 1, 31), D(2024, 2, 10), D(2024, 1, 15)])])
    pi = _full(spark, "po_item", [dict(purchase_order_id=f"PO{i}", line_number=1, material_type=t, product_id=p,
                                       quantity=1, line_subtotal_ex_tax=Decimal(ex), line_total_incl_tax=Decimal(inc))
                                  for i, (t, p, ex, inc) in enumerate([("direct", "EV1", 1200, 1320),
                                                                       ("direct", "GAS1", 900, 990),
                                                                       ("direct", "GAS1", 2000, 2200),
                                                                       ("indirect", None, 100, 110)])])
    pay = _full(spark, "payroll_record", [
        dict(payroll_id="P1", employee_id="E1", department="manufacturing", payment_period="2024-01",
             base_salary=Decimal(300), overtime_pay=Decimal(0), deductions=Decimal(0), net_salary=Decimal(300)),
        dict(payroll_id="P2", employee_id="E2", department="sales", payment_period="2024-01",
             base_salary=Decimal(200), overtime_pay=Decimal(0), deductions=Decimal(0), net_salary=Decimal(200))])
    tc = _full(spark, "transport_cost", [
        dict(cost_id="K1", shipment_id="SH1", cost_type="freight", cost_amount=Decimal(150), billing_date=D(2024, 3, 31)),
        dict(cost_id="K2", shipment_id="SH1", cost_type="expedite", cost_amount=Decimal(50), billing_date=D(2024, 3, 31))])

    def ship(s, o, n, p, q, t):
        return dict(shipment_id=s, order_id=o, line_number=n, product_id=p, quantity=q, actual_ship_timestamp=t,
                    delivery_status="delivered")

    si = _full(spark, "shipment_item", [ship("SH1", "O1", 1, "EV1", 2, T(2024, 2, 2, 8)),
                                        ship("SH1", "O1", 2, "GAS1", 1, T(2024, 2, 2, 8)),
                                        ship("SH2", "O1", 2, "GAS1", 2, T(2024, 2, 9, 8)),
                                        ship("SH3", "O2", 1, "EV1", 1, T(2024, 1, 30, 8))])
    inv = _full(spark, "inventory_monthly", [
        dict(product_id=p, location_id="L1", year_month="2024-01", inventory_status=s, inventory_quantity=q,
             snapshot_date=D(2024, 1, 31)) for p, s, q in [("EV1", "available", 1), ("GAS1", "available", 2),
                                                           ("GAS1", "reserved", 1)]])
    pm = _full(spark, "product_master", [
        dict(product_id="EV1", product_name="EV one", detail_category="EV", item_hierarchy="vehicle/sedan/ev/adas"),
        dict(product_id="GAS1", product_name="Gas one", detail_category="ICE", item_hierarchy="vehicle/sedan/ice")])
    return dict(oh=oh, oi=oi, pc=pc, ph=ph, pi=pi, pay=pay, tc=tc, si=si, inv=inv, pm=pm)


def test_gold_kpis(company):
    c = company
    margin = {(r.product_id, r.year_month): r.gross_margin_rate for r in
              kpis.gross_margin_by_product(c["oh"], c["oi"], c["pc"], c["ph"], c["pi"], c["pm"]).collect()}
    assert margin == {("EV1", "2024-01"): 0.368421, ("GAS1", "2024-01"): 0.375, ("EV1", "2024-02"): 1.0,
                      ("GAS1", "2024-02"): 0.2}
    ev = {r.year_month: r.ev_sales_share for r in kpis.ev_sales_share(c["oh"], c["oi"], c["pc"], c["pm"]).collect()}
    assert ev == {"2024-01": 0.568862, "2024-02": 0.264706}
    ebitda = {r.year_month: (r.revenue, r.gross_margin_amount, r.operating_expenses, r.ebitda) for r in
              kpis.monthly_ebitda(c["oh"], c["oi"], c["pc"], c["ph"], c["pi"], c["pay"]).collect()}
    assert ebitda == {"2024-01": (3340, 1240, 600, 640), "2024-02": (3400, 1400, 0, 1400)}
    per_product = {(r.product_id, r.year_month): r.operating_expenses for r in
                   kpis.ebitda_by_product(c["oh"], c["oi"], c["pc"], c["ph"], c["pi"], c["pay"], c["pm"]).collect()}
    assert per_product[("EV1", "2024-01")] == Decimal("341.32")
    assert per_product[("GAS1", "2024-01")] == Decimal("258.68")
    rotation = {r.year_month: r.inventory_rotation_period for r in
                kpis.inventory_rotation(c["inv"], c["pc"], c["ph"], c["pi"]).collect()}
    assert rotation["2024-01"] == 35.714286
    on_time = {(r.product_id, r.year_month): r.on_time_delivery_rate for r in
               kpis.on_time_shipment_rate(c["oh"], c["oi"], c["si"], c["pm"]).collect()}
    assert on_time == {("EV1", "2024-01"): 1.0, ("EV1", "2024-02"): 1.0, ("GAS1", "2024-01"): 0.0,
                       ("GAS1", "2024-02"): 0.0}
    share = kpis.emergency_transport_share(c["tc"]).first()
    assert (share.year_month, share.emergency_transportation_cost_share) == ("2024-03", 0.25)


def test_reconciliation_and_sufficiency(company):
    c = company
    assert [r.order_id for r in quality.shipment_coverage(c["oh"], c["si"]).collect()] == ["O3"]
    diffs = [(r.order_id, r.line_number, r.difference) for r in
             quality.reconcile_line_quantities(c["oi"], c["si"]).collect() if not r.matched]
    assert diffs == [("O3", 1, -5)]
    early = [(r.order_id, r.shipment_id) for r in quality.shipment_chronology(c["oh"], c["si"]).collect() if not r.valid]
    assert early == [("O2", "SH3")]
    assert [r.order_id for r in quality.split_shipment_orders(c["oi"], c["si"]).collect()] == ["O1"]
    report = inventory.inventory_sufficiency_report(c["oh"], c["oi"], c["inv"])
    status = {(r.product_id, r.year_month): (r.status, r.shortage_quantity) for r in report.collect()}
    assert status[("EV1", "2024-01")] == ("insufficient", 1)
    assert status[("GAS1", "2024-01")] == ("sufficient", 0)
    assert status[("EV1", "2024-02")][0] == status[("GAS1", "2024-02")][0] == "no_inventory_data"
    assert inventory.sufficiency_rate(report).first().sufficiency_rate == 0.25


def test_profit_and_loss(company):
    c = company
    pnl = reports.cost_profit_report(c["oh"], c["oi"], c["pc"], c["pi"], c["pay"], c["tc"]).first()
    assert (pnl.revenue, pnl.cogs, pnl.sga, pnl.gross_profit, pnl.operating_profit) == (4664, 5010, 310, -346, -656)
