"""Worked cases, brute-force comparisons and invariants on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplylens.functions.calendar import billing_date
from supplylens.functions.columns import condition_id, drop_id_segment
from supplylens.operators.bom import BomCycleError, flatten_bom
from supplylens.operators.pricing import price_lines, price_lines_with_default
from supplylens.operators.quantiles import exact_quantiles
from supplylens.operators.windows import continue_sequence, roll_stock, sequence_numbers
from supplylens.plans import bom, logistics, payroll, planning, quality
from supplylens.plans.quality import expected_line_amounts
from supplylens.sources.catalog import table_schema

D = dt.date
T = dt.datetime


def _full(spark, table, rows):
    """Rows given as dicts; unspecified columns are NULL."""
    schema = table_schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


# --------------------------------------------------------------------------- column functions

def test_condition_id_example(spark):
    df = spark.createDataFrame([("P1", "C1", D(2024, 1, 1))], "p string, c string, d date")
    assert df.select(condition_id("p", "c", "d")).first()[0] == "PC-7DE75963"


def test_drop_id_segment_only_five_part_ids(spark):
    df = spark.createDataFrame([("BOM-AAA-B1-S1-001",), ("BOM-AAA-B1-001",), ("A-B-C-D-E-F",)], "id string")
    got = [r[0] for r in df.select(drop_id_segment("id")).collect()]
    assert got == ["BOM-AAA-B1-001", "BOM-AAA-B1-001", "A-B-C-D-E-F"]


def test_billing_date_end_of_next_month(spark):
    df = spark.createDataFrame([(D(2024, 1, 31),), (D(2023, 12, 5),)], "d date")
    assert [r[0] for r in df.select(billing_date("d")).collect()] == [D(2024, 2, 29), D(2024, 1, 31)]


def test_line_amounts_example(spark):
    df = spark.createDataFrame([(3, Decimal("333.00"), Decimal("0.100000"), Decimal("50.00"), Decimal("20.00"))],
                               "quantity bigint, unit_price_ex_tax decimal(18,2), line_tax_rate decimal(9,6), "
                               "line_shipping_fee_incl_tax decimal(18,2), line_discount_incl_tax decimal(18,2)")
    r = expected_line_amounts(df).first()
    assert (r.exp_subtotal_ex_tax, r.exp_tax_amount, r.exp_total_incl_tax) == (999, 99, 1128)


# --------------------------------------------------------------------------- pricing

def _pricing_case(spark):
    headers = _full(spark, "order_header", [
        dict(order_id="O1", order_timestamp=T(2024, 1, 31, 9), location_id="L1", customer_id="C1"),
        dict(order_id="O2", order_timestamp=T(2024, 2, 1, 10), location_id="L1", customer_id="C1"),
        dict(order_id="O3", order_timestamp=T(2024, 2, 10, 11), location_id="L2", customer_id="C2")])
    items = _full(spark, "order_item", [
        dict(order_id="O1", line_number=1, product_id="EV1", quantity=2, pricing_date=D(2024, 1, 31)),
        dict(order_id="O1", line_number=2, product_id="GAS1", quantity=3, pricing_date=D(2024, 1, 31)),
        dict(order_id="O2", line_number=1, product_id="EV1", quantity=1, pricing_date=D(2024, 2, 1)),
        dict(order_id="O3", line_number=1, product_id="GAS1", quantity=5, pricing_date=D(2024, 2, 10))])
    conds = _full(spark, "price_condition", [
        dict(price_condition_id="A", product_id="EV1", customer_id="C1", list_price_ex_tax=Decimal(1000),
             selling_price_ex_tax=Decimal(950), valid_from=D(2024, 1, 1), valid_to=D(2024, 1, 31)),
        dict(price_condition_id="B", product_id="EV1", customer_id="C1", list_price_ex_tax=Decimal(1000),
             selling_price_ex_tax=Decimal(900), valid_from=D(2024, 2, 1)),
        dict(price_condition_id="C", product_id="GAS1", customer_id="C1", list_price_ex_tax=Decimal(500),
             selling_price_ex_tax=Decimal(480), valid_from=D(2024, 1, 1), valid_to=D(9999, 12, 31)),
        dict(price_condition_id="D", product_id="GAS1", customer_id="DEFAULT", list_price_ex_tax=Decimal(500),
             selling_price_ex_tax=Decimal(500), valid_from=D(2024, 1, 1), valid_to=D(9999, 12, 31)),
        # made up: an inverted interval that must never match
        dict(price_condition_id="E", product_id="GAS1", customer_id="C2", list_price_ex_tax=Decimal(1),
             selling_price_ex_tax=Decimal(1), valid_from=D(2024, 3, 1), valid_to=D(2024, 1, 1))])
    from supplylens.operators.lines import order_lines
    return order_lines(headers, items), conds


def test_interval_bounds_are_inclusive_and_default_falls_back(spark):
    lines, conds = _pricing_case(spark)
    dealer = {(r.order_id, r.line_number): r.selling_price_ex_tax for r in price_lines(lines, conds).collect()}
    assert dealer == {("O1", 1): 950, ("O1", 2): 480, ("O2", 1): 900, ("O3", 1): None}
    full = {(r.order_id, r.line_number): (r.selling_price_ex_tax, r.price_source)
            for r in price_lines_with_default(lines, conds).collect()}
    assert full == {("O1", 1): (950, "customer"), ("O1", 2): (480, "customer"), ("O2", 1): (900, "customer"),
                    ("O3", 1): (500, "default")}


def test_overlap_takes_earliest_start_then_end(spark):
    lines, conds = _pricing_case(spark)
    promo = _full(spark, "price_condition", [
        dict(price_condition_id="P", product_id="EV1", customer_id="C1", list_price_ex_tax=Decimal(1000),
             selling_price_ex_tax=Decimal(800), valid_from=D(2024, 1, 15), valid_to=D(2024, 2, 15))])
    got = {(r.order_id, r.line_number): r.price_condition_id
           for r in price_lines(lines, conds.unionByName(promo)).collect()}
    assert got[("O1", 1)] == "A" and got[("O2", 1)] == "P"


# --------------------------------------------------------------------------- windows and numbering

def _brute_roll(demand, shrink=1, opening=0):
    out, prev = [], None
    for i, d in enumerate(demand):
        if i == 0:
            s = d if d > 0 else opening
        elif d > 0:
            s = max(prev - d, d)
        else:
            s = max(prev - d - shrink, 0)
        out.append(s)
        prev = s
    return out


def test_roll_stock_matches_step_by_step_loop(spark):
    rng = random.Random(3)
    series = {"ex": [10, 0, 3, 8]}
    for k in range(40):
        series[f"k{k}"] = [rng.choice([0, 0, -2, 1, 3, 7, 12]) for _ in range(rng.randint(1, 30))]
    rows = [(k, f"{i:03d}", d) for k, ds in series.items() for i, d in enumerate(ds)]
    df = spark.createDataFrame(rows, "k string, m string, demand bigint").repartition(5)
    got = {}
    for r in roll_stock(df, ["k"], "m").collect():
        got.setdefault(r.k, {})[r.m] = r.stock
    for k, ds in series.items():
        assert [got[k][f"{i:03d}"] for i in range(len(ds))] == _brute_roll(ds), k
    assert _brute_roll([10, 0, 3, 8]) == [10, 9, 6, 8]


def test_sequence_numbers_gap_free_per_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(7)
    got = sequence_numbers(df, ["v", "i"], ["g"], name="n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "i")))
    got_rows = {(r.g, r.i): r.n for r in got.collect()}
    want_rows = {(r.g, r.i): r.n for r in want.collect()}
    assert got_rows == want_rows


def test_continue_sequence_ignores_malformed_and_never_cuts(spark):
    ids = spark.createDataFrame([("PO-000000007",), ("PO-2024-0999999999",), ("PO-X12",), ("junk",)], "id string")
    new = spark.createDataFrame([("b",), ("a",)], "k string")
    got = {r.k: r.new_id for r in continue_sequence(ids, "id", new, ["k"]).collect()}
    assert got == {"a": "PO-1000000000", "b": "PO-1000000001"}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in ["x", "y", None]:
        n = int(rng.integers(1, 400))
        rows += [(g, float(v)) for v in rng.normal(100, 30, n).round(1)]
    rows += [("x", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in ["x", "y", None]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [25, 50, 75])
        assert np.allclose(got[g], want), g


# --------------------------------------------------------------------------- logistics, payroll, planning

def test_split_shipments_conserves_quantity(spark):
    df = spark.createDataFrame([("O1", 1, 7, 3), ("O1", 2, 2, 3), ("O2", 1, None, 2), ("O3", 1, -4, 2)],
                               "order_id string, line_number int, quantity bigint, planned_shipments int")
    got = sorted((r.order_id, r.line_number, r.shipment_seq, r.quantity)
                 for r in logistics.split_shipments(df).collect())
    assert got == [("O1", 1, 1, 2), ("O1", 1, 2, 2), ("O1", 1, 3, 3), ("O1", 2, 3, 2)]


def test_rate_freight_example(spark):
    ships = _full(spark, "shipment_item", [
        dict(shipment_id="S1", order_id="O1", line_number=1, product_id="P", quantity=3, transportation_mode="road",
             actual_ship_timestamp=T(2024, 1, 31, 8), delivery_status="Delayed "),
        dict(shipment_id="S1", order_id="O1", line_number=2, product_id="P", quantity=1, transportation_mode="sea",
             actual_ship_timestamp=T(2024, 1, 31, 9), delivery_status="delivered"),
        # made up: a mode outside the tariff gets no charge
        dict(shipment_id="S2", order_id="O2", line_number=1, product_id="P", quantity=1, transportation_mode="rail",
             actual_ship_timestamp=T(2024, 1, 2, 9), delivery_status="delayed")])
    got = sorted((r.shipment_id, r.cost_type, r.cost_amount, r.billing_date)
                 for r in logistics.rate_freight(ships).collect())
    assert got == [("S1", "expedite", 80000, D(2024, 2, 29)), ("S1", "freight", 200000, D(2024, 2, 29))]


def test_compute_payroll_example(spark):
    pay = _full(spark, "payroll_record", [
        dict(payroll_id="PAY1", employee_id="E1", department=" Manufacturing", payment_period="2024-03",
             base_salary=Decimal(300000), overtime_pay=Decimal(0), allowances=Decimal(15000), deductions=Decimal(0),
             net_salary=Decimal(0), cost_center="CC-P01")])
    work = spark.createDataFrame([("P01", "2024-03", 10, 60)], "location_id string, year_month string, "
                                                               "orders bigint, units bigint")
    r = payroll.compute_payroll(pay, work).first()
    assert (r.overtime_pay, r.deductions, r.net_salary) == (45000, 91770, 268230)


def _forecast(spark, p10, p50, p90):
    return spark.createDataFrame([("V", "S", D(2024, 1, 1), D(2024, 1, 8), p50, p10, p50, p90)],
                                 "product_id string, site_id string, snapshot_date date, forecast_week date, "
                                 "mean double, p10 double, p50 double, p90 double")


def test_demand_percentiles_example(spark):
    got = {r.percentile: r.demand for r in
           planning.demand_percentile(_forecast(spark, 100.0, 200.0, 400.0), [40, 75, 95, 99.9]).collect()}
    assert got == pytest.approx({40.0: 175.0, 75.0: 325.0, 95.0: 425.0, 99.9: 449.5})


def test_policy_costs_and_best_policy_example(spark):
    fc = _forecast(spark, 80.0, 100.0, 120.0)
    stock = {r.tolerance: r.max_stock for r in planning.safety_stock(fc).collect()}
    assert stock == pytest.approx({0.001: 499.8, 0.05: 490.0, 0.10: 480.0, 0.30: 440.0})
    costs = planning.policy_costs(fc)
    totals = {r.tolerance: r.total_cost for r in costs.collect()}
    assert [round(totals[t], 2) for t in (0.001, 0.05, 0.10, 0.30)] == [500.09, 490.89, 482.57, 513.88]
    assert planning.best_policy(costs).first().tolerance == 0.10


# --------------------------------------------------------------------------- BOM and price master

def test_flatten_bom_multiplies_levels_and_rejects_cycles(spark):
    bom_rows = _full(spark, "bom_line", [
        dict(bom_id="1", bom_name="n", product_id="V", site_id="P1", component_product_id="ASM",
             component_quantity_per=Decimal("2")),
        dict(bom_id="2", bom_name="n", product_id="ASM", site_id="P1", component_product_id="BOLT",
             component_quantity_per=Decimal("0.25")),
        dict(bom_id="3", bom_name="n", product_id="V", site_id="P1", component_product_id="BOLT",
             component_quantity_per=Decimal("1"))])
    got = {(r.product_id, r.component_product_id): float(r.per) for r in flatten_bom(bom_rows).collect()}
    assert got == {("V", "BOLT"): 1.5, ("ASM", "BOLT"): 0.25}
    cyclic = bom_rows.unionByName(_full(spark, "bom_line", [
        dict(bom_id="4", bom_name="n", product_id="BOLT", site_id="P1", component_product_id="V",
             component_quantity_per=Decimal("1"))]))
    with pytest.raises(BomCycleError):
        flatten_bom(cyclic)


def test_flatten_bom_multiplies_exactly_and_finds_cycles_among_many_parents(spark):
    parts = [("V", "ASM", "0.1234"), ("ASM", "BOLT", "0.5678")]
    rows = _full(spark, "bom_line", [
        dict(bom_id=str(n), bom_name="n", product_id=a, site_id="P1", component_product_id=b,
             component_quantity_per=Decimal(q)) for n, (a, b, q) in enumerate(parts)])
    assert {(r.product_id, r.per) for r in flatten_bom(rows).collect()} == {
        ("V", Decimal("0.070066520000")), ("ASM", Decimal("0.567800000000"))}
    many = [(f"A{n}", f"X{n}", "1") for n in range(200)] + [("A0", "A1", "1"), ("A1", "A0", "1")]
    cyclic = _full(spark, "bom_line", [
        dict(bom_id=str(n), bom_name="n", product_id=a, site_id="P1", component_product_id=b,
             component_quantity_per=Decimal(q)) for n, (a, b, q) in enumerate(many)])
    with pytest.raises(BomCycleError):
        flatten_bom(cyclic)


def test_normal_upper_tail_is_accurate_relative_to_its_size(spark):
    import math

    from supplylens.plans.planning import normal_upper_tail

    zs = [-9.0, -3.0, -0.5, 0.0, 0.1, 1.0, 2.5, 4.0, 6.9, 7.2, 12.0]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select("z", normal_upper_tail(F.col("z"))).collect()
    for z, tail in got:
        assert tail == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-6)


def test_normalize_bom_names(spark):
    products = _full(spark, "product_master", [
        dict(product_id="FGV-1", product_name="Aurora　セダン EV", item_group="finished_vehicle"),
        dict(product_id="FGV-2", product_name="  Breeze wagon", item_group="finished_vehicle")])
    # made-up BOM names for the test
    lines = _full(spark, "bom_line", [
        dict(bom_id="B1", bom_name="AURORA エンジン（純正部品）", product_id="FGV-1"),
        dict(bom_id="B2", bom_name="Frame Breeze", product_id="FGV-2"),
        dict(bom_id="B3", bom_name="Aurora seat", product_id="FGV-9")])
    got = {r.bom_id: r.normalized_name for r in bom.normalize_bom_names(lines, products).collect()}
    assert got == {"B1": "FGV-1 エンジン", "B2": "Frame Breeze", "B3": "Aurora seat"}


def test_overlapping_validity_matches_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        start = D(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 1200))
        end = None if rng.random() < 0.15 else start + dt.timedelta(days=rng.randint(-20, 400))
        rows.append(dict(price_condition_id=f"PC{i:04d}", product_id=rng.choice(["A", "B"]),
                         customer_id=rng.choice(["C1", "C2", None, "DEFAULT"]), valid_from=start, valid_to=end,
                         list_price_ex_tax=Decimal(1), selling_price_ex_tax=Decimal(1)))
    df = _full(spark, "price_condition", rows)
    got = sorted((r.first_id, r.second_id) for r in quality.overlapping_validity(df).collect())
    ok = [r for r in rows if r["valid_to"] is None or r["valid_from"] <= r["valid_to"]]
    big = D(9999, 12, 31)
    want = []
    for a in ok:
        for b in ok:
            if a is b or a["product_id"] != b["product_id"] or a["customer_id"] != b["customer_id"]:
                continue
            ka = (a["valid_from"], a["valid_to"] or big, a["valid_to"] is None, a["price_condition_id"])
            kb = (b["valid_from"], b["valid_to"] or big, b["valid_to"] is None, b["price_condition_id"])
            if ka < kb and b["valid_from"] <= (a["valid_to"] or big) and a["valid_from"] <= (b["valid_to"] or big):
                want.append((a["price_condition_id"], b["price_condition_id"]))
    assert got == sorted(want)


def test_price_calendar_is_gap_free_and_doubles_campaign_discounts(spark):
    from supplylens.plans.price_master import build_price_calendar

    pairs = spark.createDataFrame([("V1", "D1"), ("V1", "D2"), ("V2", "D1")], "product_id string, customer_id string")
    base = spark.createDataFrame([("V1", Decimal("3000000")), ("V2", Decimal("4500000"))],
                                 "product_id string, base_price decimal(18,2)")
    terms = spark.createDataFrame([("D1", Decimal("0.05"), 2), ("D2", Decimal("0.08"), 1)],
                                  "customer_id string, discount_rate decimal(9,6), minimum_order_quantity bigint")
    # made-up campaigns: first month of a version, last month of a version, and mid-version
    camps = spark.createDataFrame([("V1", "D1", D(2022, 1, 15)), ("V1", "D2", D(2023, 12, 1)),
                                   ("V2", "D1", D(2024, 6, 3)), ("V2", "D1", D(2024, 9, 3))],
                                  "product_id string, customer_id string, campaign_month date")
    cal = build_price_calendar(pairs, base, terms, camps)
    assert quality.inverted_validity(cal).count() == 0
    assert quality.overlapping_validity(cal).count() == 0
    rows = sorted(cal.collect(), key=lambda r: (r.product_id, r.customer_id, r.valid_from))
    for key in {(r.product_id, r.customer_id) for r in rows}:
        spans = [(r.valid_from, r.valid_to) for r in rows if (r.product_id, r.customer_id) == key]
        assert spans[0][0] == D(2022, 1, 1) and spans[-1][1] == D(2025, 12, 31)
        for (_, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert b_from == a_to + dt.timedelta(days=1), key
    promo = [r for r in rows if r.price_type == "promotional"]
    assert {(r.product_id, r.customer_id, r.valid_from) for r in promo} == {
        ("V1", "D1", D(2022, 1, 1)), ("V1", "D2", D(2023, 12, 1)), ("V2", "D1", D(2024, 6, 1)),
        ("V2", "D1", D(2024, 9, 1))}
    v1d1 = [r for r in rows if (r.product_id, r.customer_id) == ("V1", "D1")]
    assert v1d1[0].discount_rate == Decimal("0.100000") and v1d1[1].discount_rate == Decimal("0.050000")
    unrounded = Decimal("3000000") / Decimal("1.03") ** 3
    assert v1d1[0].list_price_ex_tax == int(unrounded)
    assert v1d1[0].selling_price_ex_tax == int(unrounded * Decimal("0.9"))
    ids = cal.withColumn("expected", condition_id("product_id", "customer_id", "valid_from"))
    assert ids.filter(F.col("expected") != F.col("price_condition_id")).count() == 0


def test_extend_bom_kits_adds_kit_lines_at_the_first_plant(spark):
    products = _full(spark, "product_master", [
        dict(product_id="V1", product_name="Aurel SUV", item_group="finished_vehicle", item_hierarchy="vehicle/suv/ev"),
        dict(product_id="V2", product_name="Brisa", item_group="finished_vehicle", item_hierarchy="vehicle/van/ice"),
        dict(product_id="INT-1", product_name="Seat", item_group="component"),
        dict(product_id="SUS-1", product_name="Damper", item_group="component")])
    lines = _full(spark, "bom_line", [
        dict(bom_id="BOM-V1-P02-007", bom_name="x", product_id="V1", site_id="P02", component_product_id="ENG-1"),
        dict(bom_id="BOM-V1-P01-009", bom_name="x", product_id="V1", site_id="P01", component_product_id="ENG-1"),
        dict(bom_id="BOM-V2-P03-003", bom_name="x", product_id="V2", site_id="P03", component_product_id="ENG-1")])
    kits = spark.createDataFrame([("suv", "INT-1", Decimal(1), "EA"), ("suv", "SUS-1", Decimal(2), "EA")],
                                 "kit_class string, part_id string, quantity decimal(18,4), uom string")
    got = sorted((r.bom_id, r.bom_name, r.site_id, r.production_process_id, r.component_product_id)
                 for r in bom.extend_bom_kits(lines, products, kits).collect())
    assert got == [("BOM-V1-P01-010", "Aurel SUV 組立工程 - Seat", "P01", "PROC-V1-ASM-P01", "INT-1"),
                   ("BOM-V1-P01-011", "Aurel SUV 組立工程 - Damper", "P01", "PROC-V1-ASM-P01", "SUS-1")]
