"""Runs that write several tables or read those of earlier runs: replenishment, scorecard, parts planning and clones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from supplylens.operators.bom import leaf_requirements
from supplylens.plans import planning, procurement
from supplylens.sources.catalog import SourceTables
from supplylens.sources.versions import read_table


def test_replenishment_orders_what_the_policy_lacks(spark, tmp_path):
    # Four weeks with 80, 100, 100 and 120 units at one plant, and a vehicle without a plant.
    monday = dt.datetime(2025, 1, 6)
    lines = spark.createDataFrame(
        [("V", "P01", monday + dt.timedelta(days=7 * n), q) for n, q in enumerate((80, 100, 100, 120))] + [("W", None, monday, 5)],
        "product_id string, location_id string, order_timestamp timestamp_ntz, quantity bigint")
    stock = spark.createDataFrame(
        [("V", "P01", "2025-01", 150, " Available"), ("V", "P01", "2025-01", 99, "damaged"), ("V", "P01", "2024-12", 999, "available")],
        "product_id string, location_id string, year_month string, inventory_quantity bigint, inventory_status string")
    rows = {r.product_id: r for r in planning.replenishment_run(lines, stock, str(tmp_path / "run")).collect()}
    v, w = rows["V"], rows["W"]
    assert (v.p10, v.p50, v.p90, v.available_stock) == (86.0, 100.0, 114.0, 150)
    assert v.order_quantity == pytest.approx(v.max_stock - 150)
    assert (w.site_id, w.p50, w.available_stock, w.order_quantity) == (None, 5.0, 0, 20.0)
    forecast = spark.read.parquet(f"{tmp_path}/run/forecast")
    assert forecast.columns == ["product_id", "site_id", "snapshot_date", "forecast_week", "mean", "p10", "p50", "p90"]
    assert forecast.count() == 8
    costs = planning.best_policy(planning.policy_costs(forecast)).filter("product_id = 'V'").first()
    assert (v.tolerance, v.max_stock, v.total_cost) == (costs.tolerance, costs.max_stock, costs.total_cost)


def test_a_part_shared_by_many_assemblies_is_taken_apart_once(spark):
    # Each of 12 levels lists the next one twice, so a vehicle has 4,096 paths to the bolt.
    pairs = [(f"A{n:02d}", f"A{n + 1:02d}", supplier) for n in range(12) for supplier in ("S1", "S2")] + [("A00", "NUT", None)]
    bom = spark.createDataFrame([(a, "P", b, Decimal(1), s) for a, b, s in pairs],
                                "product_id string, site_id string, component_product_id string, component_quantity_per decimal(18,4), supplier_id string")
    needs = spark.createDataFrame([("P", "A00", 3), ("P", "unknown", 1), ("Q", "A00", 1)], "site_id string, item string, quantity bigint")
    got = {(r.item, r.supplier_id): int(r.quantity) for r in leaf_requirements(needs, bom, part_cols=["supplier_id"]).collect()}
    assert got == {("A12", "S1"): 3 * 2048, ("A12", "S2"): 3 * 2048, ("NUT", None): 3}


def test_repeating_a_batch_of_clones_adds_nothing(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    paths = [str(tmp_path / name) for name in ("po_header", "po_item")]
    for path, rows in zip(paths, (t.po_header, t.po_item)):
        rows.write.parquet(path)
    before = [read_table(spark, path).count() for path in paths]
    lines = procurement.append_clones(spark, *paths, str(tmp_path / "batch"))
    after = [read_table(spark, path).count() for path in paths]
    assert after[0] - before[0] == lines.select("purchase_order_id").distinct().count() > 0
    assert after[1] - before[1] == lines.count()
    procurement.append_clones(spark, *paths, str(tmp_path / "batch"))
    assert [read_table(spark, path).count() for path in paths] == after
