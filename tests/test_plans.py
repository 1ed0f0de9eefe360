"""Physical-plan properties: no Python UDFs, no nested-loop or cartesian joins where keys
exist, filters pushed into scans, only needed columns read."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from supplylens import jobs

ALL_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))

# Jobs whose joins all have equality keys: a nested-loop or cartesian join there is a regression.
KEYED = ("price_lines", "price_lines_with_default", "gross_margin_by_product", "monthly_ebitda", "explode_bom",
         "multi_level_bom_explosion", "overlapping_validity", "on_time_shipment_rate", "reconcile_line_quantities",
         "inventory_rotation", "supplier_lead_time_compliance", "total_revenue", "cost_profit_report")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, sf_dir):
    return {name: plan_of(getattr(jobs, name)(spark, sf_dir)) for name in ALL_JOBS}


def test_no_python_udf_in_any_job(plans):
    for name, plan in plans.items():
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan, (name, marker)


def test_keyed_jobs_use_no_nested_loop_or_cartesian_join(plans):
    for name in KEYED:
        assert "BroadcastNestedLoopJoin" not in plans[name], name
        assert "CartesianProduct" not in plans[name], name


def test_period_filter_reaches_the_scan(plans):
    plan = plans["period_slice"]
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-03-01)" in plan
    assert "StringStartsWith(material_id,IDM-)" in plan


def test_pricing_keeps_one_row_per_line_and_results_ignore_partitioning(spark, sf_dir):
    from supplylens.operators.lines import order_lines
    from supplylens.operators.pricing import price_lines, price_lines_with_default
    from supplylens.plans import kpis
    from supplylens.sources.catalog import SourceTables

    from conftest import assert_rows_equal, rows_of_spark

    t = SourceTables(spark, sf_dir)
    lines = order_lines(t.order_header, t.order_item)
    n = lines.count()
    assert price_lines(lines, t.price_condition).count() == n
    assert price_lines_with_default(lines, t.price_condition).count() == n
    args = (t.order_header, t.order_item, t.price_condition, t.po_header, t.po_item, t.payroll_record)
    base = kpis.monthly_ebitda(*args)
    shuffled = kpis.monthly_ebitda(*[df.repartition(7) for df in args])
    assert_rows_equal(rows_of_spark(shuffled), rows_of_spark(base))


def test_scans_read_only_needed_columns(plans):
    plan = plans["emergency_transport_share"]
    assert "ReadSchema: struct<cost_id:string,cost_type:string,cost_amount:decimal(18,2),billing_date:date>" in plan
    assert "currency" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_purchase_lines_are_read_once(plans):
    for name in ("monthly_ebitda", "ebitda_by_product", "gross_margin_by_product", "inventory_rotation"):
        initial = plans[name].split("== Initial Plan ==")[-1]
        assert sum("po_item" in line for line in initial.splitlines() if line.startswith("Location")) == 1, name
