"""The written table of recommended stock policies."""

from __future__ import annotations

import pytest

from supplylens import jobs
from supplylens.plans.planning import policy_table


def test_the_newest_snapshot_decides_the_policy(spark):
    forecast = spark.sql("""
        SELECT 'V' AS product_id, 'P01' AS site_id, DATE'2025-01-06' AS snapshot_date, DATE'2025-01-13' AS forecast_week,
               900D AS mean, 800D AS p10, 900D AS p50, 1000D AS p90
        UNION ALL SELECT 'V', 'P01', DATE'2025-01-20', DATE'2025-01-27', 100D, 80D, 100D, 120D
        UNION ALL SELECT 'V', 'P01', DATE'2025-01-20', DATE'2025-01-27', 100D, 80D, 100D, 120D""")
    (row,) = policy_table(forecast, "run").collect()
    assert (row.tolerance, str(row.snapshot_date), row.run_id) == (0.1, "2025-01-20", "run")
    assert [row.max_stock, row.safety_stock] == pytest.approx([480, 80])
    assert row.total_cost == pytest.approx(482.57, abs=0.005)


def test_each_run_writes_a_table_under_its_own_name(spark, odd_dir):
    tables = [jobs.policy_table(spark, odd_dir) for _ in range(2)]
    names = [[r.run_id for r in t.select("run_id").distinct().collect()] for t in tables]
    assert len(names[0]) == len(names[1]) == 1 and names[0] != names[1]
    assert tables[0].drop("run_id").exceptAll(tables[1].drop("run_id")).isEmpty()
