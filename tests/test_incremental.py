"""Streaming, incremental, rewriting and ingest jobs against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplylens.operators.lines import order_lines
from supplylens.plans import kpis, planning, procurement, reports
from supplylens.sources.catalog import SourceTables
from supplylens.streaming import feeds

from conftest import assert_rows_equal, rows_of_spark


def _feed(spark, df, folder, files=4):
    """Write ``df`` as ``files`` parquet folders in row order, one per micro-batch."""
    tagged = df.withColumn("_k", F.pmod(F.floor(F.monotonically_increasing_id() / 997), F.lit(files)))
    for k in range(files):
        tagged.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def _run_twice(start):
    for _ in range(2):
        start().awaitTermination()


def test_revenue_stream_equals_batch(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    _feed(spark, t.order_item, f"{tmp_path}/feed")
    stream = feeds.read_table_stream(spark, f"{tmp_path}/feed/*", "order_item", files_per_trigger=1)
    _run_twice(lambda: feeds.order_revenue_stream(stream, t.order_header, t.price_condition, f"{tmp_path}/store",
                                                  f"{tmp_path}/ckpt"))
    got = feeds.read_monthly_revenue(spark, str(tmp_path / "store"))
    from supplylens.operators.facts import priced_order_lines
    want = (priced_order_lines(t.order_header, t.order_item, t.price_condition).groupBy("year_month")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.count("*").alias("lines"),
                 F.count_if(F.col("price_source").isNotNull()).alias("priced_lines")))
    assert_rows_equal(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_shipment_stream_equals_batch(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    _feed(spark, t.shipment_item, f"{tmp_path}/feed")
    stream = feeds.read_table_stream(spark, f"{tmp_path}/feed/*", "shipment_item", files_per_trigger=1)
    _run_twice(lambda: feeds.shipped_quantity_stream(stream, f"{tmp_path}/store", f"{tmp_path}/ckpt"))
    got = feeds.read_shipped_quantities(spark, str(tmp_path / "store"))
    want = (t.shipment_item.distinct().groupBy("order_id", "line_number")
            .agg(F.sum("quantity").alias("shipped_quantity"), F.count_distinct("shipment_id").alias("shipments"),
                 F.max("actual_ship_timestamp").alias("last_ship_timestamp")))
    assert_rows_equal(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_freight_stream_equals_batch(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    _feed(spark, t.transport_cost, f"{tmp_path}/feed")
    stream = feeds.read_table_stream(spark, f"{tmp_path}/feed/*", "transport_cost", files_per_trigger=1)
    _run_twice(lambda: feeds.transport_cost_stream(stream, f"{tmp_path}/store", f"{tmp_path}/ckpt"))
    got = feeds.read_emergency_share(spark, str(tmp_path / "store"))
    want = kpis.emergency_transport_share(t.transport_cost)
    assert_rows_equal(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_clone_headers_roll_up_from_clone_lines(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    lines, headers = procurement.clone_purchase_orders(t.po_header, t.po_item)
    rolled = procurement.roll_up_po_header(lines.drop("source_purchase_order_id", "order_date"))
    joined = headers.join(rolled.select("purchase_order_id", F.col("order_total_incl_tax").alias("r")),
                          "purchase_order_id")
    assert joined.filter(~F.col("order_total_incl_tax").eqNullSafe(F.col("r"))).count() == 0
    assert headers.join(t.po_header, "purchase_order_id", "left_semi").count() == 0
    assert lines.select("source_purchase_order_id").distinct().count() == headers.count()


def test_weekly_forecast_beats_recent_empirical_quantiles(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    lines = order_lines(t.order_header, t.order_item)
    hist = planning.weekly_history(lines, to_last_week=True)
    last = hist.agg(F.max("week")).first()[0]
    cutoff = last - dt.timedelta(days=7 * 7)
    earlier = planning.weekly_history(lines.filter(F.col("order_timestamp") < F.to_date(F.lit(str(cutoff)))))
    test_weeks = (hist.filter(F.col("week") >= F.lit(cutoff)).withColumnRenamed("week", "forecast_week")
                  .join(earlier.select("product_id", "site_id").distinct(), ["product_id", "site_id"]))
    fc = planning.weekly_demand_quantile_forecast(lines, horizon_weeks=8, as_of_week=str(cutoff))
    fc = fc.withColumn("forecast_week", F.date_add("forecast_week", F.datediff(
        F.lit(cutoff), F.min("forecast_week").over(Window.partitionBy("product_id", "site_id")))))
    ours = planning.pinball_loss(fc, test_weeks).first()[0]
    newest = Window.partitionBy("product_id", "site_id").orderBy(F.desc("week"))
    recent = earlier.withColumn("n", F.row_number().over(newest)).filter("n <= 8")
    base_q = recent.groupBy("product_id", "site_id").agg(F.percentile("units", [0.1, 0.5, 0.9]).alias("q"))
    base = (base_q.join(test_weeks.select("product_id", "site_id", "forecast_week"), ["product_id", "site_id"])
            .select("product_id", "site_id", "forecast_week", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))
    theirs = planning.pinball_loss(base, test_weeks).first()[0]
    assert ours <= theirs, (ours, theirs)
    for r in fc.collect():
        assert 0 <= r.p10 <= r.p50 <= r.p90


def test_approximate_distinct_customers_within_bounds(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    got = reports.approx_active_dealers_by_month(t.order_header)
    exact = (t.order_header.select("location_id", F.date_format("order_timestamp", "yyyy-MM").alias("year_month"),
                                   "customer_id")
             .groupBy("location_id", "year_month").agg(F.count_distinct("customer_id").alias("exact")))
    rows = got.join(exact, [got.location_id.eqNullSafe(exact.location_id), got.year_month == exact.year_month])
    for r in rows.collect():
        allowed = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.customers - r.exact) <= allowed


def test_approximate_delay_quantiles_within_rank_bounds(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    got = {r.supplier_id: r for r in procurement.approx_receipt_delay_quantiles(t.po_header, t.po_item).collect()}
    delays = (procurement.po_lines(t.po_header, t.po_item, ["received_date"],
                                   ("expected_delivery_date", "supplier_id"))
              .filter(F.col("received_date").isNotNull())
              .select("supplier_id", F.datediff("received_date", "expected_delivery_date").alias("d")))
    per = {}
    for r in delays.collect():
        per.setdefault(r.supplier_id, []).append(r.d)
    for sup, ds in per.items():
        ds.sort()
        n = len(ds)
        assert got[sup].lines == n
        for p, v in ((0.5, got[sup].p50), (0.9, got[sup].p90), (0.99, got[sup].p99)):
            target = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol, (sup, p)
