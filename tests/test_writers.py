"""Jobs that write: appended purchase orders, reconciliation tables, report CSV, Gold refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplylens.operators.lines import order_lines
from supplylens.plans import procurement, quality
from supplylens.sources.catalog import SourceTables


def test_direct_purchase_orders_append_once_with_fresh_ids(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    heads_path, items_path = str(tmp_path / "po_header"), str(tmp_path / "po_item")
    t.po_header.write.parquet(heads_path)
    t.po_item.write.parquet(items_path)
    existing = spark.read.parquet(heads_path).select("purchase_order_id")
    pos = procurement.derive_direct_purchase_orders(order_lines(t.order_header, t.order_item), t.bom_line, existing)
    n = pos.count()
    assert n > 0 and pos.select("purchase_order_id").distinct().count() == n
    assert pos.join(existing, "purchase_order_id", "left_semi").count() == 0
    assert pos.filter((F.col("quantity") <= 0) | F.col("quantity").isNull()).count() == 0
    heads, lines = procurement.direct_po_tables(pos)
    assert procurement.append_purchase_orders(spark, heads_path, items_path, heads, lines) == (n, n)
    assert procurement.append_purchase_orders(spark, heads_path, items_path, heads, lines) == (0, 0)
    assert spark.read.parquet(heads_path).count() == t.po_header.count() + n


def test_reconciliation_writes_every_check_and_the_summary(spark, sf_dir, tmp_path):
    t = SourceTables(spark, sf_dir)
    summary = quality.write_reconciliation(t.order_header, t.order_item, t.shipment_item, str(tmp_path / "rec"))
    rows = {r.check_name: r for r in summary.collect()}
    for name in ("shipment_coverage", "line_quantities", "product_quantities", "chronology"):
        written = spark.read.parquet(str(tmp_path / "rec" / name)).count()
        assert written == rows[name].failed, name
    assert rows["overall"].failed == sum(rows[n].failed for n in rows if n != "overall")
