"""Typed table access from Parquet folders and from the session catalog."""

from __future__ import annotations

import uuid

from supplylens.plans import kpis
from supplylens.sources.catalog import PLAN_DDL, TABLE_NAMES, MetastoreTables, SourceTables, table_schema

from conftest import assert_rows_equal, rows_of_spark


def test_parquet_tables_have_the_declared_schema(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    for name in [*TABLE_NAMES, *PLAN_DDL]:
        assert t.table(name).schema == table_schema(name), name


def test_metastore_tables_feed_the_same_jobs(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    db = f"supplylens_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    try:
        for name in ("transport_cost",):
            # a catalog view with the columns in another order, as exports often are
            cols = ", ".join(reversed(t.table(name).columns))
            spark.sql(f"CREATE VIEW {db}.{name} AS SELECT {cols} FROM parquet.`{t.path(name)}`")
        m = MetastoreTables(spark, db)
        assert m.transport_cost.schema == table_schema("transport_cost")
        got = kpis.emergency_transport_share(m.transport_cost)
        want = kpis.emergency_transport_share(t.transport_cost)
        assert_rows_equal(rows_of_spark(got), rows_of_spark(want))
    finally:
        spark.sql(f"DROP DATABASE {db} CASCADE")
