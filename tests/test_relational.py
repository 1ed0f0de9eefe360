"""General relational steps on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from supplylens.operators import relational as R

D = dt.date


def test_filters(spark):
    df = spark.createDataFrame([("IDM-1", "indirect", D(2024, 3, 1)), ("IDM-2", "direct", D(2024, 3, 31)),
                                ("ENG-1", "indirect", D(2024, 4, 1)), (None, "indirect", D(2024, 2, 29))],
                               "m string, t string, d date")
    got = R.filter_rows(df, {"t": ["indirect"]}, {"m": ("IDM-", "ENG-")})
    assert sorted(r.m for r in got.collect()) == ["ENG-1", "IDM-1"]
    assert sorted(r.m for r in R.filter_period(df, "d", 2024, 3).collect()) == ["IDM-1", "IDM-2"]
    assert R.filter_period(df, "d", 2024).count() == 4


def test_map_values_and_enrich(spark):
    facts = spark.createDataFrame([("P1", "A1"), ("P2", "A9"), ("P3", None)], "product_id string, loc string")
    master = spark.createDataFrame([("P1", "Sedan")], "product_id string, product_name string")
    out = R.enrich(facts, master, "product_id", ["product_name"], fallback={"product_name": "product_id"})
    out = out.withColumn("site", R.map_values("loc", {"A1": "P01"}, "P99"))
    got = {r.product_id: (r.product_name, r.site) for r in out.collect()}
    assert got == {"P1": ("Sedan", "P01"), "P2": ("P2", "P99"), "P3": ("P3", "P99")}


def test_one_per_key_first_n_and_unions(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5), ("b", None)], "k string, v int")
    first = {r.k: r.v for r in R.keep_one_per_key(df, ["k"], [F.col("v").asc_nulls_last()]).collect()}
    last = {r.k: r.v for r in R.keep_one_per_key(df, ["k"], ["v"], keep="last").collect()}
    assert first == {"a": 1, "b": 5} and last == {"a": 3, "b": 5}
    top2 = sorted((r.k, r.position, r.v) for r in R.first_n_per_group(df, ["k"], ["v"], 2).collect()
                  if r.v is not None)
    assert top2 == [("a", 1, 1), ("a", 2, 2), ("b", 2, 5)]
    other = spark.createDataFrame([("c", "x")], "k string, extra string")
    both = R.append_rows(df, other)
    assert both.count() == 6 and set(both.columns) == {"k", "v", "extra"}
    assert sorted(r.k for r in R.key_union(df, other, ["k"]).collect()) == ["a", "b", "c"]
