"""Incremental jobs over arriving files: monthly revenue, shipped quantity per line and
emergency freight share.

Each job is a Structured Streaming query: exact re-sent rows are dropped with
streaming de-duplication (state kept in the checkpoint, keyed on a 64-bit hash of
the row plus its natural key, so the state stays small), the stream joins static
master tables, a streaming aggregation keeps running totals in update mode, and
every micro-batch upserts the changed keys into a ``KeyedUpdateLog``. Progress and
state live in the checkpoint folder, so a restarted query resumes without double
counting, and re-running a micro-batch rewrites the same log batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplylens.functions.columns import norm_text, ratio, year_month
from supplylens.operators.facts import MONEY
from supplylens.operators.pricing import line_revenue, price_lines_with_default
from supplylens.sources.catalog import drop_repeats, table_schema
from supplylens.sources.sinks import KeyedUpdateLog


def read_table_stream(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a source table's files arriving in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(table_schema(table)).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def drop_resent(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Drop exact repeats of earlier rows, even across micro-batches.

    The de-duplication state holds the natural key and a 64-bit hash of the whole
    row rather than the row itself.
    """
    null_mask = F.array(*[F.col(c).isNull() for c in stream.columns])
    row_hash = F.xxhash64(*[F.col(c) for c in stream.columns], null_mask)
    return stream.withColumn("_row", row_hash).dropDuplicates([*key_cols, "_row"]).drop("_row")


def _run(agg: DataFrame, log: KeyedUpdateLog, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: log.write_batch(df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def order_revenue_stream(order_item_stream: DataFrame, order_header: DataFrame, price_condition: DataFrame,
                         store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly tax-exclusive revenue, line and priced-line counts current as lines arrive.

    Late lines update their own order month; nothing is dropped for lateness.
    """
    items = drop_resent(order_item_stream, ["order_id", "line_number"])
    headers = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                           "order_header")
    lines = items.join(headers, "order_id").withColumn("year_month", year_month("order_timestamp"))
    priced = price_lines_with_default(lines, price_condition).withColumn("revenue", line_revenue())
    agg = priced.groupBy("year_month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.count("*").alias("lines"),
        F.count_if(F.col("price_source").isNotNull()).alias("priced_lines"))
    return _run(agg, KeyedUpdateLog(store, ["year_month"]), checkpoint, available_now)


def shipped_quantity_stream(shipment_stream: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Running shipped quantity, shipment count and last dispatch per sales line.

    A line's shipments are few, so its set of shipment ids is a small state value.
    """
    ships = drop_resent(shipment_stream, ["shipment_id", "order_id", "line_number"])
    agg = ships.groupBy("order_id", "line_number").agg(
        F.sum("quantity").alias("shipped_quantity"), F.collect_set("shipment_id").alias("_ids"),
        F.max("actual_ship_timestamp").alias("last_ship_timestamp"))
    agg = agg.select("order_id", "line_number", "shipped_quantity", F.size("_ids").cast("bigint").alias("shipments"),
                     "last_ship_timestamp")
    return _run(agg, KeyedUpdateLog(store, ["order_id", "line_number"]), checkpoint, available_now)


def transport_cost_stream(cost_stream: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Transport and expedite totals per billing month; a cost id seen before is ignored."""
    costs = cost_stream.dropDuplicates(["cost_id"])
    expedite = F.when(norm_text("cost_type") == "expedite", F.col("cost_amount")).otherwise(F.lit(0))
    agg = costs.groupBy(year_month("billing_date").alias("year_month")).agg(
        F.sum("cost_amount").cast(MONEY).alias("transportation_cost_total"),
        F.sum(expedite).cast(MONEY).alias("emergency_transportation_cost_total"))
    return _run(agg, KeyedUpdateLog(store, ["year_month"]), checkpoint, available_now)


def read_monthly_revenue(spark: SparkSession, store: str) -> DataFrame:
    return KeyedUpdateLog(store, ["year_month"]).read(spark).select("year_month", "revenue", "lines", "priced_lines")


def read_shipped_quantities(spark: SparkSession, store: str) -> DataFrame:
    return KeyedUpdateLog(store, ["order_id", "line_number"]).read(spark).select(
        "order_id", "line_number", "shipped_quantity", "shipments", "last_ship_timestamp")


def read_emergency_share(spark: SparkSession, store: str) -> DataFrame:
    rows = KeyedUpdateLog(store, ["year_month"]).read(spark)
    return rows.select("year_month", "transportation_cost_total", "emergency_transportation_cost_total",
                       ratio("emergency_transportation_cost_total", "transportation_cost_total")
                       .alias("emergency_transportation_cost_share"))
