"""Sales lines, de-duplication and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import year_month
from supplylens.sources.catalog import drop_repeats

# Upper bound, in rows, for a side we are willing to broadcast to every executor.
# Callers pass their own bound when rows are wide.
DEFAULT_BROADCAST_ROWS = 2_000_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (double loads); distinct rows sharing a key are all kept."""
    return df.distinct()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once for several uses, where the session has a folder for checkpoints."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A column-free count: every task counts its own rows (Parquet answers from its
    footers when no column is needed) and only one number per task is combined, so
    no row moves, however large the input turns out to be. (A global limit would
    first gather up to ``max_rows + 1`` rows from every partition into one task.)
    """
    return df.select().count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when its row count is proven small enough.

    Beyond the bound the join stays a shuffle (sort-merge) join, where adaptive
    execution splits skewed partitions of hot keys.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def order_lines(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Sales lines joined to their headers, with the order month.

    Inner join on ``order_id``: orphan lines and headers without lines drop. Exact
    repeated rows of either table count once; distinct lines sharing
    ``(order_id, line_number)`` are all kept.
    """
    header = drop_repeats(order_header.select("order_id", "order_timestamp", "location_id", "customer_id"),
                          "order_header")
    item = drop_repeats(order_item.select("order_id", "line_number", "product_id", "quantity",
                                          "promised_delivery_date", "pricing_date"), "order_item")
    return (item.join(header, "order_id", "inner")
            .withColumn("year_month", year_month("order_timestamp"))
            .select("order_id", "line_number", "product_id", "quantity", "promised_delivery_date",
                    "pricing_date", "order_timestamp", "location_id", "customer_id", "year_month"))
