"""Ordered numbering, densified month series and carried stock levels.

None of these uses an unpartitioned window over a large table: a window without a
partition key runs in a single task, which cannot hold a cluster's data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.operators.lines import broadcast_if_bounded

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


OFFSET_BROADCAST_ROWS = 1_000_000


def _range_sorted(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Range-partition on ``keys``, sort each partition, tag positions, and materialise the result once.

    The per-partition counts and the rows they number must come from one and the
    same partitioning: two separate evaluations would each sample their own range
    bounds. The tagged rows are therefore checkpointed to the cluster's shared
    checkpoint folder (reliable, survives executor loss, cuts lineage) or, when the
    session has none, persisted and materialised; a recomputed cached partition
    reuses the same partitioner, so it holds the same rows. Without ``keys`` the rows
    stay where they are.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys) if keys else df
    tagged = (placed.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _PART_BITS)))
    if spark.sparkContext.getCheckpointDir():
        return tagged.checkpoint(eager=True)
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged.count()
    return tagged


def _broadcast_offsets(offsets: DataFrame, groups: int, max_groups: int | None) -> DataFrame:
    """Broadcast the per-(group, partition) offsets when their size is proven small.

    With no group columns, or a caller-stated bound on the number of groups, the
    table has at most groups x range partitions rows, so no counting job is needed;
    otherwise its rows are counted up to the bound first.
    """
    bound_groups = 1 if groups == 0 else max_groups
    if bound_groups is not None:
        parts = int(offsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if bound_groups * parts <= OFFSET_BROADCAST_ROWS:
            return F.broadcast(offsets)
    return broadcast_if_bounded(offsets, OFFSET_BROADCAST_ROWS)


def sequence_numbers(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                     name: str = "seq", max_groups: int | None = None) -> DataFrame:
    """Gap-free numbers 1, 2, ... in ``order_by`` order, restarting for each ``group_by`` group.

    The rows are range-partitioned and sorted on (group, order), so every group is a
    contiguous run spread over consecutive partitions. Each row gets its position
    inside its partition; a small table of row counts per (group, partition) gives
    each partition's offset within its group. No task ever holds a whole group. Where
    only unique numbers matter, an empty ``order_by`` and no groups number the rows as
    they lie, without moving any.
    ``max_groups`` states an upper bound on the number of groups, when known.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group_by, *order_by]]
    tagged = _range_sorted(df, keys)
    group_cols = list(group_by)
    spans = tagged.groupBy(*group_cols, "_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    offsets = _broadcast_offsets(offsets, len(group_cols), max_groups)
    join_keys = [*group_cols, "_part"]
    joined = tagged.join(offsets, [tagged[k].eqNullSafe(offsets[k]) for k in join_keys])
    for k in join_keys:
        joined = joined.drop(offsets[k])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_mid", "_part", "_first", "_offset"))


def cumulative_before(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str], weight: str,
                      name: str = "cum_before", max_groups: int | None = None) -> DataFrame:
    """Sum of ``weight`` over the rows before each row in (group, order) order, per group.

    Same layout as ``sequence_numbers``: range-partitioned sort, running sums inside
    each partition (a window over one range partition at a time), and a small table
    of per-partition totals for the offsets.
    """
    keys = [F.col(c) for c in [*group_by, *order_by]]
    tagged = _range_sorted(df, keys)
    group_cols = list(group_by)
    inside = Window.partitionBy(*group_cols, "_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = tagged.groupBy(*group_cols, "_part").agg(F.sum(weight).alias("_total"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _broadcast_offsets(
        totals.withColumn("_offset", F.coalesce(F.sum("_total").over(w), F.lit(0))).drop("_total"),
        len(group_cols), max_groups)
    join_keys = [*group_cols, "_part"]
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in join_keys])
    for k in join_keys:
        joined = joined.drop(offsets[k])
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_local", "_offset")


def max_numeric_suffix(ids: DataFrame, id_col: str, sep: str = "-") -> DataFrame:
    """One row, ``max_suffix``: the largest all-digit text after the last ``sep`` (0 if none)."""
    suffix = F.substring_index(F.col(id_col), sep, -1)
    numeric = F.when(suffix.rlike("^[0-9]+$"), suffix.try_cast("decimal(38,0)"))
    return ids.agg(F.coalesce(F.max(numeric), F.lit(0)).cast("decimal(38,0)").alias("max_suffix"))


def continue_sequence(existing_ids: DataFrame, id_col: str, new_rows: DataFrame, order_by: Sequence[str],
                      prefix: str = "PO-", width: int = 9, name: str = "new_id") -> DataFrame:
    """Number ``new_rows`` from the largest numeric id suffix + 1, as ``prefix`` + zero-padded number.

    Malformed ids (suffix not all digits) are ignored. Padding never cuts a number
    longer than ``width``.
    """
    top = max_numeric_suffix(existing_ids, id_col).withColumn("_one", F.lit(1))
    numbered = sequence_numbers(new_rows, order_by, name="_k").withColumn("_one", F.lit(1))
    joined = numbered.join(F.broadcast(top), "_one").drop("_one")
    value = (F.col("max_suffix") + F.col("_k")).cast("decimal(38,0)")
    padded = F.format_string(f"%0{width}d", value.cast("bigint"))
    return joined.withColumn(name, F.concat(F.lit(prefix), padded)).drop("_k", "max_suffix")


def month_span(df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """One row: the first and last month (as dates) found in ``month_col`` (``YYYY-MM``)."""
    d = F.to_date(F.concat(F.col(month_col), F.lit("-01")))
    return df.agg(F.min(d).alias("first_month"), F.max(d).alias("last_month"))


def densify_months(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   month_col: str = "year_month") -> DataFrame:
    """Every key seen in ``df`` x every month of the overall span, zero-filled, with ``month_end``.

    The span is a one-row aggregate joined to the distinct keys, and each key
    explodes its own month sequence, so the output is built in parallel per key.
    """
    span = F.broadcast(month_span(df, month_col).withColumn("_one", F.lit(1)))
    grid = (df.select(*keys).distinct().withColumn("_one", F.lit(1)).join(span, "_one")
            .select(*keys, F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")))
                    .alias("_m"))
            .select(*keys, F.date_format("_m", "yyyy-MM").alias(month_col), F.last_day("_m").alias("month_end")))
    all_keys = [*keys, month_col]
    vals = df.select(*[F.col(k).alias(f"_r_{k}") for k in all_keys], *[F.col(v).alias(f"_r_{v}") for v in value_cols])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in all_keys]
    joined = grid.join(vals, cond, "left")
    out = [F.col(k) for k in all_keys] + [F.col("month_end")]
    out += [F.coalesce(F.col(f"_r_{v}"), F.lit(0)).alias(v) for v in value_cols]
    return joined.select(*out)


def roll_stock(series: DataFrame, keys: Sequence[str], order_col: str, demand_col: str = "demand",
               shrink: int = 1, opening: int = 0, name: str = "stock") -> DataFrame:
    """Month-end stock carried over a demand series.

    First period: stock = demand if positive, else ``opening``. Then with demand d
    and previous stock p: d > 0 -> max(p - d, d); otherwise max(p - d - shrink, 0).
    Each step is s = max(p - a, b) with a = d (+ shrink when d <= 0) and
    b = max(d, 0), so s_t = running max of c up to t - A_t, where A is the running
    sum of a, c_1 = s_1 + A_1 and c_j = b_j + A_j: two running windows per key, no
    loop over periods.
    """
    d = F.col(demand_col)
    a = F.when(d > 0, d).otherwise(d + F.lit(shrink))
    w = Window.partitionBy(*keys).orderBy(order_col)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    step = series.withColumn("_a", a).withColumn("_A", F.sum("_a").over(run)).withColumn("_first", first)
    s1 = F.when(d > 0, d).otherwise(F.lit(opening))
    c = F.when(F.col("_first"), s1 + F.col("_A")).otherwise(F.greatest(d, F.lit(0)) + F.col("_A"))
    return (step.withColumn("_c", c).withColumn(name, (F.max("_c").over(run) - F.col("_A")).cast("bigint"))
            .drop("_a", "_A", "_first", "_c"))
