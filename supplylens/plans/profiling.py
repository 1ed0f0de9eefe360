"""Profiling of any table: numeric summaries, value frequencies, user-chosen aggregates,
long-form chart series and type-based column selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from supplylens.operators.facts import MONEY
from supplylens.operators.lines import settled
from supplylens.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame, integral_and_decimal_only: bool = True) -> list[str]:
    """Names of the numeric columns (by default integer and decimal types only)."""
    out = []
    for f in df.schema.fields:
        if integral_and_decimal_only:
            if isinstance(f.dataType, (IntegralType, DecimalType)):
                out.append(f.name)
        elif isinstance(f.dataType, NumericType):
            out.append(f.name)
    return out


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the numeric columns (``kind='numeric'``) or those of text (``kind='categorical'``)."""
    if kind not in ("numeric", "categorical"):
        raise ValueError(f"kind is numeric or categorical, not {kind}")
    if kind == "numeric":
        return df.select(*numeric_columns(df, integral_and_decimal_only=False))
    return df.select(*[f.name for f in df.schema.fields if f.dataType.simpleString() == "string"])


SELECT_BY_TYPE_SQL = "SELECT base_salary, overtime_pay, allowances, deductions, net_salary FROM payroll_record"


def _long(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max per numeric column.

    The table is read once, to count each column's distinct values. All figures come
    from these counts, which only the quartiles need in order.
    """
    cols = numeric_columns(df)
    counted = settled(_long(df, cols, "double").groupBy("column_name", "value").agg(F.count("value").alias("n")))
    value, n = F.col("value"), F.col("n")
    # One row per column, also for a column without values.
    sums = F.broadcast(counted.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.try_divide(F.sum(value * n), F.sum("n")).alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max")))
    spread = F.sum((value - F.col("mean")) * (value - F.col("mean")) * n)
    stats = counted.join(sums, "column_name").groupBy("column_name", "count", "mean", "min", "max").agg(
        F.when(F.col("count") > 1, F.sqrt(spread / (F.col("count") - 1))).alias("stddev"))
    quarts = exact_quantiles(counted, "column_name", "value", [0.25, 0.5, 0.75], max_groups=len(cols), weight="n")
    return (stats.join(quarts, "column_name", "left")
            .select("column_name", "count", "mean", "stddev", "min", F.col("q0").alias("q25"),
                    F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def describe_numeric_sql(columns: Sequence[str], table: str) -> str:
    """Reference SQL of ``describe_numeric`` for the given numeric columns."""
    parts = [f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS stddev, MIN(CAST({c} AS DOUBLE)) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, MAX(CAST({c} AS DOUBLE)) AS max FROM {table}""" for c in columns]
    return "\nUNION ALL\n".join(parts)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each listed column (values compared exactly)."""
    return (_long(df, columns, "string").filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count("*").alias("count")))


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count FROM shipment_item WHERE {c} IS NOT NULL GROUP BY 2"
    for c in ("carrier_name", "transportation_mode", "delivery_status"))

_TRUNC_UNITS = {"day": "day", "month": "month", "year": "year"}


def aggregate_by(df: DataFrame, category: str, measure: str, time_col: str, grain: str = "month",
                 how: Sequence[str] = ("sum", "mean", "count", "min", "max", "median")) -> DataFrame:
    """User-chosen aggregation of ``measure`` per ``category`` and ``time_col`` truncated to ``grain``.

    The median is exact (mean of the two middle values when the count is even),
    computed by a distributed sort rather than by buffering each group's values.
    """
    m = F.col(measure)
    funcs = {
        "sum": F.sum(m).cast(MONEY) if isinstance(df.schema[measure].dataType, DecimalType) else F.sum(m),
        "mean": F.avg(m.cast("double")), "count": F.count(m), "min": F.min(m), "max": F.max(m),
    }
    period = F.date_trunc(_TRUNC_UNITS[grain], F.col(time_col)).cast("date")
    rows = df.withColumn("period", period)
    out = rows.groupBy(category, "period").agg(*[funcs[h].alias(h) for h in how if h != "median"])
    if "median" in how:
        med = exact_quantiles(rows, [category, "period"], measure, [0.5]).withColumnRenamed("q0", "median")
        out = out.join(med, [out[category].eqNullSafe(med[category]), out["period"] == med["period"]], "left").select(
            out["*"], med["median"])
    return out.select(category, "period", *how)


AGGREGATE_BY_SQL = """
SELECT cost_type, CAST(date_trunc('month', billing_date) AS DATE) AS period,
       CAST(SUM(cost_amount) AS DECIMAL(38,2)) AS sum, AVG(CAST(cost_amount AS DOUBLE)) AS mean,
       COUNT(cost_amount) AS count, MIN(cost_amount) AS min, MAX(cost_amount) AS max,
       quantile_cont(CAST(cost_amount AS DOUBLE), 0.5) AS median
FROM (SELECT DISTINCT * FROM transport_cost) GROUP BY ALL
"""

# Pay components charted per month.
PAY_SERIES: tuple[str, ...] = ("base_salary", "overtime_pay", "allowances", "deductions", "net_salary")


def chart_series(df: DataFrame, x: str, measures: Sequence[str]) -> DataFrame:
    """Long (x, series, value) rows: the sum of each measure per x (NULLs skipped, 0 if all NULL)."""
    sums = df.groupBy(x).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in measures])
    pairs = F.array(*[F.struct(F.lit(m).alias("series"), F.col(m).alias("value")) for m in measures])
    return sums.select(F.col(x).alias("x"), F.inline(pairs))


CHART_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT payment_period AS x, '{c}' AS series, CAST(COALESCE(SUM({c}), 0) AS DECIMAL(38,2)) AS value "
    f"FROM (SELECT DISTINCT * FROM payroll_record) GROUP BY 1" for c in PAY_SERIES)


def coerce_date_columns(df: DataFrame, markers: Sequence[str] = ("date", "日付", "日時", "timestamp")) -> DataFrame:
    """Parse string columns whose name contains a date marker; values that fail become NULL."""
    out = df
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string" and any(m in f.name.lower() for m in markers):
            out = out.withColumn(f.name, F.coalesce(F.col(f.name).try_cast("timestamp_ntz"),
                                                    F.col(f.name).try_cast("date").cast("timestamp_ntz")))
    return out


def _po_item_numeric_columns() -> list[str]:
    from supplylens.sources.catalog import TABLE_DDL

    fields = [f.strip().split(" ", 1) for f in TABLE_DDL["po_item"].split(", ")]
    return [name for name, kind in fields if kind.startswith(("INT", "BIGINT", "DECIMAL"))]


DESCRIBE_NUMERIC_SQL = describe_numeric_sql(_po_item_numeric_columns(), "po_item")
