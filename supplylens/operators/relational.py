"""General relational steps the jobs are built from: filters, lookups, per-key picks and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import ColumnOrName, col
from supplylens.operators.lines import broadcast_if_bounded


def filter_rows(df: DataFrame, equals: Mapping[str, object | Sequence[object]] | None = None,
                prefixes: Mapping[str, str | Sequence[str]] | None = None) -> DataFrame:
    """Keep rows whose columns equal a value (or one of a list) and start with one of the prefixes."""
    out = df
    for c, v in (equals or {}).items():
        values = list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]
        out = out.filter(F.col(c).isin(*values))
    for c, p in (prefixes or {}).items():
        ps = [p] if isinstance(p, str) else list(p)
        out = out.filter(reduce(lambda a, b: a | b, [F.col(c).startswith(x) for x in ps]))
    return out


def filter_period(df: DataFrame, column: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of one calendar year or month, as a half-open range on the raw column (pushes down to the scan)."""
    start = F.make_date(F.lit(year), F.lit(month or 1), F.lit(1))
    end = F.add_months(start, 1 if month else 12)
    c = F.col(column)
    return df.filter((c >= start) & (c < end))


def map_values(c: ColumnOrName, mapping: Mapping[str, object], default: object = None) -> Column:
    """Recode values through ``mapping``; unmapped (or NULL) values get ``default``."""
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, col(c)), F.lit(default))


def enrich(fact: DataFrame, master: DataFrame, on: str | Sequence[str], columns: Sequence[str],
           fallback: Mapping[str, str] | None = None, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left lookup of master attributes; ``fallback`` maps a column to the fact column used when absent."""
    keys = [on] if isinstance(on, str) else list(on)
    right = broadcast_if_bounded(master.select(*keys, *[F.col(c).alias(f"_m_{c}") for c in columns]),
                                 max_broadcast_rows)
    out = fact.join(right, keys, "left")
    for c in columns:
        value = F.col(f"_m_{c}")
        if fallback and c in fallback:
            value = F.coalesce(value, F.col(fallback[c]))
        out = out.withColumn(c, value).drop(f"_m_{c}")
    return out


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                     keep: str = "first") -> DataFrame:
    """The first (or last) row per key in ``order_by`` order; the window runs per key."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if keep == "last":
        order = [o.desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int,
                      position: str = "position") -> DataFrame:
    """The first ``n`` rows per group with their position (Spark limits each window group early)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def append_rows(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union by column name; columns missing on either side become NULL."""
    return existing.unionByName(new, allowMissingColumns=True)


def key_union(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys found on either side."""
    return left.select(*keys).union(right.select(*keys)).distinct()
