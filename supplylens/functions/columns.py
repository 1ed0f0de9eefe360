"""Column builders shared by the jobs.

All of them are plain Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text: how categories such as department or cost type compare."""
    return F.lower(F.trim(col(c)))


def year_month(c: ColumnOrName) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def ratio(num: ColumnOrName, den: ColumnOrName, scale: int | None = 6) -> Column:
    """num / den as a double, rounded to ``scale`` places; NULL on a zero or NULL denominator."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    q = F.when(d != 0, n / d)
    return F.round(q, scale) if scale is not None else q


def pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den x 100 as an unrounded double; NULL on a zero denominator."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d * 100.0)


def trunc_yen(c: ColumnOrName, dtype: str = "decimal(18,2)") -> Column:
    """Truncate a money amount toward zero to whole yen (casting to an integer truncates)."""
    return col(c).cast("bigint").cast(dtype)


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(col(c), F.lit(0))


def classify_by_prefix(c: ColumnOrName, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Category of the first rule whose prefix the id starts with (case-sensitive)."""
    value = col(c)
    expr = None
    for prefix, label in rules:
        cond = value.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def drop_id_segment(c: ColumnOrName, position: int = 4, parts: int = 5, sep: str = "-") -> Column:
    """Remove the ``position``-th segment (1-based) of ids with exactly ``parts`` segments."""
    value = col(c)
    segs = F.split(value, sep, -1)
    kept = F.concat(F.slice(segs, 1, position - 1), F.slice(segs, position + 1, parts))
    return F.when(F.size(segs) == parts, F.array_join(kept, sep)).otherwise(value)


def condition_id(product: ColumnOrName, customer: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """``PC-`` + first 8 upper-case hex digits of MD5(product-customer-valid_from).

    Only 32 bits: a check value, never a join key.
    """
    key = F.concat_ws("-", col(product), F.coalesce(col(customer), F.lit("")),
                      F.date_format(col(valid_from), "yyyy-MM-dd"))
    return F.concat(F.lit("PC-"), F.upper(F.substring(F.md5(key), 1, 8)))


def delivery_status(arrival: ColumnOrName, promised: ColumnOrName) -> Column:
    """No arrival -> in_transit; later than promised -> delayed; otherwise delivered."""
    a, p = col(arrival), col(promised)
    return (F.when(a.isNull(), F.lit("in_transit"))
            .when(p.isNotNull() & (a > p), F.lit("delayed"))
            .otherwise(F.lit("delivered")))


# Spellings of a vehicle's market in the product master: code or Japanese label.
DOMESTIC_MARKET_LABELS = ("domestic", "国内")
EXPORT_MARKET_LABELS = ("export", "海外")


def vehicle_market(c: ColumnOrName) -> Column:
    """'domestic' or 'overseas' from a product's import/export group; NULL otherwise."""
    v = norm_text(c)
    return (F.when(v.isin(*DOMESTIC_MARKET_LABELS), F.lit("domestic"))
            .when(v.isin(*EXPORT_MARKET_LABELS), F.lit("overseas")))


def dealer_region(c: ColumnOrName) -> Column:
    """A dealer's region, trimmed and lower-cased."""
    return norm_text(c)


def is_blank(c: ColumnOrName) -> Column:
    """NULL or empty after trimming white space of any script, such as the full-width space."""
    v = col(c)
    return v.isNull() | v.rlike(r"^[\s\p{Z}]*$")
