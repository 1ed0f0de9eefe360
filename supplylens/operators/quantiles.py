"""Exact quantiles with linear interpolation, computed by a distributed sort.

The exact ``percentile`` aggregate keeps a value-count map per group in one task,
which grows with the number of distinct values. Here rows are first counted per
distinct (group, value), with map-side combining, and the distinct values are sorted
with range partitioning; each value gets the count of rows before it in its group
(``cumulative_before``), so no task holds a whole group. Each quantile then needs
just the two order statistics around position p x (n - 1), found by a range match
against a small table of wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators.lines import broadcast_if_bounded
from supplylens.operators.windows import cumulative_before


def exact_quantiles(df: DataFrame, group_cols: str | Sequence[str], value_col: str,
                    probs: Sequence[float], max_groups: int | None = None, weight: str | None = None) -> DataFrame:
    """Per group: ``q0``, ``q1``, ... for ``probs``, interpolated at p x (n - 1) (NULL values skipped).

    ``max_groups`` states an upper bound on the number of groups when the caller
    knows one (e.g. the number of columns summarised); the small position tables
    are then broadcast without a counting job. ``weight`` is a column that says for how
    many equal values a row stands.

    Groups may have NULL keys; they are matched through a non-null text key.
    """
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    key = F.to_json(F.struct(*[F.col(c) for c in groups]))
    stands_for = F.col(weight) if weight else F.lit(1)
    values = (df.select(*groups, key.alias("_g"), F.col(value_col).cast("double").alias("_v"), stands_for.alias("_w"))
              .filter(F.col("_v").isNotNull()))
    # The group columns depend on _g alone, so carrying them adds no rows.
    counted = values.groupBy(*groups, "_g", "_v").agg(F.sum("_w").alias("_w"))
    ranked = cumulative_before(counted, ["_v"], ["_g"], "_w", name="_before", max_groups=max_groups)
    # Group sizes come from the small, already materialised value counts, not another pass over the rows.
    sizes = ranked.groupBy("_g").agg(F.sum("_w").alias("_n"), *[F.first(c).alias(c) for c in groups])
    wanted = sizes.select("_g", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
    wanted = wanted.withColumn("_h", F.col("_p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.floor("_h").cast("bigint"), "_hi": F.ceil("_h").cast("bigint")})
    needed = wanted.select("_g", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos")).distinct()
    if max_groups is not None and max_groups * 2 * len(probs) <= 1_000_000:
        needed = F.broadcast(needed)  # at most groups x 2 x probs rows
    else:
        needed = broadcast_if_bounded(needed, 1_000_000)
    hit = (F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_w"))
    picked = ranked.join(needed, "_g").filter(hit).select("_g", "_pos", "_v")
    lo = picked.select("_g", F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select("_g", F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    q = (wanted.join(lo, ["_g", "_lo"]).join(hi, ["_g", "_hi"])
         .withColumn("_q", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    wide = (q.groupBy("_g").pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
            .select("_g", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]))
    return sizes.join(wide, "_g").select(*groups, *[f"q{i}" for i in range(len(probs))])
