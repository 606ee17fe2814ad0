"""Column-level building blocks used throughout the library.

Two safe-division rules coexist because the metrics were defined that way:

* ``d1(a, b)``: divide by 1 when the divisor is 0 (daily rollup ratios,
  margin rates, efficiency ratios).
* ``d0(a, b)``: ``a / b`` when ``b > 0``, else 0 (scalar return measures).

Spark runs with ANSI mode on, where a division by zero raises, so every
division in the library goes through one of these helpers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def d1(a, b) -> Column:
    """``a / b``, dividing by 1 when ``b`` is 0; NULL stays NULL."""
    b = _c(b)
    return _c(a) / F.when(b == 0, F.lit(1.0)).otherwise(b)


def d0(a, b) -> Column:
    """``a / b`` when ``b > 0``, otherwise 0."""
    a, b = _c(a), _c(b)
    return F.when(b > 0, a / F.when(b > 0, b)).otherwise(F.lit(0.0))


def clip(x, lo=None, hi=None) -> Column:
    """Clamp ``x`` to ``[lo, hi]``; a NULL input stays NULL."""
    x = _c(x)
    out = x
    if lo is not None:
        out = F.greatest(out, _c(lo))
    if hi is not None:
        out = F.least(out, _c(hi))
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def guarded_corr(a, b) -> Column:
    """Pearson correlation over rows where both sides are present.

    NULL when fewer than two such rows exist or either side is constant
    (tested as min = max so rounding noise cannot fake a variance).
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a), F.when(both, b)
    n = F.count(xa)
    defined = (n >= 2) & (F.min(xa) < F.max(xa)) & (F.min(xb) < F.max(xb))
    denom = F.stddev_samp(xa) * F.stddev_samp(xb)
    return F.when(defined & (denom > 0), F.covar_samp(xa, xb) / F.when(denom > 0, denom))


# --------------------------------------------------------------------------
# Exact quantiles in bounded memory
# --------------------------------------------------------------------------

def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact, linearly interpolated quantiles of ``column`` (NULLs skipped).

    Matches ``percentile``/``quantile_cont``; see :func:`quantiles_by_name`.
    """
    values = df.select(F.lit("all").alias("name"), F.col(column).cast("double").alias("v"), F.lit(1).alias("n"))
    return quantiles_by_name(values, probs).get("all", [None for _ in probs])


def quantiles_by_name(values: DataFrame, probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact quantiles for each ``name`` (a few) of values ``v`` that stand ``n`` times each.

    Equal values are counted first and the distinct ones sorted in slices, so no
    task holds a column and a frequent value is one row.  Running counts then
    tell which values stand at the needed ranks; only those reach the driver.
    Names without a value are left out.
    """
    counted = values.where(F.col("v").isNotNull()).groupBy("name", "v").agg(F.sum("n").alias("n"))
    sliced = range_slices(counted, ["name", "v"])
    sizes = sliced.groupBy("name", "_slice").agg(F.sum("n").alias("size"))
    places = {row["name"]: [p * (row["total"] - 1) for p in probs]
              for row in sizes.groupBy("name").agg(F.sum("size").alias("total")).collect()}
    if not places:
        return {}
    # one row per name and slice
    before = sizes.select("name", "_slice", (F.sum("size").over(
        Window.partitionBy("name").orderBy("_slice")) - F.col("size")).alias("before"))
    upto = F.sum("n").over(Window.partitionBy("name", "_slice").orderBy("v"))
    placed = (sliced.withColumn("upto", upto).join(before, ["name", "_slice"])
              .withColumn("upto", F.col("upto") + F.col("before")))
    ranks = F.create_map(*(F.lit(x) for name, ks in places.items() for x in (
        name, sorted({rank for k in ks for rank in (math.floor(k), math.ceil(k))}))))
    held = F.filter(F.element_at(ranks, F.col("name")),
                    lambda rank: (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")))
    at = {(row["name"], row["rank"]): row["v"]
          for row in placed.select("name", "v", F.explode(held).alias("rank")).collect()}

    def value(name: str, k: float) -> float:
        low, high = at[name, math.floor(k)], at[name, math.ceil(k)]
        return low + (k - math.floor(k)) * (high - low)

    return {name: [value(name, k) for k in ks] for name, ks in places.items()}


# --------------------------------------------------------------------------
# Ranks within groups without putting a group in one task
# --------------------------------------------------------------------------

def range_slices(df: DataFrame, keys: Sequence[str], partitions: int | None = None
                 ) -> DataFrame:
    """Add ``_slice``: the range partition of each row on the sort key ``keys``.

    A group whose rows would overflow one task spans several consecutive
    slices.  Range bounds are sampled per evaluation, so the assignment is
    fixed once by a checkpoint before callers read it more than once.
    """
    from spendlens.session import materialize
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys)
                       .withColumn("_slice", F.spark_partition_id()))


def ranks_within(df: DataFrame, group: str, order: Sequence[str], out: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order`` (a total order).

    Equivalent to ``row_number()`` over a window partitioned by ``group``,
    but a group never has to fit one task: rows are range-partitioned on the
    whole sort key (group, order...), so a huge group spans several
    partitions.  Each partition ranks its slice of a group locally, and the
    slice's offset is the number of the group's rows in earlier partitions,
    taken from a table with one row per (group, partition) slice.
    """
    sliced = range_slices(df, [group, *order], partitions)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", group).orderBy(*order)))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    return (local.join(offsets.select(group, "_slice", "_offset"), [group, "_slice"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_slice", "_local", "_offset"))


def ranks_overall(df: DataFrame, order: Sequence[str], out: str = "rank") -> DataFrame:
    """Add ``out`` = 1, 2, ... over the whole table in ``order`` (a total order)."""
    return ranks_within(df.withColumn("_all", F.lit(1)), "_all", order, out).drop("_all")
