"""Summaries of an attributed touchpoint table for the attribution report."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_quantiles, guarded_corr, range_slices

# The four attribution models compared in the report, and their weight columns.
MODEL_WEIGHT_COLUMNS = {
    "time_decay": "normalized_weight",
    "position": "position_weight",
    "shapley": "shapley_value",
    "markov": "markov_weight_normalized",
}

# Customer lifetime value: repeat rate, orders a year, periods, annual discount.
CLV_REPEAT_RATE = 0.3
CLV_ORDERS_PER_YEAR = 4.0
CLV_PERIODS = 3
ANNUAL_DISCOUNT_RATE = 0.12


def clv_factor(repeat_rate: float = CLV_REPEAT_RATE, orders: float = CLV_ORDERS_PER_YEAR,
               periods: int = CLV_PERIODS, discount: float = ANNUAL_DISCOUNT_RATE) -> float:
    """orders x sum over p = 1..periods of repeat^(p-1) / (1 + discount)^p."""
    return orders * sum(repeat_rate ** (p - 1) / (1.0 + discount) ** p
                        for p in range(1, periods + 1))


def revenue_by_channel(attributed: DataFrame) -> DataFrame:
    """Attributed revenue per touch type and, separately, per platform.

    One grouping-sets aggregate scans the attributed table once.  A NULL
    value forms its own group, told apart from the rolled-up column by
    ``grouping``.
    """
    agg = attributed.groupingSets(
        [["touchpoint_type"], ["platform"]], "touchpoint_type", "platform"
    ).agg(F.sum("attributed_revenue").alias("attributed_revenue"),
          F.grouping("touchpoint_type").alias("_gt"))
    return agg.select(
        F.when(F.col("_gt") == 0, F.lit("touchpoint_type")).otherwise(F.lit("platform"))
        .alias("dimension"),
        F.when(F.col("_gt") == 0, F.col("touchpoint_type")).otherwise(F.col("platform"))
        .alias("value"),
        "attributed_revenue")


WEAK_COLUMNS = ("touchpoint_id", "customer_id", "campaign_id", "touchpoint_type",
                "attributed_revenue")


def weak_touchpoints(attributed: DataFrame, quantile: float = 0.25) -> DataFrame:
    """Touchpoints whose attributed revenue is strictly below the exact quantile."""
    (q,) = exact_quantiles(attributed, "attributed_revenue", [quantile])
    if q is None:
        return attributed.where(F.lit(False)).select(*WEAK_COLUMNS)
    return attributed.where(F.col("attributed_revenue") < F.lit(q)).select(*WEAK_COLUMNS)


def weak_touchpoints_approx(attributed: DataFrame, quantile: float = 0.25,
                            accuracy: int = 10_000) -> DataFrame:
    """As :func:`weak_touchpoints` with a sketch threshold (rank error 1/accuracy).

    ``percentile_approx`` merges fixed-size sketches, so memory stays bounded
    however large the table is.
    """
    row = attributed.agg(
        F.percentile_approx("attributed_revenue", quantile, accuracy).alias("t")).first()
    t = row["t"] if row is not None else None
    if t is None:
        return attributed.where(F.lit(False)).select(*WEAK_COLUMNS)
    return attributed.where(F.col("attributed_revenue") < F.lit(float(t))).select(*WEAK_COLUMNS)


def journey_lengths(distinct_tp: DataFrame) -> DataFrame:
    """Histogram of journey lengths with each length's share of customers.

    The histogram has one row per distinct length, so the share's total is a
    window over a table bounded by the longest journey.
    """
    per_customer = distinct_tp.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("journey_length"))
    hist = per_customer.groupBy("journey_length").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return hist.select("journey_length", "customers",
                       (F.col("customers") / total).alias("share"))


def touchpoint_efficiency(attributed: DataFrame) -> DataFrame:
    """Sum, mean (both rounded half-to-even to 2 places) and count per touch type."""
    return attributed.groupBy("touchpoint_type").agg(
        F.bround(F.sum("attributed_revenue"), 2).alias("total_revenue"),
        F.bround(F.avg("attributed_revenue"), 2).alias("mean_revenue"),
        F.count(F.lit(1)).alias("touchpoints"))


def customer_paths(distinct_tp: DataFrame) -> DataFrame:
    """Each customer's touch types in (timestamp, id) order joined by ' -> '.

    Rows are range-sliced on (customer_id, timestamp, touchpoint_id); each
    slice of a journey is ordered and joined on its own, and a journey's
    pieces are then joined in slice order.  A very long journey is thus
    sorted across many tasks; only its finished text is one value.
    """
    steps = F.struct("timestamp", "touchpoint_id",
                     F.coalesce(F.col("touchpoint_type"), F.lit("unknown")).alias("t"))
    sliced = range_slices(distinct_tp.select("customer_id", "timestamp", "touchpoint_id",
                                             "touchpoint_type"),
                          ["customer_id", "timestamp", "touchpoint_id"])
    pieces = sliced.groupBy("customer_id", "_slice").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(steps)), lambda s: s["t"]),
                     " -> ").alias("piece"))
    ordered = F.array_sort(F.collect_list(F.struct("_slice", "piece")))
    return pieces.groupBy("customer_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["piece"]), " -> ").alias("path"))


def conversion_paths(distinct_tp: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent paths, ties by path, with the distinct-path count.

    The top-k is a distributed ``orderBy().limit()`` (each task keeps its own
    best k); only the k winners reach the final ranking.
    """
    counts = customer_paths(distinct_tp).groupBy("path").agg(
        F.count(F.lit(1)).alias("customers"))
    unique_paths = counts.count()
    best = counts.orderBy(F.col("customers").desc(), F.col("path").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("path").asc()))
    return best.select(rank.cast("int").alias("rank"), "path", "customers",
                       F.lit(unique_paths).cast("bigint").alias("unique_paths"))


def time_to_conversion(attributed_journey: DataFrame) -> DataFrame:
    """Mean, exact median, min and max of days_to_conversion over touchpoints."""
    (median,) = exact_quantiles(attributed_journey, "days_to_conversion", [0.5])
    return attributed_journey.agg(
        F.avg("days_to_conversion").cast("double").alias("mean_days"),
        F.lit(median).cast("double").alias("median_days"),
        F.min("days_to_conversion").cast("bigint").alias("min_days"),
        F.max("days_to_conversion").cast("bigint").alias("max_days"))


def model_weight_means(attributed: DataFrame, models: dict[str, str] = MODEL_WEIGHT_COLUMNS
                       ) -> DataFrame:
    """Mean weight of each attribution model, one row per model."""
    wide = attributed.agg(*[F.avg(col).alias(name) for name, col in models.items()])
    return wide.unpivot([], list(models), "model", "mean_weight")


def model_agreement(attributed: DataFrame, models: dict[str, str] = MODEL_WEIGHT_COLUMNS
                    ) -> DataFrame:
    """Mean of the defined pairwise Pearson correlations of the model weights."""
    cols = list(models.values())
    pairs = list(itertools.combinations(cols, 2))
    wide = attributed.agg(*[guarded_corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    defined = F.filter(F.array(*[F.col(f"c{i}") for i in range(len(pairs))]),
                       lambda x: x.isNotNull())
    n = F.size(defined)
    total = F.aggregate(defined, F.lit(0.0), lambda acc, x: acc + x)
    return wide.select(
        F.when(n > 0, total / F.when(n > 0, n)).otherwise(F.lit(0.0)).alias("agreement"),
        n.cast("int").alias("valid_pairs"))


def attribution_interval(attributed: DataFrame) -> DataFrame:
    """Mean, sample deviation and exact 2.5%-97.5% range of attributed revenue."""
    lower, upper = exact_quantiles(attributed, "attributed_revenue", [0.025, 0.975])
    return attributed.agg(
        F.avg("attributed_revenue").alias("mean_revenue"),
        F.stddev_samp("attributed_revenue").alias("sd_revenue"),
        F.lit(lower).cast("double").alias("lower"),
        F.lit(upper).cast("double").alias("upper"))


def customer_clv(weighted: DataFrame) -> DataFrame:
    """Lifetime value per customer and attributed revenue scaled to it.

    ``weighted`` must carry customer_mean_value (row basis).  clv = mean
    conversion value x :func:`clv_factor`; the scaled revenue is NULL when
    the row's conversion_value is 0.
    """
    clv = F.col("customer_mean_value") * F.lit(clv_factor())
    value = F.col("conversion_value")
    return weighted.withColumn("clv", clv).withColumn(
        "clv_adjusted_attribution",
        F.when(value != 0, F.col("attributed_revenue") * F.col("clv") / F.when(value != 0, value)))


def campaign_clv(clv_rows: DataFrame) -> DataFrame:
    """Mean clv and summed scaled revenue per (campaign_id, touch date)."""
    return (clv_rows.where(F.col("campaign_id").isNotNull())
            .withColumn("date", F.to_date("timestamp"))
            .groupBy("campaign_id", "date")
            .agg(F.avg("clv").alias("clv"),
                 F.sum("clv_adjusted_attribution").alias("clv_adjusted_attribution"),
                 F.count(F.lit(1)).alias("touchpoints")))
