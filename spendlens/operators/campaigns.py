"""Campaign tables: daily rollup, trailing windows, period filter, cost join.

The daily rollup turns ad-group report lines into one row per
(campaign_id, platform, date).  Trailing metrics are row windows within a
campaign ordered by (date, platform); the daily table is small per campaign
(days x platforms), so a campaign-partitioned window is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import d1
from spendlens.sources.tables import clean

DAILY_KEY = ("campaign_id", "platform", "date")
COUNT_COLUMNS = ("impressions", "clicks", "orders")
MONEY_COLUMNS = ("spend", "sales")
ROLLING_WINDOWS = (7, 14, 30, 90)

DAILY_COLUMNS = ("campaign_id", "platform", "date", "impressions", "clicks", "spend",
                 "sales", "orders", "cpc", "ctr", "conversion_rate", "acos", "roas")


def campaign_window() -> Window:
    """Rows of one campaign in (date, platform) order."""
    return Window.partitionBy("campaign_id").orderBy("date", "platform")


def with_rate_columns(df: DataFrame) -> DataFrame:
    """cpc, ctr, conversion_rate, acos and roas as fractions, 1 on a zero divisor."""
    return df.withColumns({
        "cpc": d1(F.col("spend"), F.col("clicks")),
        "ctr": d1(F.col("clicks"), F.col("impressions")),
        "conversion_rate": d1(F.col("orders"), F.col("clicks")),
        "acos": d1(F.col("spend"), F.col("sales")),
        "roas": d1(F.col("sales"), F.col("spend")),
    })


def daily_rollup(lines: DataFrame, cleaned: bool = False,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum report lines to one row per (campaign_id, platform, date).

    Lines are cleaned first (repeated lines once, NULL numbers 0) unless
    ``cleaned``.  Platform text is kept exactly as stored.  Restated lines
    (same ad group and date, later ingestion) are both summed.
    """
    src = lines if cleaned else clean(lines)
    keys = list(DAILY_KEY) + list(extra_keys)
    daily = src.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks")],
        *[F.sum(c).cast("double").alias(c) for c in MONEY_COLUMNS],
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return with_rate_columns(daily).select(*keys, *DAILY_COLUMNS[3:])


def rolling_metrics(daily: DataFrame, windows=ROLLING_WINDOWS) -> DataFrame:
    """Trailing spend and sales sums over the current and w-1 earlier rows.

    roas and acos over a window are ratios of those sums (1 on a zero
    divisor).  All window columns share one partitioning and ordering, so
    Spark evaluates them in a single Window operator.
    """
    w = campaign_window()
    cols: dict[str, Column] = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"spend_rolling_{n}d"] = F.sum("spend").over(frame)
        cols[f"sales_rolling_{n}d"] = F.sum("sales").over(frame)
    out = daily.withColumns(cols)
    ratios: dict[str, Column] = {}
    for n in windows:
        s, r = F.col(f"spend_rolling_{n}d"), F.col(f"sales_rolling_{n}d")
        ratios[f"roas_rolling_{n}d"] = d1(r, s)
        ratios[f"acos_rolling_{n}d"] = d1(s, r)
    out = out.withColumns(ratios)
    ordered = list(daily.columns)
    for n in windows:
        ordered += [f"spend_rolling_{n}d", f"sales_rolling_{n}d",
                    f"roas_rolling_{n}d", f"acos_rolling_{n}d"]
    return out.select(*ordered)


def period_filter(df: DataFrame, start: str | dt.date | None = None,
                  end: str | dt.date | None = None, platform: str | None = None,
                  column: str = "date") -> DataFrame:
    """Keep rows whose date (or the date of a timestamp) lies in [start, end]."""
    c = F.col(column)
    day = c if dict(df.dtypes).get(column) == "date" else F.to_date(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    if platform is not None:
        cond = cond & (F.col("platform") == F.lit(platform))
    return df.where(cond)


COST_MEAN_COLUMNS = ("cost_of_goods_sold", "platform_fees", "fulfillment_fees",
                     "carrying_cost_rate")


def daily_cost_means(costs: DataFrame, columns=COST_MEAN_COLUMNS) -> DataFrame:
    """Mean of each cost column over all (cleaned) cost rows of a date."""
    return costs.groupBy("date").agg(*[F.avg(c).alias(c) for c in columns])


def unified_dataset(daily: DataFrame, costs_clean: DataFrame) -> DataFrame:
    """Daily campaign rows left-joined on date to that day's mean product costs.

    The cost side is first reduced to one row per date (a few hundred rows a
    year), so the join never multiplies campaign rows.
    """
    means = daily_cost_means(costs_clean)
    return daily.join(means, "date", "left").select(*DAILY_COLUMNS, *COST_MEAN_COLUMNS)


def derive_missing(df: DataFrame) -> DataFrame:
    """Estimate the metrics a spend-only campaign export lacks.

    Fixed estimates: clicks = spend/2, impressions = 20*clicks,
    orders = 0.1*clicks, sales = 3*spend, then roas and acos by the
    divide-by-1 rule.  A column that is present is never overwritten.
    """
    have = set(df.columns)
    out = df
    if "clicks" not in have:
        out = out.withColumn("clicks", F.col("spend") / F.lit(2.0))
    if "impressions" not in have:
        out = out.withColumn("impressions", F.lit(20.0) * F.col("clicks"))
    if "orders" not in have:
        out = out.withColumn("orders", F.lit(0.1) * F.col("clicks"))
    if "sales" not in have:
        out = out.withColumn("sales", F.lit(3.0) * F.col("spend"))
    if "roas" not in have:
        out = out.withColumn("roas", d1(F.col("sales"), F.col("spend")))
    if "acos" not in have:
        out = out.withColumn("acos", d1(F.col("spend"), F.col("sales")))
    return out


def campaign_portfolios(lines: DataFrame) -> DataFrame:
    """A campaign's portfolio: the smallest non-null portfolio_id on its lines."""
    return (lines.where(F.col("portfolio_id").isNotNull())
            .groupBy("campaign_id").agg(F.min("portfolio_id").alias("portfolio_id")))
