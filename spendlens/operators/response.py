"""How a campaign's sales respond to its spend, with carry-over and diminishing returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARRY_OVERS = np.arange(10) / 10
LEAST_DAYS = 14
FIT = "carry_over double, base double, slope double, r2 double, marginal_roas double"


def fit_response(spend: np.ndarray, sales: np.ndarray) -> tuple[float, ...] | None:
    """Carry-over, base, slope, r2 and marginal ROAS of the best fit to daily values.

    Spend keeps working: each day's pressure is its spend and a share of the
    pressure of the day before.  None if there is too little to fit.
    """
    if len(spend) < LEAST_DAYS or np.ptp(spend) == 0 or np.ptp(sales) == 0:
        return None
    pressure, gap, best = np.zeros((len(CARRY_OVERS), len(spend))), sales - sales.mean(), None
    before = np.zeros(len(CARRY_OVERS))
    for day, value in enumerate(spend):
        before = pressure[:, day] = value + CARRY_OVERS * before
    for carry, held in zip(CARRY_OVERS, pressure, strict=True):
        x = np.log1p(held)
        centred = x - x.mean()
        if (spread := centred @ centred) <= 0:
            continue
        slope = centred @ gap / spread
        missed = ((gap - slope * centred) ** 2).sum()
        if best is None or missed < best[0]:
            best = (missed, carry, sales.mean() - slope * x.mean(), slope, 1 - missed / (gap @ gap),
                    slope / (1 + held.mean()) / (1 - carry))
    return best and tuple(map(float, best[1:]))


def spend_response(lines: DataFrame) -> DataFrame:
    """Per campaign, how sales respond to spend; a campaign's days are one row."""
    daily = lines.dropDuplicates().groupBy("campaign_id", "date").agg(
        F.greatest(F.sum(F.coalesce("spend", F.lit(0.0))), F.lit(0.0)).alias("spend"),
        F.sum(F.coalesce("sales", F.lit(0.0))).alias("sales"))
    series = daily.groupBy("campaign_id").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("bigint").alias("days"),
        F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "spend", "sales"))).alias("series"))

    @F.arrow_udf(f"struct<{FIT}>")
    def fitted(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            day, *values = (column.to_numpy() for column in row.values.flatten())
            spend, sales = np.zeros((2, day[-1] - day[0] + 1))
            spend[day - day[0]], sales[day - day[0]] = values
            fit = fit_response(spend, sales)
            found.append(fit and dict(zip((c.split()[0] for c in FIT.split(", ")), fit, strict=True)))
        return pa.array(found, pa.struct([(c.split()[0], pa.float64()) for c in FIT.split(", ")]))

    return series.select("campaign_id", "days", fitted("series").alias("fit")).select("campaign_id", "days", "fit.*")
