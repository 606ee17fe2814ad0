"""Expected purchases of each customer, learned from how customers come back.

The model is a renewal process.  After each purchase there is a chance for every
following day that the next one comes, and it depends on the days since and on
how often the customer has bought.  These chances are counts: of the customers
who had waited so long, how many bought on that day.  Customers who have not
come back yet count for as long as they have waited.  Counts are grouped by
Spark; what reaches the driver has a row per day, not per customer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import ranks_within
from spendlens.operators.journeys import whole_days
from spendlens.session import materialize

YEAR = 365
#: Customers with so many purchases or more are one class.
CLASSES = 3
#: Chances are means over spans of days in which so many purchases were made, if there are.
LEAST_EVENTS = 30


def daily_chances(waits: np.ndarray, days: int) -> np.ndarray:
    """The chance of the next purchase on each day since the last, for each class.

    ``waits`` has rows of class, days waited (from 1), whether a purchase ended
    the wait, and how many customers waited so.  Days are taken together, from
    the first on, until enough purchases are among them.  The days after the last
    such span are one more, whose chance also holds for all later days.
    """
    chances = np.zeros((CLASSES, days + 1))
    for k in range(CLASSES):
        mine = waits[waits[:, 0] == k]
        longest = int(mine[:, 1].max(initial=0))
        bought, waited = np.zeros(longest + 1), np.zeros(longest + 1)
        np.add.at(bought, mine[:, 1], mine[:, 2] * mine[:, 3])
        np.add.at(waited, mine[:, 1], mine[:, 3])
        at_risk = np.cumsum(waited[::-1])[::-1]
        edges, total = [1], 0
        for day in range(1, longest + 1):
            total += bought[day]
            if total >= LEAST_EVENTS:
                edges.append(day + 1)
                total = 0
        edges = sorted({*edges, longest + 1})
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if at_risk[a:b].sum() > 0:
                chances[k, a:b] = bought[a:b].sum() / at_risk[a:b].sum()
        chances[k, longest + 1:] = chances[k, min(longest, days)]
    return chances


def expected_purchases(chances: np.ndarray, horizon: int) -> np.ndarray:
    """Purchases expected in the next ``horizon`` days, by class and whole days since the last."""
    days = chances.shape[1] - 1
    ahead = np.zeros((CLASSES, days + 1))
    following = np.minimum(np.arange(CLASSES) + 1, CLASSES - 1)
    tomorrow = np.minimum(np.arange(days + 1) + 1, days)
    for _ in range(horizon):
        # either the next purchase comes tomorrow and a new wait begins, or this one goes on
        chance = chances[:, tomorrow]
        ahead = chance * (1 + ahead[following, :1]) + (1 - chance) * ahead[:, tomorrow]
    return ahead


def purchases_of(touchpoints: DataFrame) -> DataFrame:
    """``customer_id, touchpoint_id, at, value``: each purchase once."""
    return touchpoints.where(F.col("conversion_timestamp").isNotNull()).select(
        "customer_id", "touchpoint_id", F.col("conversion_timestamp").alias("at"),
        F.coalesce("conversion_value", F.lit(0.0)).alias("value")).dropDuplicates(["touchpoint_id"])


def _class(purchases: Column) -> Column:
    return F.least(purchases, F.lit(CLASSES)) - 1


def repeat_purchase_value(purchases: DataFrame, horizon: int = YEAR) -> DataFrame:
    """What each customer is expected to buy in the ``horizon`` days after the last purchase of all.

    Customers with equal counts and dates get equal expectations.
    """
    end = purchases.agg(F.max("at")).first()[0]
    ranked = materialize(ranks_within(purchases, "customer_id", ["at", "touchpoint_id"], "nth"))
    customers = ranked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("at").alias("first_purchase"), F.max("at").alias("last_purchase"),
        F.avg("value").alias("mean_value"))
    since = whole_days(F.col("last_purchase"), F.lit(end).cast("timestamp_ntz"))
    customers = customers.withColumns({"class": _class(F.col("purchases")), "since": since})
    nxt = ranked.select("customer_id", (F.col("nth") - 1).alias("nth"), F.col("at").alias("next"))
    gaps = ranked.join(nxt, ["customer_id", "nth"]).select(
        _class(F.col("nth")).alias("class"), (whole_days(F.col("at"), F.col("next")) + 1).alias("days"), F.lit(1).alias("bought"))
    waiting = customers.where("since > 0").select("class", F.col("since").alias("days"), F.lit(0).alias("bought"))
    waits = gaps.unionByName(waiting).groupBy("class", "days", "bought").count().collect()
    waits = np.array(waits, np.int64).reshape(-1, 4)
    longest = int(waits[:, 1].max(initial=0)) + 1
    ahead = expected_purchases(daily_chances(waits, longest), horizon)
    lookup = purchases.sparkSession.createDataFrame(
        [(k, day, float(ahead[k, day])) for k in range(CLASSES) for day in range(longest + 1)],
        "class int, since int, expected_purchases double")
    return customers.join(lookup, ["class", "since"]).select(
        "customer_id", "purchases", "first_purchase", "last_purchase", "mean_value", "expected_purchases",
        (F.col("expected_purchases") * F.col("mean_value")).alias("expected_revenue"))
