"""Customer journeys: credit within a window before each conversion, and shared runs of touches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import ranks_within
from spendlens.session import materialize

WINDOW_DAYS = 30
#: Touches and conversions of a customer meet in spans of so many days.
SPAN_DAYS = 5
DECAY = 0.1
#: Journeys of up to so many touches are compared as a whole.
LONG_JOURNEY = 1000


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, in no time zone."""
    def time_of_day(t: Column) -> Column:
        return t - F.to_date(t).cast("timestamp_ntz")

    return F.datediff(end, start) - (time_of_day(end) < time_of_day(start)).cast("int")


def conversion_credit(touchpoints: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """A row for each conversion and touch in the window before it, with its share of the value.

    Shares fall with the days before the conversion and add up to 1, so a
    conversion's credit is its value.  A conversion without touches in the
    window credits its own row.  Rows meet by customer and span of days, so a
    customer with very many touches is spread over many tasks, and touches far
    from a conversion are never compared with it.
    """
    def span(day: Column) -> Column:
        return F.floor(F.unix_date(day) / SPAN_DAYS)

    # Copies of a touch share its customer and span, so one exchange serves both their removal and the join.
    placed = (touchpoints.select("touchpoint_id", "customer_id", "platform", "campaign_id", "timestamp",
                                 span(F.to_date("timestamp")).alias("span"))
              .repartition("customer_id", "span").dropDuplicates(["customer_id", "span", "touchpoint_id"]))
    touches = touchpoints.where(F.col("conversion_timestamp").isNotNull()).select(
        "touchpoint_id", "customer_id", "platform", "campaign_id", "timestamp", "conversion_timestamp",
        F.coalesce("conversion_value", F.lit(0.0)).alias("value")).dropDuplicates(["touchpoint_id"])
    conversions = touches.select(
        F.col("touchpoint_id").alias("conversion_id"), "customer_id", "value",
        F.col("conversion_timestamp").alias("converted"))
    day = F.to_date("converted")
    near = conversions.withColumn("span", F.explode(F.sequence(span(F.date_sub(day, window_days)), span(day))))
    days = whole_days(F.col("timestamp"), F.col("converted"))
    pairs = (near.join(placed, ["customer_id", "span"])
             .where((F.col("timestamp") <= F.col("converted"))
                    & (F.col("timestamp") >= F.col("converted") - F.make_dt_interval(F.lit(window_days))))
             .select("conversion_id", "touchpoint_id", "customer_id", "platform", "campaign_id",
                     days.alias("days_to_conversion"), F.exp(-DECAY * days).alias("weight"), "value"))
    totals = pairs.groupBy("conversion_id").agg(F.sum("weight").alias("total"))
    alone = (touches
             .withColumn("conversion_id", F.col("touchpoint_id")).join(totals, "conversion_id", "left_anti")
             .withColumns({"days_to_conversion": whole_days(F.col("timestamp"), F.col("conversion_timestamp")),
                           "weight": F.lit(1.0), "total": F.lit(1.0)}))
    share = F.col("weight") / F.col("total")
    rows = pairs.join(totals, "conversion_id")
    return rows.unionByName(alone.select(rows.columns)).select(
        "conversion_id", "touchpoint_id", "customer_id", "platform", "campaign_id",
        F.col("days_to_conversion").cast("bigint").alias("days_to_conversion"), share.alias("share"),
        (share * F.col("value")).alias("credit"))


def distinct_journeys(touchpoints: DataFrame, long_journey: int = LONG_JOURNEY) -> DataFrame:
    """The touches of each different journey, numbered by ``at``, and how many ``customers`` made it.

    Most journeys are short and made by many customers, so equal ones become
    one.  A customer with more than ``long_journey`` touches keeps a journey of
    their own, whose touches are rows from the start, so it never has to fit
    one task.  Touches without a customer only leave a row without a touch.
    """
    touches = touchpoints.select(
        "customer_id", "touchpoint_id", "timestamp", F.coalesce("touchpoint_type", F.lit("unknown")).alias("kind"),
        F.col("conversion_timestamp").isNotNull().alias("converts"))
    order = ["timestamp", "touchpoint_id"]
    known = F.col("customer_id").isNotNull()
    # At most one row per long_journey touches, so small enough to send to every task.
    busy = F.broadcast(materialize(
        touches.groupBy("customer_id").agg(F.count(F.lit(1)).alias("touches"), F.bool_or("converts").alias("converted"))
        .where(known & (F.col("touches") > long_journey))
        .select("customer_id", "converted", (-1 - F.monotonically_increasing_id()).alias("journey"))))
    short = (touches.join(busy, "customer_id", "left_anti").groupBy("customer_id")
             .agg(F.sort_array(F.collect_set(F.when(known, F.struct(*order, "kind")))).alias("touches"),
                  F.bool_or("converts").alias("converted"))
             .groupBy(F.col("touches.kind").alias("kinds"), "converted").agg(F.count(F.lit(1)).alias("customers"))
             .withColumn("journey", F.monotonically_increasing_id())
             .select("journey", "converted", "customers", F.posexplode_outer("kinds").alias("at", "kind")))
    long = ranks_within(touches.join(busy, "customer_id").dropDuplicates(["touchpoint_id"])
                        .select("journey", "converted", *order, "kind"), "journey", order, "at")
    return materialize(short.unionByName(long.select("journey", "converted", F.lit(1).alias("customers"), "at", "kind")))


def frequent_subpaths(touchpoints: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Runs of neighbouring touch types that at least a share of all customers have.

    A run can only be frequent if the two runs it has without its last and its
    first touch are.  So runs grow by one touch a round, and only where two
    frequent ones overlap; rounds end when none is left.
    """
    journeys = distinct_journeys(touchpoints)
    made = F.sum("customers").alias("customers")
    bought = F.sum(F.when(F.col("converted"), F.col("customers")).otherwise(0)).alias("converted")
    total, converted = journeys.dropDuplicates(["journey"]).agg(made, bought).first()
    runs = journeys.where(F.col("kind").isNotNull()).withColumn("path", F.array("kind")).drop("kind")
    found: list[DataFrame] = []
    while True:
        after = runs.select("journey", (F.col("at") - 1).alias("at"), F.element_at("path", -1).alias("next"))
        longer = materialize(runs.join(after, ["journey", "at"]).select(
            "journey", "at", "converted", "customers", F.concat("path", F.array("next")).alias("path")))
        shared = materialize(
            longer.select("path", "journey", "converted", "customers").distinct().groupBy("path").agg(made, bought)
            .where((F.col("customers") >= 2) & (F.col("customers") >= F.lit(least_share * (total or 0)))))
        found.append(shared)
        if shared.isEmpty():
            break
        runs = longer.join(shared.select("path"), "path", "left_semi")
    rate = F.col("converted") / F.col("customers")
    return reduce(DataFrame.unionByName, found).select(
        "path", "customers", "converted", rate.alias("conversion_rate"),
        (rate / F.lit(converted / total) if converted else F.lit(None).cast("double")).alias("lift"))
