"""Revenue credited to channels from whole journeys: Markov chain and Shapley value.

A channel is a (platform, touchpoint_type) pair of exact texts, where NULL is
a value of its own.  Both models take distinct touchpoints and return one row
per channel whose ``attributed_revenue`` sums to all conversion value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import range_slices

CHANNEL_COLUMNS = ("customer_id", "touchpoint_id", "platform", "touchpoint_type", "timestamp",
                   "conversion_timestamp", "conversion_value")
START, CONVERTED, LOST = "start", "converted", "lost"


def _state(kind: str, channel: Column | None = None) -> Column:
    """A state of the chain: an end point, or ``touch`` with its channel."""
    kind = F.lit(kind)
    if channel is None:
        none = F.lit(None).cast("string")
        return F.struct(kind.alias("kind"), none.alias("platform"), none.alias("touchpoint_type"))
    return F.struct(kind.alias("kind"), channel["platform"].alias("platform"),
                    channel["touchpoint_type"].alias("touchpoint_type"))


def channel_transitions(tp: DataFrame) -> DataFrame:
    """``source, target, moves, probability`` between the states of all journeys.

    A journey runs from ``start`` over its channels in (timestamp, id) order to
    ``converted``, or to ``lost`` if none of its rows has a conversion time.
    Journeys are cut into range slices, so a very long one spans many tasks;
    only the first and last touch of each slice meet again.
    """
    order = F.struct("timestamp", "touchpoint_id")
    touch = F.struct("platform", "touchpoint_type")
    sliced = range_slices(
        tp.select("customer_id", "timestamp", "touchpoint_id", touch.alias("channel"),
                  F.col("conversion_timestamp").isNotNull().alias("converts")),
        ["customer_id", "timestamp", "touchpoint_id"])
    following = F.lead("channel").over(
        Window.partitionBy("_slice", "customer_id").orderBy("timestamp", "touchpoint_id"))
    within = (sliced.select("channel", following.alias("next")).where("next is not null")
              .select(_state("touch", F.col("channel")).alias("source"),
                      _state("touch", F.col("next")).alias("target")))

    pieces = sliced.groupBy("customer_id", "_slice").agg(
        F.min_by("channel", order).alias("first"), F.max_by("channel", order).alias("last"),
        F.bool_or("converts").alias("converts"))
    journey = Window.partitionBy("customer_id")
    in_order = journey.orderBy("_slice")
    joined = pieces.select(
        "first", "last", F.lag("_slice").over(in_order).isNull().alias("opens"),
        F.lead("first").over(in_order).alias("next"), F.bool_or("converts").over(journey).alias("converts"))
    end = F.when(F.col("converts"), _state(CONVERTED)).otherwise(_state(LOST))
    leaves = joined.select(
        _state("touch", F.col("last")).alias("source"),
        F.when(F.col("next").isNull(), end).otherwise(_state("touch", F.col("next"))).alias("target"))
    enters = joined.where("opens").select(_state(START).alias("source"),
                                          _state("touch", F.col("first")).alias("target"))
    moves = (within.unionAll(leaves).unionAll(enters).groupBy("source", "target")
             .agg(F.count(F.lit(1)).alias("moves")))
    return moves.withColumn(
        "probability", F.col("moves") / F.sum("moves").over(Window.partitionBy("source")))


def removal_effects(transitions: list[Row]) -> list[tuple[str | None, str | None, int, float]]:
    """Platform, touch type, touches and removal effect of each channel.

    The conversions lost with a channel are those of journeys that reach it:
    the chance of ever visiting it, times the chance to convert from there.
    Both follow from the expected visits between states.
    """
    states = {source: k for k, source in enumerate(dict.fromkeys(t["source"] for t in transitions))}
    n = len(states)
    inner, converts = np.zeros((n, n)), np.zeros(n)
    touches = np.zeros(n, np.int64)
    for source, target, moves, chance in transitions:
        k = states[source]
        touches[k] += moves
        if target["kind"] == CONVERTED:
            converts[k] = chance
        elif target["kind"] != LOST:
            inner[k, states[target]] = chance
    visits = np.linalg.inv(np.eye(n) - inner)
    reach = visits @ converts
    start = next((k for state, k in states.items() if state["kind"] == START), None)
    effects = []
    for (kind, platform, touch), k in states.items():
        if kind != START:
            lost = visits[start, k] / visits[k, k] * reach[k] / reach[start] if reach[start] > 0 else 0.0
            effects.append((platform, touch, int(touches[k]), float(lost)))
    return effects


def markov_attribution(tp: DataFrame, transitions: DataFrame) -> DataFrame:
    """Revenue shared by removal effect, from the stored ``transitions`` of ``tp``.

    Only the transition table reaches the driver; it has a row per pair of
    channels at most, however many journeys there are.
    """
    value = tp.agg(F.sum("conversion_value")).first()[0] or 0.0
    effects = removal_effects(transitions.select("source", "target", "moves", "probability").collect())
    total = sum(effect for *_, effect in effects)
    per_effect = value / total if total > 0 else 0.0
    return tp.sparkSession.createDataFrame(
        [(*channel, effect, effect * per_effect) for *channel, effect in effects],
        "platform string, touchpoint_type string, touches long, removal_effect double, attributed_revenue double")


def shapley_attribution(tp: DataFrame) -> DataFrame:
    """Revenue by Shapley value, where a set of channels earns the journeys it covers alone.

    Such a game is a sum of one game per journey, in which all of the journey's
    channels are needed and therefore share its value equally.  So no coalition
    has to be formed, and a journey is one row with its few distinct channels.
    """
    journeys = tp.groupBy("customer_id").agg(
        F.collect_set(F.struct("platform", "touchpoint_type")).alias("channels"),
        F.sum("conversion_value").alias("value"))
    return (journeys.select(F.explode("channels").alias("channel"),
                            (F.col("value") / F.size("channels")).alias("share"))
            .groupBy("channel.platform", "channel.touchpoint_type")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("share").alias("attributed_revenue")))


def keyword_attribution(attributed: DataFrame, keyword_reports: DataFrame) -> DataFrame:
    """Attributed revenue of each keyword beside what was spent on it.

    ``attributed`` has a row per touchpoint with its ``keyword_id``; touches
    without a keyword are one row with a NULL id.  A keyword that only one of
    the tables has gets 0 for the other.
    """
    credited = attributed.groupBy("keyword_id").agg(
        F.count(F.lit(1)).alias("touches"), F.sum("attributed_revenue").alias("attributed_revenue"))
    reported = keyword_reports.dropDuplicates().groupBy("keyword_id").agg(
        F.sum("spend").alias("spend"), F.sum("sales").alias("reported_sales"))
    spend = F.col("spend")
    return (credited.join(reported, "keyword_id", "full_outer")
            .fillna(0, ["touches", "attributed_revenue", "spend", "reported_sales"])
            .withColumn("attributed_roas", F.when(spend != 0, F.col("attributed_revenue") / F.when(spend != 0, spend))))
