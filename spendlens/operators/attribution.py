"""Multi-touch attribution of conversion value to touchpoints.

A journey is every distinct touchpoint of one customer_id, ordered by
(timestamp, touchpoint_id).  Four weights are computed per touchpoint:

* time decay: ``exp(-0.1 * days_to_conversion)``, normalized per journey;
* position: 1 for a single touch, else 0.4 to the first and the last touch
  and 0.2/(n-2) to each other one (two touches therefore sum to 0.8, which
  the ensemble renormalizes);
* equal share ("shapley_value"): 1/n.  No coalitions are evaluated;
* touch type ("markov_weight"): a fixed weight per touch type, normalized
  per journey.  No transition chain is fitted.

They are blended into ``ensemble_weight`` and credited with revenue.

Two bases exist.  ``row`` credits each row's own conversion_value and
measures days from the row's own conversion_timestamp.  ``journey`` first
gives every row the journey's summed conversion_value and latest
conversion_timestamp, so a journey's credited revenue sums to its value.

Scale design: per-journey totals (count, decay sum, first/last touch keys,
...) are grouped aggregates, which Spark pre-aggregates map-side, and are
joined back on customer_id.  A customer with a huge journey is then one row
on the small side of a shuffled join, which adaptive execution splits when
skewed, instead of one window task holding the whole journey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import quantiles_by_name, ranks_within


DECAY_RATE = 0.1
# Weight of each touch type (exact, case-sensitive text); others and NULL get 0.25.
TOUCH_TYPE_WEIGHTS = {"click": 0.5, "view": 0.3, "impression": 0.2}
OTHER_TOUCH_WEIGHT = 0.25
# Blend of decay, position, equal-share and touch-type weights.
ENSEMBLE_WEIGHTS = {"decay": 0.3, "position": 0.2, "shapley": 0.3, "markov": 0.2}

MICROS_PER_DAY = 86_400_000_000


#: The columns that attribution reads of the touchpoints table.
JOURNEY_COLUMNS = ("customer_id", "touchpoint_id", "platform", "touchpoint_type", "timestamp",
                   "campaign_id", "conversion_timestamp", "conversion_value")


def distinct_touchpoints(touchpoints: DataFrame, columns: tuple[str, ...] = JOURNEY_COLUMNS
                         ) -> DataFrame:
    """The needed ``columns`` of each touchpoint once.

    Rows with equal touchpoint_id are copies, so only the id is compared and
    the other columns of the table are never read.
    """
    return touchpoints.select(*columns).dropDuplicates(["touchpoint_id"])


def valued_touchpoints(touchpoints: DataFrame, columns: tuple[str, ...] = JOURNEY_COLUMNS
                       ) -> DataFrame:
    """Each touchpoint once with NULL conversion_value 0; other NULLs keep their meaning."""
    return (distinct_touchpoints(touchpoints, columns)
            .withColumn("conversion_value", F.coalesce(F.col("conversion_value"), F.lit(0.0))))


def days_between(later: Column, earlier: Column) -> Column:
    """abs(floor((later - earlier) / 1 day)) as bigint; 0 when ``later`` is NULL."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    days = F.floor(micros / F.lit(float(MICROS_PER_DAY)))
    return F.coalesce(F.abs(days), F.lit(0)).cast("bigint")


def touch_type_weight(col: Column | str = "touchpoint_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == "click", TOUCH_TYPE_WEIGHTS["click"])
    for name in ("view", "impression"):
        expr = expr.when(c == name, TOUCH_TYPE_WEIGHTS[name])
    return expr.otherwise(OTHER_TOUCH_WEIGHT).cast("double")


def to_journey_basis(tp: DataFrame) -> DataFrame:
    """Give each row its journey's summed value and latest conversion time."""
    totals = tp.groupBy("customer_id").agg(
        F.max("conversion_timestamp").alias("_journey_conversion"),
        F.sum("conversion_value").alias("_journey_value"))
    return (tp.join(totals, "customer_id")
            .withColumn("conversion_timestamp", F.col("_journey_conversion"))
            .withColumn("conversion_value", F.col("_journey_value"))
            .drop("_journey_conversion", "_journey_value"))


def attribution_weights(tp: DataFrame, basis: str = "row",
                        journey_features: bool = False,
                        customer_mean_value: bool = False) -> DataFrame:
    """Add days, the four model weights and the ensemble to distinct touchpoints.

    ``tp`` must already hold distinct rows with conversion_value filled
    (see :func:`valued_touchpoints`).  Adds: days_to_conversion,
    time_decay_weight, normalized_weight, total_touchpoints, position_weight,
    shapley_value, markov_weight, markov_weight_normalized, ensemble_weight,
    ensemble_weight_normalized and attributed_revenue (value x normalized
    ensemble weight).  With ``journey_features`` also is_first_touch,
    is_last_touch, is_middle_touch, total_weighted_touches,
    journey_duration_days and order_value; with ``customer_mean_value`` the
    journey's mean conversion_value.
    """
    if basis not in ("row", "journey"):
        raise ValueError("basis must be 'row' or 'journey'")
    if basis == "journey":
        tp = to_journey_basis(tp)
    key = F.struct("timestamp", "touchpoint_id")
    rows = tp.withColumns({
        "days_to_conversion": days_between(F.col("conversion_timestamp"), F.col("timestamp")),
        "markov_weight": touch_type_weight("touchpoint_type"),
    }).withColumn("time_decay_weight", F.exp(F.lit(-DECAY_RATE) * F.col("days_to_conversion")))

    aggs = [
        F.count(F.lit(1)).cast("int").alias("_n"),
        F.sum("time_decay_weight").alias("_decay_sum"),
        F.sum("markov_weight").alias("_markov_sum"),
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
    ]
    if journey_features:
        aggs += [
            F.max("days_to_conversion").alias("journey_duration_days"),
            F.min_by("conversion_value", key).alias("order_value"),
        ]
    if customer_mean_value:
        aggs.append(F.avg("conversion_value").alias("customer_mean_value"))
    totals = rows.groupBy("customer_id").agg(*aggs)
    j = rows.join(totals, "customer_id")

    n = F.col("_n")
    is_first = (F.col("timestamp") == F.col("_first.timestamp")) & (
        F.col("touchpoint_id") == F.col("_first.touchpoint_id"))
    is_last = (F.col("timestamp") == F.col("_last.timestamp")) & (
        F.col("touchpoint_id") == F.col("_last.touchpoint_id"))
    position = (F.when(n == 1, F.lit(1.0))
                .when(is_first | is_last, F.lit(0.4))
                .otherwise(F.lit(0.2) / F.greatest(n - 2, F.lit(1)).cast("double")))
    decay_sum = F.col("_decay_sum")
    normalized = F.when(decay_sum > 0, F.col("time_decay_weight") / F.when(decay_sum > 0, decay_sum)) \
        .otherwise(F.lit(1.0) / n)
    out = j.withColumns({
        "total_touchpoints": n,
        "normalized_weight": normalized,
        "position_weight": position,
        "shapley_value": F.lit(1.0) / n,
        "markov_weight_normalized": F.col("markov_weight") / F.col("_markov_sum"),
        "_is_first": is_first,
        "_is_last": is_last,
    })
    ew = ENSEMBLE_WEIGHTS
    ensemble = (ew["decay"] * F.col("normalized_weight") + ew["position"] * F.col("position_weight")
                + ew["shapley"] * F.col("shapley_value")
                + ew["markov"] * F.col("markov_weight_normalized"))
    # The normalized decay, equal-share and touch-type weights each sum to 1
    # per journey; position weights sum to 1 except 0.8 for two touches.  The
    # journey sum of the ensemble is therefore known without another pass.
    position_sum = F.when(n == 2, F.lit(0.8)).otherwise(F.lit(1.0))
    ensemble_sum = ew["decay"] + ew["position"] * position_sum + ew["shapley"] + ew["markov"]
    out = out.withColumn("ensemble_weight", ensemble).withColumn(
        "ensemble_weight_normalized", F.col("ensemble_weight") / ensemble_sum)
    out = out.withColumn("attributed_revenue",
                         F.col("conversion_value") * F.col("ensemble_weight_normalized"))
    if journey_features:
        out = out.withColumns({
            "journey_length": n,
            "total_weighted_touches": F.col("_decay_sum"),
            "is_first_touch": F.col("_is_first").cast("int"),
            "is_last_touch": F.col("_is_last").cast("int"),
            "is_middle_touch": (~(F.col("_is_first") | F.col("_is_last"))).cast("int"),
        })
    return out.drop("_n", "_decay_sum", "_markov_sum", "_first", "_last", "_is_first", "_is_last")


def reusable_touchpoints(touchpoints: DataFrame, columns: tuple[str, ...] = JOURNEY_COLUMNS
                         ) -> DataFrame:
    """Distinct touchpoints, checkpointed once.

    The weights read the distinct rows twice (journey totals and the rows
    they are joined back to; the journey basis four times), and Spark does
    not share a subplan between the two sides of a join.  A reliable
    checkpoint computes the deduplication once and cuts the lineage, so a
    lost executor recomputes from the checkpoint, not from the raw table.
    """
    from spendlens.session import materialize
    return materialize(valued_touchpoints(touchpoints, columns))


def ensemble_attribution(touchpoints: DataFrame, basis: str = "row",
                         reuse: bool = True) -> DataFrame:
    """Distinct touchpoints with ensemble weights and attributed revenue."""
    tp = reusable_touchpoints(touchpoints) if reuse else valued_touchpoints(touchpoints)
    return attribution_weights(tp, basis=basis)


def touchpoint_positions(tp: DataFrame) -> DataFrame:
    """touchpoint_position = 1..n within the journey in (timestamp, id) order.

    Ranked with :func:`ranks_within`, so a very long journey is split across
    tasks instead of sorted in one.
    """
    return ranks_within(tp, "customer_id", ["timestamp", "touchpoint_id"],
                        "touchpoint_position")


def positioned_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Distinct touchpoints (checkpointed) with their touchpoint_position.

    Positions only need the journey key and the order columns, so they are
    ranked before any weight is computed; range partitioning samples its
    input with an extra pass, which then reads the checkpoint only.
    """
    return touchpoint_positions(reusable_touchpoints(touchpoints))


def attribution_features(touchpoints: DataFrame) -> DataFrame:
    """Row-basis weights plus journey features for every distinct touchpoint.

    attributed_revenue here is conversion_value x normalized decay weight
    (the decay model's credit), as used to train the attribution model.
    """
    tp = positioned_touchpoints(touchpoints)
    out = attribution_weights(tp, basis="row", journey_features=True)
    return out.withColumn("attributed_revenue",
                          F.col("conversion_value") * F.col("normalized_weight"))


ATTRIBUTION_FEATURE_COLUMNS = (
    "customer_id", "touchpoint_id", "conversion_value", "days_to_conversion",
    "time_decay_weight", "normalized_weight", "touchpoint_position", "total_touchpoints",
    "position_weight", "shapley_value", "markov_weight", "markov_weight_normalized",
    "journey_length", "total_weighted_touches", "journey_duration_days", "order_value",
    "is_first_touch", "is_last_touch", "is_middle_touch", "attributed_revenue")

# Default values for campaign features when no campaign table is given.
CAMPAIGN_FEATURE_DEFAULTS = {
    "campaign_spend": 100.0, "campaign_sales": 300.0, "campaign_roas": 3.0,
    "campaign_acos": 0.33, "campaign_ctr": 5.0, "campaign_conversion_rate": 10.0,
}
CAMPAIGN_MEAN_SOURCES = {
    "campaign_spend": "spend", "campaign_sales": "sales", "campaign_roas": "roas",
    "campaign_acos": "acos", "campaign_ctr": "ctr",
    "campaign_conversion_rate": "conversion_rate",
}


def campaign_means(daily: DataFrame) -> DataFrame:
    """Per campaign_id, the mean of the daily metrics, named campaign_*."""
    return daily.groupBy("campaign_id").agg(
        *[F.avg(src).alias(dst) for dst, src in CAMPAIGN_MEAN_SOURCES.items()])


def matched_medians(touchpoints: DataFrame, means: DataFrame) -> dict[str, float | None]:
    """Per campaign feature, the exact median over touchpoints with a known campaign.

    Every matched touchpoint carries its campaign's value, so the median over
    touchpoints is the median of campaign values weighted by touchpoint counts.
    """
    counts = (touchpoints.where(F.col("campaign_id").isNotNull())
              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")))
    named = F.create_map(*(x for c in CAMPAIGN_MEAN_SOURCES for x in (F.lit(c), F.col(c))))
    values = counts.join(means, "campaign_id").select("n", F.explode(named).alias("name", "v"))
    found = quantiles_by_name(values, [0.5])
    return {c: found[c][0] if c in found else None for c in CAMPAIGN_MEAN_SOURCES}


def campaign_enrichment(weighted: DataFrame, daily: DataFrame | None,
                        touchpoints: DataFrame | None = None) -> DataFrame:
    """Attach campaign means, platform and touch-type flags and interactions.

    ``weighted`` holds row-basis attribution weights; ``touchpoints`` (the
    distinct touchpoints they came from, default ``weighted``) is used to
    count touches per campaign.  Touchpoints with a NULL or unknown campaign
    take, per column, the median over matched touchpoints
    (:func:`matched_medians`).
    """
    feats = list(CAMPAIGN_MEAN_SOURCES)
    if daily is None:
        out = weighted.withColumns({k: F.lit(v) for k, v in CAMPAIGN_FEATURE_DEFAULTS.items()})
    else:
        means = campaign_means(daily)
        joined = weighted.join(means, "campaign_id", "left")
        fills = matched_medians(touchpoints if touchpoints is not None else weighted, means)
        out = joined.withColumns({
            c: F.coalesce(F.col(c), F.lit(fills[c]).cast("double")) for c in feats})
    plat, typ = F.col("platform"), F.col("touchpoint_type")
    return out.withColumns({
        "platform_amazon": F.coalesce(plat == "amazon", F.lit(False)).cast("int"),
        "platform_walmart": F.coalesce(plat == "walmart", F.lit(False)).cast("int"),
        "platform_other": (~F.coalesce(plat.isin("amazon", "walmart"), F.lit(False))).cast("int"),
        "touchpoint_click": F.coalesce(typ == "click", F.lit(False)).cast("int"),
        "touchpoint_view": F.coalesce(typ == "view", F.lit(False)).cast("int"),
        "touchpoint_impression": F.coalesce(typ == "impression", F.lit(False)).cast("int"),
        "spend_x_time_weight": F.col("campaign_spend") * F.col("time_decay_weight"),
        "roas_x_position_weight": F.col("campaign_roas") * F.col("position_weight"),
        "ctr_x_shapley": F.col("campaign_ctr") * F.col("shapley_value"),
    })


ENRICHMENT_COLUMNS = (
    "touchpoint_id", "customer_id", "campaign_id", "campaign_spend", "campaign_sales",
    "campaign_roas", "campaign_acos", "campaign_ctr", "campaign_conversion_rate",
    "platform_amazon", "platform_walmart", "platform_other", "touchpoint_click",
    "touchpoint_view", "touchpoint_impression", "spend_x_time_weight",
    "roas_x_position_weight", "ctr_x_shapley")

