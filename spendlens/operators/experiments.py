"""Lift of experiments with intervals from their own daily results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import d0

DRAWS = 10_000
#: Rows of an arm that one task draws from.
SLICE = 4096
ARMS = ("treatment", "control")


def resampled_sums(values: np.ndarray, rows: int | None, seed: str, draws: int) -> np.ndarray:
    """Column sums of rows drawn anew with replacement, for each draw.

    As many rows as ``rows`` are drawn; without it the number varies as that of
    one slice among many does.  The seed is a text.
    """
    rng = np.random.default_rng(np.frombuffer(hashlib.sha256(seed.encode()).digest(), np.uint32))
    sums = np.zeros((draws, values.shape[1]))
    step = max(1, (1 << 21) // len(values))
    for first in range(0, draws, step):
        size = min(step, draws - first)
        times = (rng.multinomial(rows, np.full(len(values), 1 / len(values)), size) if rows
                 else rng.poisson(1.0, (size, len(values))))
        sums[first:first + size] = times @ values
    return sums


def experiment_lift(experiments: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per experiment, the lift of the treatment's ROAS and its central 95% interval.

    The interval is a bootstrap: each arm's rows are drawn anew with
    replacement many times.  Draws are seeded by the experiment and its arm, so
    the same rows give the same interval however they are stored and whatever
    else the table holds.  An arm of any size is drawn in slices by many tasks.
    """
    rows = (experiments.dropDuplicates().where(F.col("arm").isin(*ARMS))
            .withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("revenue", "spend")}))
    arms = rows.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"))
    slices = F.ceil(F.col("rows") / SLICE)
    sliced = (rows.join(arms.select("experiment_id", "arm", "rows"), ["experiment_id", "arm"])
              .withColumn("slice", F.pmod(F.xxhash64("campaign_id", "date", "revenue", "spend"), slices))
              .groupBy("experiment_id", "arm", "rows", "slice")
              .agg(F.array_sort(F.collect_list(F.array("revenue", "spend"))).alias("values")))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of each draw; one slice at a time, so a task never holds the draws of many."""
        for batch in batches:
            for k in range(batch.num_rows):
                experiment, arm, seed, rows, values = (column[k].as_py() for column in batch.columns)
                sums = resampled_sums(np.array(values), rows, seed, draws)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([experiment] * draws, pa.string()), pa.array([arm] * draws, pa.string()),
                     pa.array(np.arange(draws), pa.int32()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                    ["experiment_id", "arm", "draw", "revenue", "spend"])

    seed = F.to_json(F.struct("experiment_id", "arm", "slice"))
    of_draw = sliced.select("experiment_id", "arm", seed.alias("seed"), F.when(slices == 1, F.col("rows")).alias("rows"), "values"
                            ).mapInArrow(drawn, "experiment_id string, arm string, draw int, revenue double, spend double")

    def sides(table: DataFrame, keys: list[str], revenue: str, spend: str, kind: str) -> DataFrame:
        """Both arms of a group side by side, and the lift, NULL where it is undefined."""
        sums = {f"{arm}_{name}": F.sum(F.when(F.col("arm") == arm, F.col(column)).cast(kind)).cast("double")
                for arm in ARMS for name, column in (("revenue", revenue), ("spend", spend))}
        control = d0("control_revenue", "control_spend")
        defined = (F.col("treatment_spend") > 0) & (F.col("control_spend") > 0) & (F.col("control_revenue") > 0)
        lift = F.when(defined, d0("treatment_revenue", "treatment_spend") / F.when(control > 0, control) - 1)
        return table.groupBy(*keys).agg(*(c.alias(n) for n, c in sums.items())).withColumn("lift", lift)

    # Sums of decimals do not depend on the order in which slices arrive.
    intervals = (sides(of_draw, ["experiment_id", "draw"], "revenue", "spend", "decimal(38,9)")
                 .groupBy("experiment_id").agg(F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("band")))
    sizes = arms.groupBy("experiment_id").agg(*(
        F.coalesce(F.sum(F.when(F.col("arm") == arm, F.col("rows"))), F.lit(0)).alias(f"{arm}_rows") for arm in ARMS))
    names = experiments.select("experiment_id").distinct()
    lifts = sides(arms, ["experiment_id"], "revenue", "spend", "double").select("experiment_id", "lift")
    lower, upper = (F.when(F.col("lift").isNotNull(), F.get("band", F.lit(k))) for k in (0, 1))
    return (names.join(sizes, "experiment_id", "left").join(lifts, "experiment_id", "left")
            .join(intervals, "experiment_id", "left").select(
        "experiment_id", *(F.coalesce(f"{arm}_rows", F.lit(0)).alias(f"{arm}_rows") for arm in ARMS), "lift",
        lower.alias("lower"), upper.alias("upper"), ((lower > 0) | (upper < 0)).alias("significant")))
